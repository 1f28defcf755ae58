"""Quality rules: plain text statistics and likeness to trusted documents.

Words and pairs of neighbouring words are hashed to ``BUCKETS``. One multinomial over
the buckets is counted on all documents, another on trusted ones. A document's score
is the mean log ratio of the two over its words and pairs, so length does not matter.
Every document below the threshold goes; nothing is drawn at random.

A word is a run of characters other than ASCII white space. Null, empty and blank
texts have zeros throughout and fail the base rules. Everything is one expression per
row: texts stay in their task unless there are more trusted documents than ``SENT_IDS``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from marketlake.operators.broadcast import bounded_broadcast
from marketlake.sources.scratch import stored

BUCKETS = 1 << 13
#: Trusted documents whose ids are sent to every task; more are joined by a shuffle.
SENT_IDS = 10_000_000
#: Good documents score around zero and rarely below -0.05, junk far lower.
THRESHOLD = -0.06
#: Share of the trusted documents that may fall below the threshold.
STRAY = 0.01
MIN_WORDS = 50
GAPS = r"[ \t\n\x0B\f\r]"
SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAPS + "+"), lambda w: w != "")


def runs(words: Column, n: int, of: Callable[..., Column]) -> Column:
    """``of`` applied to every ``n`` neighbouring words."""
    places = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n))
    return F.transform(F.coalesce(places, F.array().cast("array<int>")),
                       lambda i: of(*[words[i + k] for k in range(n)]))


def repeated_words(words: Column, n: int = 3) -> Column:
    """How many words lie in ``n``-word windows that occur twice or more.

    Windows are sorted by hash, with their place in the low bits of the same number, so
    that equal ones become neighbours; places of repeated windows are then walked in order.
    """
    def count(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        high = lambda key: F.call_function("shiftright", key, bits)
        place = lambda key: (key - F.call_function("shiftleft", high(key), bits)).cast("int")
        keys = F.sort_array(F.transform(
            hashes, lambda h, i: F.call_function("shiftleft", high(h), bits) + i))

        def repeated(keys: Column) -> Column:
            # The whole hashes are looked up only where their high bits agree.
            same = lambda a, b: (high(a) == high(b)) & (hashes[place(a)] == hashes[place(b)])
            found = F.filter(keys, lambda key, j: same(key, F.get(keys, j + 1))
                             | ((j > 0) & same(key, F.get(keys, j - 1))))
            return F.sort_array(F.transform(found, place))

        start = F.struct(F.lit(-n).alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(
            let(keys, repeated), start,
            lambda acc, p: F.struct(p.alias("last"), (acc["total"] + F.least(
                F.lit(n), p - acc["last"])).alias("total")),
            lambda acc: acc["total"])

    return let(runs(words, n, F.xxhash64), count)


def statistics(text: Column, words: Column) -> dict[str, Column]:
    """Counts of a text; lines count as repeated when they equal an earlier one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(GAPS))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
    }


def buckets(words: Column) -> Column:
    """The hashed words and pairs of neighbouring words of a text."""
    bucket = lambda *w: F.pmod(F.xxhash64(*w), F.lit(BUCKETS)).cast("int")
    return F.concat(runs(words, 1, bucket), runs(words, 2, bucket))


def trusted_ids(trusted: DataFrame) -> DataFrame:
    """(doc_id, fold): the ids of all trusted documents, dealt to two folds by hash."""
    return (trusted.where("doc_id is not null").select("doc_id").distinct()
            .withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")))


def log_ratios(every: list[int], target: list[int]) -> list[float]:
    """Per bucket, log of its share among trusted documents over its share among all."""
    shift = math.log((sum(every) + BUCKETS) / (sum(target) + BUCKETS))
    return [math.log((t + 1) / (n + 1)) + shift for t, n in zip(target, every)]


def fitted(docs: DataFrame) -> list[list[float]]:
    """Log ratios with the trusted documents of fold 0 only, of fold 1 only, and of both."""
    counts = (docs
              .select("fold", F.explode(let(words_of(F.col("text")), buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)), F.count_if(F.col("fold") == 0), F.count_if(F.col("fold") == 1))
              .collect())
    found = {bucket: n for bucket, *n in counts}
    every, zero, one = zip(*[found.get(b, (0, 0, 0)) for b in range(BUCKETS)])
    return [log_ratios(every, target) for target in (zero, one, [a + b for a, b in zip(zero, one)])]


def score(found: Column, ratios: list[float]) -> Column:
    """Mean log ratio of the buckets of a text; zero without any."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    return F.when(F.size(found) > 0, F.aggregate(
        found, F.lit(0.0), lambda acc, b: acc + table[b]) / F.size(found)).otherwise(0.0)


def fair_threshold(judged: DataFrame, threshold: float) -> float:
    """``threshold``, lowered to where all but ``STRAY`` of the trusted documents pass when each is
    scored by the fold that it is not in. Where few documents are known, good ones score lower."""
    lowest = (judged.where(F.col("n_words") >= MIN_WORDS)
              .agg(F.percentile_approx("held_out", STRAY, 1000)).first()[0])
    return threshold if lowest is None else min(threshold, lowest)


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its statistics, ``base_failed``, ``score`` and ``kept``.

    ``trusted`` holds the ``doc_id`` of documents known to be good. Without any, all scores
    are near zero and only the base rules decide.
    """
    ids = bounded_broadcast(trusted_ids(trusted), SENT_IDS, 512 << 20)
    docs = docs.select("doc_id", "text").join(ids, "doc_id", "left")
    zero, one, both = fitted(docs)

    def scores(found: Column) -> Column:
        held_out = F.when(F.col("fold") == 0, score(found, one)).when(F.col("fold") == 1, score(found, zero))
        return F.struct(score(found, both).alias("score"), held_out.alias("held_out"))

    def row(words: Column) -> Column:
        return F.struct(*[c.alias(name) for name, c in statistics(F.col("text"), words).items()],
                        let(let(words, buckets), scores).alias("likeness"))

    # Every text is read once for its statistics and scores; the threshold follows from these.
    judged = stored(docs.select("doc_id", let(words_of(F.col("text")), row).alias("s"))
                    .select("doc_id", "s.*").select("*", "likeness.*").drop("likeness"), "judged-texts")
    threshold = fair_threshold(judged, threshold)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return (judged.drop("held_out").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("score") >= threshold)))


def run_quality(spark, source_dir: str) -> DataFrame:
    """Text statistics, likeness to documents labelled good, and the verdict."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return judge(docs, labels.where("quality = 1"))
