"""Drawing the documents of a corpus that are most like a target collection.

A document's features are its words and pairs of neighbouring words, filed under
``BUCKETS`` hash buckets. A bucket's gain is the logarithm of its share in the target over
its share in the corpus; a document weighs the mean gain of its features. The highest
weights with Gumbel noise added are a sample without replacement in which each document is
drawn with odds in proportion to exp(weight) (weights and noise in thousandths).

Texts are counted in batches: joined by a mark that no text can hold, so that one pass of a
regular expression finds the words of all, and documents are told apart by where the
marks are. Very long texts are counted piece by piece.

A-Z count as a-z; a word is a run of digits, letters and characters beyond ASCII. Null, empty
and wordless texts have no features and weight 0. Repeated rows are weighed and drawn each.
The noise hangs on ``doc_id`` and the seed alone, so a run can be repeated; a null ``doc_id``
is drawn like an empty one, and behind others of the same score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.numbering import numbered
from marketlake.sources.scratch import stored

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: This byte occurs in no UTF-8 text.
MARK = b"\xff"
WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
GAP = re.compile(rb"[^0-9a-z\x80-\xfe]")
PART_BYTES = 1 << 22


def parts(data: bytes) -> Iterator[bytes]:
    """Cut between words into parts of about ``PART_BYTES``."""
    at = 0
    while at < len(data):
        gap = GAP.search(data, at + PART_BYTES)
        end = gap.start() if gap else len(data)
        yield data[at:end]
        at = end


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number of each word, text number of each feature, bucket of each feature)."""
    before, done = MARK, 0
    for part in parts(MARK.join(texts).lower()):
        # The last word so far may form a pair with the first one here.
        words = [before, *WORD.findall(part)]
        before = words[-1]
        hashes = list(map(zlib.crc32, words))
        pairs = map(zlib.crc32, words[1:], map(zlib.crc32, repeat(b" "), hashes))
        hashes = np.array(hashes, np.uint32)[1:]
        pairs = np.fromiter(pairs, np.uint32, len(hashes))
        marks = np.flatnonzero(np.fromiter(map(MARK.__eq__, words), bool, len(words)))
        text = np.searchsorted(marks[marks > 0], np.arange(1, len(words)), "right") + done
        done += int((marks > 0).sum())
        # Marks are no words, and a pair on either side of one lies in two texts.
        word = np.ones(len(words), bool)
        word[marks] = False
        pair = word[1:] & word[:-1]
        word = word[1:]
        yield (text[word], np.r_[text[word], text[pair]],
               (np.r_[hashes[word], pairs[pair]] % BUCKETS).astype(np.int64))


def batches_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """A few hundred rows at a time, with their texts as bytes."""
    for at in range(0, len(batch), 500):
        rows = batch.slice(at, 500)
        yield rows, [text or b"" for text in rows.column("text").to_pylist()]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all rows; one row per bucket leaves each task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data in batches_of(batch):
                for _, _, bucket in features(data):
                    n += np.bincount(bucket, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(n)], names=["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    found = (texts.select(F.col("text").cast("binary").alias("text"))
             .mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")))
    for bucket, n in found.collect():
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: log of its smoothed share in the target over that in the corpus, in thousandths."""
    every, wanted = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, text_hash, n_words, n_features, weight) of every row."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in batches_of(batch):
                n_words, n_features, total = np.zeros((3, len(data)), np.int64)
                for word, text, bucket in features(data):
                    n_words += np.bincount(word, minlength=len(data))
                    n_features += np.bincount(text, minlength=len(data))
                    total += np.bincount(text, gain[bucket], len(data)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:2], *map(pa.array, (n_words, n_features, total // np.maximum(n_features, 1)))],
                    names=["doc_id", "text_hash", "n_words", "n_features", "weight"])

    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(weigh, "doc_id long, text_hash long, n_words long, n_features long, weight long"))


def ranked(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` among the
    drawn (null for the others) and ``text_hash``. Texts under ``LEAST_WORDS`` words are never
    drawn, of the others ``percent`` of 100, rounded down."""
    rows = weighed(docs, gains(bucket_counts(docs), bucket_counts(target)))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))
    rows = stored(rows.select("*", score.alias("score"), F.monotonically_increasing_id().alias("row")), "drawing")
    enough = F.col("n_words") >= LEAST_WORDS
    drawn = percent * rows.where(enough).count() // 100
    order = [(~enough).cast("int"), -F.col("score"), F.col("doc_id").isNull().cast("int"), "doc_id", "row"]
    return (numbered(rows, order, "rank")
            .select("doc_id", "n_features", "weight", "score",
                    F.when(enough & (F.col("rank") <= drawn), F.col("rank")).alias("rank"), "text_hash"))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """The drawn rows of ``docs``. Equal rows are kept or left out together."""
    drawn = (ranked(docs, target, percent, seed).where("rank is not null")
             .select(F.col("doc_id").alias("drawn"), "text_hash").distinct())
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    same = (rows["text_hash"] == drawn["text_hash"]) & rows["row.doc_id"].eqNullSafe(drawn["drawn"])
    return rows.join(drawn, same, "left_semi").select("row.*")


def run_resampling(spark, source_dir: str) -> DataFrame:
    """Weight every document by its likeness to the benchmark texts and draw a quarter."""
    docs, target = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked(docs, target).drop("text_hash")
