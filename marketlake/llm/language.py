"""Language of a text, word by word.

Every word is scored per language by its letter trigrams (naive Bayes). The script
of its first letter narrows the candidates to languages that were seen to use it.
Viterbi then labels all words of a text at once: staying in a language is free,
switching costs ``penalty``. Runs of one label are the text's language spans.

A text's language is the one with most letters; its score is that share, from 0 to
1. Null texts and texts without letters are ``und`` with score 0. With no training
text, all are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from marketlake.llm.words import parts

UNKNOWN = "und"
BUCKETS = 1 << 16
PENALTY = 12.0
#: Expected number of texts per language that the scores are learned from.
TRAIN_TEXTS = 20_000
#: Characters that are scored together.
BATCH_CHARS = 2_000_000
#: First code points of script ranges; letters of the same range belong together.
SCRIPTS = (0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0x980, 0xA00, 0xA80, 0xB00,
           0xB80, 0xC00, 0xC80, 0xD00, 0xD80, 0xE00, 0xE80, 0xF00, 0x1000, 0x10A0, 0x1100, 0x1200,
           0x13A0, 0x1780, 0x1800, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xA000, 0xAC00,
           0xF900, 0x20000)


@lru_cache(maxsize=1)
def script_table() -> np.ndarray:
    """Per code point: 0 for what is no letter, else 1 + its script range."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    ranges = np.searchsorted(SCRIPTS, np.arange(0x110000), side="right")
    return np.where(letter, ranges, 0).astype(np.uint8)


def features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(trigram of every letter, where words begin among them, script of each word)."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    script = script_table()[code]
    code = np.where(script > 0, code, 32).astype(np.uint32)
    padded = np.r_[np.uint32(32), code, np.uint32(32)]
    mixed = (padded[:-2] * np.uint32(0x9E3779B1) ^ code * np.uint32(0x85EBCA6B)
             ^ padded[2:] * np.uint32(0xC2B2AE35))
    at = np.flatnonzero(script)
    begin = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    trigram = (mixed[at] * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    return trigram.astype(np.int64), begin, script[at[begin]]


def text_parts(text: str | None) -> Iterator[str]:
    data = (text or "").encode("utf-8", "replace")
    return (part.decode() for part in parts(data))


class Model:
    def __init__(self, labels: list[str], scores: np.ndarray, uses: np.ndarray) -> None:
        self.labels = labels          # languages, in order
        self.scores = scores          # log probability, trigram x language
        self.uses = uses              # script x language: seen together

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(word x language scores, letters per word)."""
        trigram, begin, script = features(text)
        if not len(begin):
            return np.empty((0, len(self.labels)), np.float32), begin
        total = np.add.reduceat(self.scores[trigram], begin, axis=0)
        able = self.uses[script]
        able |= ~able.any(axis=1, keepdims=True)
        return np.where(able, total, total - 1e4), np.diff(np.r_[begin, len(trigram)])


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word; texts lie end to end and are worked on side by side."""
    longest = np.argsort(-counts, kind="stable")
    begin = (np.cumsum(counts) - counts)[longest]
    steps = int(counts.max(initial=0))
    live = np.searchsorted(-counts[longest], -np.arange(steps), side="left")
    labels = np.arange(scores.shape[1])
    best = np.zeros((len(counts), len(labels)), np.float64)
    origin = np.empty(scores.shape, np.int16)
    for t, n in enumerate(live.tolist()):
        top = best[:n].argmax(axis=1)
        jump = best[np.arange(n), top] - penalty
        stay = best[:n] >= jump[:, None]
        row = begin[:n] + t
        origin[row] = np.where(stay, labels, top[:, None])
        best[:n] = np.where(stay, best[:n], jump[:, None]) + scores[row]
    label = best.argmax(axis=1)
    path = np.empty(len(scores), np.int16)
    for t in range(steps - 1, -1, -1):
        row = begin[:live[t]] + t
        path[row] = label[:live[t]]
        label[:live[t]] = origin[row, label[:live[t]]]
    return path


def learn(labelled: DataFrame, texts: int = TRAIN_TEXTS) -> Model:
    """Learn from rows (text, lang) with a ``sample`` number that picks about ``texts``
    rows per language; smaller languages are used whole."""
    sizes = labelled.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for lang, n in sizes:
        share = F.when(F.col("lang") == lang, min(1.0, texts / n)).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("sample"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                n = seen.setdefault(lang, np.zeros(BUCKETS + 256, np.int64))
                for part in text_parts(text):
                    trigram, _, script = features(part)
                    n[:BUCKETS] += np.bincount(trigram, minlength=BUCKETS)
                    n[BUCKETS:] += np.bincount(script, minlength=256)
        for lang, n in seen.items():
            used = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "feature": used, "n": n[used]})

    found = (chosen.select("text", "lang").mapInPandas(count, "lang string, feature int, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    labels = sorted(found["lang"].unique())
    table = np.zeros((BUCKETS + 256, len(labels)))
    table[found["feature"], np.searchsorted(labels, found["lang"])] = found["n"]
    seen = table[:BUCKETS] + 0.5
    scripts = table[BUCKETS:]
    # A script that makes up less than a thousandth of a language's words is foreign to it.
    return Model(labels, np.log(seen / seen.sum(axis=0)).astype(np.float32),
                 scripts > 0.001 * scripts.sum(axis=0))


def spans_of(texts: list[str | None], model: Model, penalty: float) -> Iterator[tuple]:
    """Per text: (language, score, [(first word, words, language)])."""
    scored = [[model.word_scores(part) for part in text_parts(text)] for text in texts]
    counts = np.array([sum(len(s) for s, _ in found) for found in scored], np.int64)
    every = [s for found in scored for s, _ in found]
    path = viterbi(np.concatenate(every), counts, penalty) if counts.sum() else None
    end = np.cumsum(counts)
    for found, n, stop in zip(scored, counts.tolist(), end.tolist()):
        if not n:
            yield UNKNOWN, 0.0, []
            continue
        own = path[stop - n:stop]
        letters = np.bincount(own, np.concatenate([size for _, size in found]))
        first = np.flatnonzero(np.diff(own, prepend=-1))
        yield (model.labels[int(letters.argmax())], float(letters.max() / letters.sum()),
               [(int(a), int(b - a), model.labels[own[a]]) for a, b in zip(first, np.r_[first[1:], n])])


def batches_of(texts: pd.Series) -> Iterator[list[str | None]]:
    """Neighbouring texts with together about ``BATCH_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def identify(text: Column, model: Model, penalty: float = PENALTY) -> Column:
    """A struct of ``lang``, ``score`` and ``spans`` (first word, words, language)."""
    def label(text: pd.Series) -> pd.DataFrame:
        if model.labels:
            rows = [row for group in batches_of(text) for row in spans_of(group, model, penalty)]
        else:
            rows = [(UNKNOWN, 0.0, [])] * len(text)
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    kind = "lang string, score double, spans array<struct<first:long,words:long,lang:string>>"
    # Not repeated by filters on its result, as deterministic functions are.
    return F.pandas_udf(label, kind).asNondeterministic()(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, which no model learns from; a null id is not among them."""
    fold = F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3))
    return F.coalesce(fold == 1, F.lit(False))


def learn_from_documents(docs: DataFrame) -> Model:
    return learn(docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
                 .select("text", "lang", F.col("doc_id").alias("sample")))


def run_language_id(spark, source_dir: str) -> DataFrame:
    """The language of every document, with the language spans of mixed texts."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = identify(F.col("text"), learn_from_documents(docs))
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    "found.score", "found.spans"))
