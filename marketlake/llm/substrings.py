"""Removing word sequences that an earlier document already holds.

A *window* is ``window`` consecutive words of one document. A word goes when a
window over it also starts in a document with a smaller ``doc_id``.

1. Count-min prefilter: each window is filed under the least hash of the short
   word sequences inside it. Neighbouring windows mostly share that key, so the
   sketch has several times fewer keys than there are windows. Equal windows
   have equal keys, so a key's count is never below that of its windows.
2. Only windows whose key may occur in two documents are grouped, by a 128-bit hash
   of all their words. Each partition first settles what it can on its own: of the
   windows that share a hash there, only those of the smallest document take part
   in the shuffle. A passage in every document therefore sends few rows per task.

Rows are told apart by ``doc_id`` and a 64-bit hash of the text: repeated rows give
the same result each, and none of them removes words of another. A null ``doc_id``
comes after all others. Null and blank texts have no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from marketlake.llm.repeats import RepeatSketch, cells_for, repeat_sketch
from marketlake.llm.words import TWIN_MIX, sequence_hashes, word_hashes

WINDOW = 13
KEY_WORDS = 5
LAST = (1 << 63) - 1
COLUMNS = ["key", "twin", "doc", "mark", "place", "places"]
#: Windows that a task settles at a time, which bounds its memory.
SETTLED_WINDOWS = 4_000_000


def window_keys(words: np.ndarray, window: int) -> np.ndarray:
    """Per window, the least hash of its ``KEY_WORDS``-word sequences."""
    inner = min(KEY_WORDS, window)
    short = sequence_hashes(words, inner)
    n = len(words) - window + 1
    if n <= 0:
        return short[:0]
    least = short[:n].copy()
    for k in range(1, window - inner + 1):
        np.minimum(least, short[k:k + n], out=least)
    return least


def settled(found: list[tuple]) -> Iterator[pd.DataFrame]:
    """From (document, mark, hashes, twin hashes, places) per document: a window that another
    document here has too and that has a smaller ``doc_id`` is settled, and goes into one list
    per document. The others are rows of their own, which must meet the rest of the corpus."""
    count = [len(item[4]) for item in found]
    doc, mark = (np.repeat(np.array([item[k] for item in found], np.int64), count) for k in (0, 1))
    key, twin, place = (np.concatenate([item[k] for item in found]) for k in (2, 3, 4))
    order = np.lexsort((doc, twin, key))
    new = (np.diff(key[order]) != 0) | (np.diff(twin[order]) != 0)
    first = np.flatnonzero(np.r_[True, new])
    least = np.empty_like(doc)
    least[order] = np.repeat(doc[order][first], np.diff(np.r_[first, len(order)]))
    done = doc > least
    lists = [(m, d, d, m, -1, p[gone].astype("<i4").tobytes()) for (d, m, *_, p), gone
             in zip(found, np.split(done, np.cumsum(count)[:-1])) if gone.any()]
    yield pd.DataFrame(lists, columns=COLUMNS)
    rest = np.flatnonzero(~done)
    for at in range(0, len(rest), 100_000):
        cut = rest[at:at + 100_000]
        yield pd.DataFrame({"key": key[cut].view(np.int64), "twin": twin[cut].view(np.int64), "doc": doc[cut],
                            "mark": mark[cut], "place": place[cut], "places": None})


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, mark, starts, lists): per document, where its repeated windows begin; ``lists``
    has further places, as packed 32-bit integers."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def keys_of(row: tuple) -> np.ndarray:
        return np.unique(window_keys(word_hashes((row[0] or "").encode()), window))

    # A key covers about four windows; words have about six bytes.
    sketch = repeat_sketch(docs, ["text"], keys_of, cells_for(size // 24))
    shared = docs.sparkSession.sparkContext.broadcast((sketch.bits, sketch.cells))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = RepeatSketch(*shared.value)
        found, n = [], 0
        for batch in batches:
            for doc, mark, text in zip(batch["doc"].array, batch["mark"].array, batch["text"].array):
                words = word_hashes((text or "").encode())
                start = np.flatnonzero(known.repeated(window_keys(words, window)))
                if len(start):
                    found.append((doc, mark, sequence_hashes(words, window)[start],
                                  sequence_hashes(words, window, TWIN_MIX)[start], start.astype(np.int32)))
                    n += len(start)
                if n > SETTLED_WINDOWS:
                    yield from settled(found)
                    found, n = [], 0
        if n:
            yield from settled(found)

    found = (docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), F.xxhash64("text").alias("mark"), "text")
             .mapInPandas(settle, "key long, twin long, doc long, mark long, place int, places binary"))
    least = F.min("doc").over(Window.partitionBy("key", "twin"))
    single = F.col("places").isNull()
    return (found.withColumn("least", least).where(~single | (F.col("doc") > F.col("least")))
            .groupBy("doc", "mark").agg(F.collect_list(F.when(single, F.col("place"))).alias("starts"),
                                        F.collect_list("places").alias("lists")))


def cut_text(text: str, starts: np.ndarray, window: int) -> tuple[int, int, str, str]:
    """(words, removed words, kept words joined by spaces, kept text with its own gaps)."""
    data = text.encode()
    words = data.split()
    if not len(starts):
        return len(words), 0, b" ".join(words).decode(), text
    edge = np.zeros(len(words) + 1, np.int32)
    starts = np.unique(starts)
    edge[starts] += 1
    edge[starts + window] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
    begin, end = word_bounds(data)
    turns = np.flatnonzero(np.diff(np.r_[True, gone, True].astype(np.int8)))
    passages = [data[begin[a]:end[b - 1]] for a, b in zip(turns[::2], turns[1::2])]
    return len(words), int(gone.sum()), kept.decode(), b"\n".join(passages).decode()


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends."""
    code = np.frombuffer(data, np.uint8)
    inside = ~((code == 32) | ((code >= 9) & (code <= 13)))
    edge = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
    return edge[::2], edge[1::2]


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: its columns with the kept ``text``, and ``n_words``,
    ``n_removed`` and ``kept_sha256`` (of the kept words joined by one space).

    Kept passages keep their line breaks and are joined by one where words went.
    Columns of ``docs`` that bear the name of a result are replaced.
    """
    starts = repeated_windows(docs, window)
    rows = docs.select(F.struct(*docs.columns).alias("row"),
                       F.coalesce("doc_id", F.lit(LAST)).alias("doc"),
                       F.xxhash64("text").alias("mark"))

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string, text string")
    def cut(text: pd.Series, starts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        def places(single: np.ndarray | None, packed: np.ndarray | None) -> np.ndarray:
            if single is None:
                return np.empty(0, np.int64)
            return np.concatenate([single, *(np.frombuffer(p, "<i4") for p in packed)]).astype(np.int64)

        found = [cut_text(t or "", places(*s), window) for t, *s in zip(text, starts, lists)]
        return pd.DataFrame(
            [(n, gone, hashlib.sha256(kept.encode()).hexdigest(), left if t is not None else None)
             for t, (n, gone, kept, left) in zip(text, found)],
            columns=["n_words", "n_removed", "kept_sha256", "text"])

    # Not repeated by filters on its results, as deterministic functions are.
    cut = cut.asNondeterministic()
    results = ("n_words", "n_removed", "kept_sha256")
    return (rows.join(starts, ["doc", "mark"], "left")
            .select("row", cut("row.text", "starts", "lists").alias("cut"))
            .select(*[F.col("cut.text") if c == "text" else F.col(f"row.`{c}`")
                      for c in docs.columns if c not in results],
                    *[f"cut.{c}" for c in results]))


def run_substring_dedup(spark, source_dir: str) -> DataFrame:
    """Which words of each document repeat a passage of an earlier one."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
