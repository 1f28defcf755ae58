"""Documents that hold a benchmark passage, exactly or with a few edits.

Texts are compared as lower-case letters and digits with single spaces between
words. A passage of m characters may have up to k = m * ``edits`` of them changed,
added or missing.

1. *Q-gram lemma.* One edit destroys at most q of a passage's m - q + 1 character
   q-grams, so an occurrence within the budget keeps m - q + 1 - k * q of them.
2. *Diagonals.* The kept ones lie at nearly the same distance from their place in
   the passage. Hits are counted in overlapping bands of diagonals, wide enough
   that one of them holds every occurrence within the budget.
3. *Alignment.* Bands with enough hits are verified by edit distance inside the band.

Passages go to the tasks in blocks of at most ``BLOCK_BYTES``; every document is
compared with every block. The result has one row per document and passage it
holds, with the fewest edits found. Null and empty texts on either side match
nothing, nor do passages too short to keep a q-gram. Repeated documents are
reported each, passages of equal ``item_id`` and text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

Q = 8
EDITS = 0.05
BLOCK_BYTES = 8_000_000
FILTER_BITS = 24
#: Long texts are searched in overlapping parts of at least this size.
PART_BYTES = 1 << 16
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: ASCII characters that only separate words.
MARKS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def plain(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode().translate(MARKS).split())


def grams(data: bytes) -> np.ndarray:
    """Every ``Q`` neighbouring bytes as one number (a view, nothing is copied)."""
    return np.ndarray((max(0, len(data) - Q + 1),), "<u8", data, strides=(1,))


def places(gram: np.ndarray) -> np.ndarray:
    return ((gram * SPREAD) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def aligned(passage: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """(fewest edits, place where it begins) of ``passage`` in ``text``, along the ``width``
    diagonals from ``first`` on: those where its first character would stand there."""
    place = first + np.arange(len(passage) + width)
    inside = (place >= 0) & (place < len(text))
    # Beyond its ends the text has characters that equal none.
    region = np.where(inside, text[np.clip(place, 0, len(text) - 1)], 256)
    # Edits in the upper half of each number, the beginning in the lower: fewest edits win.
    edit = 1 << 32
    at = np.arange(width) * edit
    best = np.arange(width)
    for i, code in enumerate(passage):
        step = best + edit * (region[i:i + width] != code)
        step[:-1] = np.minimum(step[:-1], best[1:] + edit)
        best = np.minimum.accumulate(step - at) + at
    edits, begin = divmod(int(best.min()), edit)
    return edits, max(0, first + begin)


class Passages:
    """A block of benchmark passages with an index of their q-grams."""

    def __init__(self, ids: list, texts: list[bytes], edits: float) -> None:
        size = np.array([len(t) for t in texts], np.int64)
        # As many edits as the share allows, but few enough that a q-gram must remain.
        self.budget = np.minimum((size * edits).astype(np.int64), (size - Q) // Q)
        self.ids, self.texts, self.size = ids, texts, size
        self.enough = size - Q + 1 - self.budget * Q
        gram = np.concatenate([grams(t) for t in texts])
        count = np.maximum(size - Q + 1, 0)
        item = np.repeat(np.arange(len(texts)), count)
        place = np.arange(len(gram)) - np.repeat(np.cumsum(count) - count, count)
        order = np.argsort(gram, kind="stable")
        self.item, self.place = item[order], place[order]
        self.gram, self.first = np.unique(gram[order], return_index=True)
        self.last = np.r_[self.first[1:], len(gram)]
        # No occurrence is longer than this.
        self.reach = int((size + self.budget).max())
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[places(self.gram)] = True

    def hits(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in the text, passage, place in it) of every shared q-gram."""
        gram = grams(data)
        at = np.flatnonzero(self.known[places(gram)])
        found = np.minimum(np.searchsorted(self.gram, gram[at]), len(self.gram) - 1)
        same = self.gram[found] == gram[at]
        at, found = at[same], found[same]
        count = self.last[found] - self.first[found]
        entry = np.repeat(self.first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(at, count), self.item[entry], self.place[entry]

    def find(self, data: bytes) -> Iterator[tuple]:
        """(item_id, first character, edits) of the passages in ``data``."""
        best: dict[int, tuple[int, int]] = {}
        step = max(PART_BYTES, self.reach)
        for at in range(0, len(data), step):
            for i, (edits, start) in self.find_in_part(data[at:at + step + self.reach]).items():
                best[i] = min(best.get(i, (edits, at + start)), (edits, at + start))
        for i, (edits, start) in best.items():
            yield self.ids[i], start, edits

    def find_in_part(self, data: bytes) -> dict[int, tuple[int, int]]:
        """Per passage found: fewest edits and first character."""
        at, item, place = self.hits(data)
        if not len(at):
            return {}
        # A band is twice as wide as the budget and starts one budget after the last.
        step = self.budget[item] + 1
        band = (at - place + self.size[item]) // step
        both = np.r_[band, band - 1] + 1
        key, n = np.unique(np.r_[item, item] * (1 << 40) + both, return_counts=True)
        item, band = key >> 40, (key & ((1 << 40) - 1)) - 1
        good = n >= self.enough[item]
        best: dict[int, tuple[int, int]] = {}
        for i, b in zip(item[good].tolist(), band[good].tolist()):
            k = int(self.budget[i])
            first, width = b * (k + 1) - int(self.size[i]) - k, 4 * (k + 1)
            exact = data.find(self.texts[i], max(0, first), max(0, first + int(self.size[i]) + width))
            edits, start = (0, exact) if exact >= 0 else aligned(
                np.frombuffer(self.texts[i], np.uint8), np.frombuffer(data, np.uint8), first, width)
            if edits <= k:
                best[i] = min(best.get(i, (edits, start)), (edits, start))
        return best


def blocks(benchmark: DataFrame, edits: float) -> Iterator[Passages]:
    """The benchmark in parts that fit a task, however large it is."""
    items = (benchmark.select("item_id", "text").where("text is not null").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES * 2
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        rows = [(item, data) for item, text in rows if len(data := plain(text)) >= Q]
        if rows:
            yield Passages(*map(list, zip(*rows)), edits)


def matches(docs: DataFrame, benchmark: DataFrame, edits: float) -> Iterator[Column]:
    """Per block of the benchmark, an array of what each text holds of it."""
    item = benchmark.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<item_id:{item},start:long,edits:long>>"

    def search(shared: Broadcast) -> Column:
        def find(text: pd.Series) -> pd.Series:
            return text.map(lambda t: list(shared.value.find(plain(t))))
        return F.pandas_udf(find, kind)(F.col("text"))

    for block in blocks(benchmark, edits):
        yield search(docs.sparkSession.sparkContext.broadcast(block))


def contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """(doc_id, item_id, start, edits): the passages that each document holds."""
    found = [docs.select("doc_id", F.explode(m).alias("m")).select("doc_id", "m.*")
             for m in matches(docs, benchmark, edits)]
    if found:
        return reduce(DataFrame.union, found)
    item = benchmark.select("item_id").schema["item_id"].dataType
    return docs.select("doc_id", F.lit(None).cast(item).alias("item_id"),
                       F.lit(0).cast("long").alias("start"),
                       F.lit(0).cast("long").alias("edits")).where(F.lit(False))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark``."""
    for found in matches(docs, benchmark, edits):
        docs = docs.where(F.size(found) == 0)
    return docs


def run_decontamination(spark, source_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{t}.parquet")
                       for t in ("documents", "benchmark"))
    return contaminated(docs, benchmark)
