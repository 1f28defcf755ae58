"""A count-min sketch of keys by document: which keys may occur in two documents.

Every partition counts its documents per cell and sends only the cells it
touched; the counts of a cell are summed over all partitions. What is sent to
the tasks of the next pass is one bit per cell: whether at least two documents
touched it. A key of two documents is always reported, a key of one document
only when other documents fill all its cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

ROWS = 2
SLICE_CELLS = 1 << 20
MAX_CELLS = 1 << 29


def cells_for(keys: int, max_cells: int = MAX_CELLS) -> int:
    """Cells of one sketch row for about ``keys`` different keys: at least four per
    key, a power of two. ``max_cells`` bounds the memory of a task (an eighth of a
    byte per cell and row). Beyond it more keys of single documents are reported."""
    return min(max_cells, max(SLICE_CELLS, 1 << int(4 * max(1, keys)).bit_length()))


def cells_of(keys: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of every key in each row of the sketch, rows laid end to end."""
    mask = np.uint64(cells - 1)
    return [((keys >> np.uint64(31 * row)) & mask).astype(np.int64) + row * cells
            for row in range(ROWS)]


class RepeatSketch:
    """The bits of the merged sketch, looked up with arrays of keys."""

    def __init__(self, bits: np.ndarray, cells: int) -> None:
        self.bits, self.cells = bits, cells

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for cell in cells_of(keys, self.cells):
            found &= (self.bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
        return found


def repeat_sketch(docs: DataFrame, columns: list[str], keys_of: Callable[[tuple], np.ndarray],
                  cells: int) -> RepeatSketch:
    """Sketch the keys that ``keys_of`` finds in each row of ``docs[columns]``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        touched = []
        size = 0
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                keys = keys_of(row)
                found = [np.unique(x).astype(np.uint32) for x in cells_of(keys, cells)]
                touched += found
                size += sum(map(len, found))
                if size > 20_000_000:
                    yield from sparse(touched)
                    touched, size = [], 0
        if touched:
            yield from sparse(touched)

    def sparse(touched: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        cell, n = np.unique(np.concatenate(touched), return_counts=True)
        edges = np.flatnonzero(np.diff(cell // SLICE_CELLS)) + 1
        for c, k in zip(np.split(cell, edges), np.split(n, edges)):
            if len(c):
                gaps = np.diff(c, prepend=c[0]).astype("<u4")
                yield pd.DataFrame({
                    "slice": [int(c[0]) // SLICE_CELLS], "first": [int(c[0]) % SLICE_CELLS],
                    # Byte planes of the gaps: the high ones are nearly all zero and pack well.
                    "gaps": [np.ascontiguousarray(gaps.view("u1").reshape(-1, 4).T).tobytes()],
                    "twice": [np.packbits(k > 1).tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, first, gaps, twice in batch.itertuples(index=False, name=None):
                planes = np.frombuffer(gaps, "u1").reshape(4, -1)
                cell = first + np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(),
                                         dtype=np.int64)
                n = counts.setdefault(part, np.zeros(SLICE_CELLS, np.uint8))
                more = np.unpackbits(np.frombuffer(twice, "u1"), count=len(cell)) + 1
                n[cell] = np.minimum(n[cell] + more, 2)
        for part, n in counts.items():
            yield pd.DataFrame({"slice": [part],
                                "bits": [np.packbits(n > 1, bitorder="little").tobytes()]})

    merged = (docs.select(*columns)
              .mapInPandas(count, "slice int, first int, gaps binary, twice binary")
              .repartition(F.col("slice"))
              .mapInPandas(merge, "slice int, bits binary"))
    bits = np.zeros(ROWS * cells // 8, np.uint8)
    width = SLICE_CELLS // 8
    for part, found in merged.collect():
        bits[part * width:(part + 1) * width] = np.frombuffer(found, np.uint8)
    return RepeatSketch(bits, cells)
