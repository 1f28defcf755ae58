"""Packing documents into training sequences of a fixed number of tokens.

Sum-of-squares packing: with N(g) open sequences that have g tokens left, a piece
goes where the sum of all N(g)^2 becomes smallest. That keeps sequences of every
gap at hand, so that later pieces find one they fill up. A new sequence begins only
when a piece fits no open one.

Documents longer than a sequence are cut: the first piece takes the remainder, all
others fill a sequence each. The shorter pieces are dealt in turn to tasks of
about ``TASK_PIECES``, which pack independently, longest first; what a task leaves
open does not grow with its pieces. Token ids never leave the task that made them:
only lengths are shuffled.

Null and empty texts are documents of one token, the end mark. Every row of the
input is packed, repeated ones too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.tokens import KNOWN_PIECES, token_ids, tokenizer_path
from marketlake.sources.scratch import stored

SEQUENCE_TOKENS = 1024
TASK_PIECES = 500_000


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece, placed in the given order."""
    count = np.zeros(size + 1, np.int64)          # open sequences by tokens left
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    used = 0
    for k, n in enumerate(lengths.tolist()):
        # Half the change of the sum for each gap from n up; a filled gap opens no other.
        change = count[:size - n + 1] - count[n:] + 1
        change[0] = -count[n]
        change[count[n:] == 0] = len(lengths) + 1
        gap = n + int(change.argmin())
        if count[gap]:
            count[gap] -= 1
            place = open_by_gap[gap].pop()
        else:
            gap, place = size, used
            used += 1
        sequence[k], offset[k] = place, size - gap
        if gap > n:
            count[gap - n] += 1
            open_by_gap[gap - n].append(place)
    return sequence, offset


def pieces(docs: DataFrame, path: str, size: int, known_pieces: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document cut to sequences."""
    def cut(text: pd.Series) -> pd.Series:
        return pd.Series([
            [(k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
             for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            for ids in token_ids(text, path, known_pieces)
            for edges in [[0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]]])

    kind = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
    return (docs.select("doc_id", F.explode(F.pandas_udf(cut, kind)("text")).alias("p"))
            .select("doc_id", "p.*"))


def pack(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS, known_pieces: int = KNOWN_PIECES) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset`` there. ``known_pieces`` bounds the
    words whose ids a Python worker remembers, about 200 bytes each."""
    found = stored(pieces(docs, path, size, known_pieces), "packing-pieces")
    # pandas has no exact form for large ids next to null ones.
    null_id = F.lit(-(1 << 63)).cast("long")
    short = found.where(F.col("length") < size).withColumn("doc_id", F.coalesce("doc_id", null_id))
    tasks = 1 + short.count() // TASK_PIECES

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        rows = pd.concat([pd.DataFrame(columns=["length"]), *batches], ignore_index=True)
        rows = rows.sort_values("length", ascending=False, kind="stable", ignore_index=True)
        sequence, offset = sum_of_squares(rows["length"].to_numpy(np.int64), size)
        # Odd numbers; full sequences have even ones.
        rows["sequence_id"] = ((TaskContext.get().partitionId() << 32) + sequence) * 2 + 1
        rows["offset"] = offset
        for at in range(0, len(rows), 50_000):
            yield rows.iloc[at:at + 50_000]

    order = ["piece", "start", "length", "ids_crc32"]
    packed = (short.repartition(tasks)
              .mapInPandas(place, "doc_id long, piece int, start long, length long, "
                                  "ids_crc32 long, sequence_id long, offset long")
              .withColumn("doc_id", F.nullif(F.col("doc_id"), null_id)))
    full = (found.where(F.col("length") == size)
            .select("doc_id", *order, (F.monotonically_increasing_id() * 2).alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))
    return full.union(packed)


def run_packing(spark, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack(docs, tokenizer_path())
