"""Token ids of a corpus as ORC files, in ascending document order.

ORC keeps integers as runs or packed differences, cuts files into stripes that
tasks read in parallel, and stores the least and greatest ``doc_id`` of every
stripe and of every 10,000 rows; a Bloom filter on ``doc_id`` lets a lookup skip
the stripes in between. Files are cut at ranges of ``doc_id``.

Columns: ``doc_id``, ``part`` (number of the file's range), ``place`` (ids before the
document in its part), ``n_tokens`` and ``ids``. A null or empty text is a document of
one token, the end mark. Documents without ``doc_id`` come first; rows that share one
follow each other by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zlib
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.llm.numbering import offsets
from marketlake.llm.tokens import token_ids, tokenizer_path
from marketlake.sources.scratch import scratch_dir

STRIPE_BYTES = 64 << 20


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode all texts and write them to ``path``, a folder that must not exist yet."""
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    ordered = (docs.select("doc_id", text.alias("text"))
               .repartitionByRange(ranges, "doc_id", F.crc32(F.encode("text", "UTF-8")))
               .sortWithinPartitions("doc_id", F.crc32(F.encode("text", "UTF-8")), "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            # A few hundred documents at a time: ids take more room than their text.
            for rows in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                ids = list(token_ids(rows.column(1).to_pylist(), tokenizer))
                size = np.array([len(x) for x in ids], np.int64)
                end = np.cumsum(size)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part, np.int32)),
                     pa.array(before + end - size), pa.array(size),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, end].astype(np.int32)),
                                              pa.array(np.concatenate(ids).view(np.int32)))],
                    names=["doc_id", "part", "place", "n_tokens", "ids"])
                before += int(end[-1])

    (ordered.mapInArrow(encode, "doc_id long, part int, place long, n_tokens long, ids array<int>")
     .write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.stripe.size", STRIPE_BYTES).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder with ``start``, the ids of all documents before."""
    rows = spark.read.orc(path)
    # One row per file range: small however many documents there are.
    before = F.broadcast(offsets(rows, "part", F.sum("n_tokens")))
    return (rows.join(before, "part")
            .select("doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids"))


def checksums(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` of each document's ids as little-endian 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            values, edge = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            found = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(edge, edge[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the corpus as token files and check them by reading them back."""
    path = path or f"{scratch_dir(spark, 'token-files')}/documents"
    write_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), path, tokenizer_path())
    return checksums(read_tokens(spark, path))
