"""Ordered scans (running max, previous row, strict rank counts) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task; when one key holds a large share of the data (a shared office gateway, a
large reseller) that task becomes the job. These operators split each key's
rows into ordered *chunks* (an hour, a day, an address block), scan inside
``(key, chunk)`` partitions, and stitch the chunks together with a second,
tiny window over one summary row per ``(key, chunk)``. Results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.session import checkpoint_root
from marketlake.sources.scratch import stored


def prefix_max(df: DataFrame, keys: list[str], order: list[str], value: Column,
               chunk: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same ``keys`` that come
    before (and, when ``inclusive``, at) the current row in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a key (for example
    the hour of a timestamp ordered on). NULL values are ignored; rows with
    nothing before them get NULL.
    """
    staged = df.withColumn("_chunk", chunk).withColumn("_value", value)
    frame_end = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, frame_end))
    # The scanned rows feed both the chunk summary and the join back:
    # checkpoint them once rather than computing the input twice.
    checkpoint_root(df.sparkSession)
    staged = staged.withColumn("_within", F.max("_value").over(within)).checkpoint()
    summary = staged.groupBy(*keys, "_chunk").agg(F.max("_value").alias("_chunk_max"))
    earlier = (Window.partitionBy(*keys).orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, "_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    joined = staged.join(carry, [*keys, "_chunk"], "left")
    return (joined.withColumn(out, F.greatest("_within", "_carry"))
            .drop("_chunk", "_value", "_within", "_carry"))


def previous_row(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
                 out: str = "previous") -> DataFrame:
    """Add ``out``: a struct of the ``order`` columns of the row just before, per key.

    ``order`` must be a total order within a key (add a tie-breaker column).
    """
    value = F.struct(*[F.col(c) for c in order])
    return prefix_max(df, keys, order, value, chunk, out, inclusive=False)


def count_strictly_before(values: DataFrame, value: str, descending: bool = False,
                          out: str = "before", partitions: int | None = None) -> DataFrame:
    """For every distinct ``value``, the number of input rows with a smaller value
    (a larger one when ``descending``). Returns (value, count, out).

    A distributed prefix sum: rows are first reduced to one per distinct value,
    range-partitioned by value, summed inside each range and offset by the
    totals of the ranges before it (one row per range). No single task sees
    all values.
    """
    spark = values.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(value).desc() if descending else F.col(value).asc()
    ranged = counts.repartitionByRange(n_parts, key).withColumn("_part", F.spark_partition_id())
    part_order = F.col("_part")
    within = (Window.partitionBy("_part").orderBy(key)
              .rowsBetween(Window.unboundedPreceding, -1))
    # Both branches below must see the same ranges: write them once.
    ranged = stored(ranged.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))),
                    "ranked-values")
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(Window.orderBy(part_order)
                                        .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .select(value, F.col("_n").alias("count"),
                    (F.col("_offset") + F.col("_within")).cast("bigint").alias(out)))
