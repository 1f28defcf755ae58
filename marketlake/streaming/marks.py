"""Findings about addresses that are final once no earlier request can arrive any more.

The mark is the newest request time so far less the lateness allowance. Requests before it are too
late and dropped; what lies before it is decided. Each micro-batch adds up its requests per address and
second, joins them with those kept from the batch before, writes what the new mark decides and
keeps what later requests can still need. All addresses are handled together, by joins and windows.

What is kept lies beside the checkpoint in two folders that take turns, with the mark: a batch reads one
and replaces the other. Run again after a failure, it finds the same requests and replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from marketlake.sources.files import exists
from marketlake.streaming.jobs import _batch_folder, _run

LATENESS_SECONDS = 24 * 3600
#: The kept and new rows, the old mark and the new one; returns the findings and the rows to keep.
Decide = Callable[[DataFrame, int, int], tuple[DataFrame, DataFrame]]


def decide_by_mark(requests: DataFrame, totals: dict[str, Callable[[str], Column]], decide: Decide, found: str,
                   table_path: str, checkpoint: str, lateness_seconds: int, trigger: dict | None) -> DataFrame:
    """Run ``decide`` on every micro-batch and return all findings so far, with the columns ``found``.

    ``requests`` is a stream of ``ipnumber``, ``second``, ``step`` (whether the request matters; every one
    moves the mark) and the columns of ``totals``, which names how each is added up.
    """
    spark = requests.sparkSession
    added = [total(name).alias(name) for name, total in totals.items()]

    def advance(batch: DataFrame, batch_id: int) -> None:
        last, new = (f"{checkpoint}_open/{k % 2}" for k in (batch_id - 1, batch_id))
        mark = spark.read.parquet(f"{last}/mark").first()[0] if batch_id else 0
        # All requests that don't matter make one row, for their time.
        key = [F.when(F.col("step"), F.col(name)).alias(name) for name in ("ipnumber", "second")]
        arrived = (batch.where(F.col("second") >= mark).groupBy(*key)
                   .agg(F.max("second").alias("newest"), *added).persist())
        try:
            newest = arrived.agg(F.max("newest")).first()[0]
            moved = mark if newest is None else max(mark, newest - lateness_seconds)
            rows = arrived.where("ipnumber IS NOT NULL").drop("newest")
            if batch_id:
                rows = (rows.unionByName(spark.read.schema(rows.schema).parquet(f"{last}/requests"))
                        .groupBy("ipnumber", "second").agg(*added))
            decided, kept = decide(rows, mark, moved)
            decided.write.mode("overwrite").parquet(_batch_folder(table_path, batch_id))
            kept.select(*rows.columns).write.mode("overwrite").parquet(f"{new}/requests")
            spark.range(1).select(F.lit(moved).cast("long").alias("mark")).write.mode("overwrite").parquet(f"{new}/mark")
        finally:
            arrived.unpersist()

    _run(requests.writeStream.foreachBatch(advance), checkpoint, trigger)
    if not exists(spark, table_path):
        return spark.createDataFrame([], found)
    return spark.read.schema(found).parquet(table_path).drop("batch")
