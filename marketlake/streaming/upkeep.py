"""Orders and revenue per month and status, kept right as order exports arrive.

An export brings new versions of orders. What an order added to its month and status before
is taken back, what its new version adds is put in; nothing else is counted again. The
amounts counted so far lie below the checkpoint, one folder per micro-batch. A batch that is
run again after a failure replaces its own folders and reads only those of earlier ones, so
no amount is lost or doubled. The figures of the months are small; orders are read by id.

A version delivered twice, or after a newer one, changes nothing. Null totals add no revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlake.functions.convert import trim_blanks
from marketlake.plans.merge import version_of_order
from marketlake.streaming.jobs import _batch_folder, _run, read_batches

GROUP = ["month", "status"]


def changed_amounts(versions: DataFrame) -> DataFrame:
    """(exported_at, month, status, orders, revenue): what each export adds to or takes from a group.

    ``versions`` has ``id``, ``exported_at`` and ``version``; rows without ``exported_at`` are
    what earlier exports have already counted.
    """
    newest = versions.groupBy("id", "exported_at").agg(F.max("version").alias("version"))
    so_far = Window.partitionBy("id").orderBy("exported_at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("id").orderBy("exported_at").rowsBetween(Window.unboundedPreceding, -1)
    steps = (newest.select("exported_at", F.max("version").over(so_far).alias("new"),
                           F.max("version").over(before).alias("old"))
             .where(F.col("exported_at").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("order")),
                     F.struct(F.lit(-1).alias("sign"), F.col("old").alias("order")))
    amount = F.coalesce(F.col("order.total"), F.lit(0).cast("decimal(10,2)")) * F.col("sign")
    return (steps.select("exported_at", F.inline(signed)).where("order IS NOT NULL")
            .groupBy("exported_at", F.trunc("order.order_datetime", "month").alias("month"),
                     F.upper(trim_blanks("order.status")).alias("status"))
            .agg(F.sum("sign").alias("orders"), F.sum(amount.cast("decimal(12,2)")).alias("revenue"))
            .where("orders <> 0 OR revenue <> 0"))


def latest_figures(changes: DataFrame) -> DataFrame:
    """The current figures per month and status."""
    return (changes.groupBy(*GROUP).agg(F.max_by(F.struct("orders", "revenue"), "exported_at").alias("now"))
            .select(*GROUP, "now.*"))


def revenue_stream(exports: DataFrame, changes_path: str, figures_path: str, checkpoint: str,
                   trigger: dict | None = None) -> DataFrame:
    """Process arrived order exports; return ``changes_path`` read back: per export, the new
    figures of each month and status that it changed. ``figures_path`` has the current ones.

    ``exports`` is a stream of order rows with ``updated_at`` and ``exported_at``. A micro-batch may
    hold several exports, but all rows of each, and none older than those processed before.
    """
    spark = exports.sparkSession
    counted = f"{checkpoint}_counted"

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", "exported_at", version_of_order().alias("version")).persist()
        try:
            figures = []
            if batch_id > 0:
                earlier = spark.read.parquet(counted).where(F.col("batch") < batch_id)
                touched = rows.select(F.col("id").alias("touched")).distinct()
                seen = earlier.join(touched, F.col("id").eqNullSafe(F.col("touched")), "left_semi")
                versions = rows.unionByName(seen.select("id", F.lit(None).cast("timestamp_ntz")
                                                        .alias("exported_at"), "version"))
                past = spark.read.parquet(changes_path).where(F.col("batch") < batch_id)
                figures = [latest_figures(past).select(F.lit(None).cast("timestamp_ntz").alias("exported_at"),
                                                       *GROUP, "orders", "revenue")]
            else:
                versions = rows
            changes = changed_amounts(versions)
            for past in figures:
                changes = changes.unionByName(past)
            # Past figures come first, without a time; each export adds to what was there.
            running = Window.partitionBy(*GROUP).orderBy("exported_at").rowsBetween(Window.unboundedPreceding, 0)
            (changes.select("exported_at", *GROUP, F.sum("orders").over(running).alias("orders"),
                            F.sum("revenue").over(running).cast("decimal(20,2)").alias("revenue"))
             .where("exported_at IS NOT NULL").coalesce(1)
             .write.mode("overwrite").parquet(_batch_folder(changes_path, batch_id)))
            (rows.groupBy("id").agg(F.max("version").alias("version"))
             .write.mode("overwrite").parquet(_batch_folder(counted, batch_id)))
            done = spark.read.parquet(changes_path).where(F.col("batch") <= batch_id)
            latest_figures(done).coalesce(1).write.mode("overwrite").parquet(figures_path)
        finally:
            rows.unpersist()

    _run(exports.writeStream.foreachBatch(update), checkpoint, trigger)
    return read_batches(spark, changes_path)
