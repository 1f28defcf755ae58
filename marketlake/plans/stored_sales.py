"""Orders and their lines stored by order id, so that joining them again and again moves no rows.

Both tables are written once in the same number of buckets. Bucket k of one then only meets
bucket k of the other, and Spark reads the two together in one task instead of shuffling both. That pays
where many reports join orders with lines.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.sales import revenue_by_product_month
from marketlake.sources.scratch import scratch_dir
from marketlake.sources.tables import read_tables

#: Choose it so that a bucket of the lines fits a task, some 500 MB; it can't be changed afterwards.
BUCKETS = 8


def store_by_order(lines: DataFrame, orders: DataFrame, name: str, folder: str,
                   buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Write the catalogue tables ``<name>_lines`` and ``<name>_orders`` below ``folder``; return both as read back.

    Neither table may exist yet. Every row is kept; those without an order id share a bucket.
    """
    for rows, key, part in ((lines, "order_id", "lines"), (orders, "id", "orders")):
        # Rows are dealt as the buckets are, so each bucket is one file.
        (rows.repartition(buckets, key).write.mode("errorifexists").bucketBy(buckets, key).sortBy(key)
         .option("path", f"{folder}/{part}").saveAsTable(f"{name}_{part}"))
    return lines.sparkSession.table(f"{name}_lines"), orders.sparkSession.table(f"{name}_orders")


def run_bucketed_sales(spark: SparkSession, source_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Lines, units and revenue per product and month, from tables stored by order id."""
    tables = read_tables(spark, source_dir, "b2b_order_line", "b2b_order")
    return revenue_by_product_month(*store_by_order(*tables, f"sales_{uuid4().hex}", scratch_dir(spark, "sales"), buckets))
