"""Upserting order exports into the lake order table, one current row per order id.

Parquet has no MERGE statement, so each merge writes a new version folder
(``<root>/version=<n>``) computed as: rows of the newest export replace the
table's rows of the same id, except that ``PENDING`` never replaces a final status;
within one export the later order time wins, then the larger total. Readers take
the highest version; earlier versions stay readable until removed by a
retention job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketlake.functions.convert import trim_blanks
from marketlake.operators.diff import table_diff
from marketlake.sources.files import is_committed, list_dirs
from marketlake.sources.tables import read_tables

ORDER_COLUMNS = ["id", "order_datetime", "customer_document_number", "total", "status"]
PENDING = "PENDING"


def merge_orders(current: DataFrame | None, export: DataFrame) -> DataFrame:
    """The merged order table: one row per id, newest export first."""
    incoming = export.select(*ORDER_COLUMNS).withColumn("_source", F.lit(1))
    rows = incoming if current is None else current.select(*ORDER_COLUMNS).withColumn(
        "_source", F.lit(0)).unionByName(incoming)
    pending = (F.upper(trim_blanks("status")) == F.lit(PENDING)).cast("int")
    best = Window.partitionBy("id").orderBy(
        pending.asc(), F.desc("_source"), F.desc("order_datetime"), F.desc("total"),
        F.desc("status"), F.desc("customer_document_number"))
    return (rows.withColumn("_pos", F.row_number().over(best))
            .where(F.col("_pos") == 1).select(*ORDER_COLUMNS))


def _versions(spark: SparkSession, root: str) -> dict[int, str]:
    return {int(p.rsplit("version=", 1)[1]): p for p in list_dirs(spark, root)
            if "version=" in p.rsplit("/", 1)[-1]}


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest version whose write was finished."""
    return max((n for n, path in _versions(spark, root).items() if is_committed(spark, path)),
               default=None)


def apply_order_export(spark: SparkSession, root: str, export: DataFrame) -> DataFrame:
    """Merge ``export`` into the latest version under ``root`` and write the next one."""
    version = latest_version(spark, root)
    current = None if version is None else spark.read.parquet(f"{root}/version={version}")
    # The number of an unfinished version is not used again.
    nxt = max(_versions(spark, root), default=-1) + 1
    merge_orders(current, export).write.mode("errorifexists").parquet(f"{root}/version={nxt}")
    return spark.read.parquet(f"{root}/version={nxt}")


def version_of_order() -> Column:
    """An exported row as a value that is greater the newer it is: by the time the shop wrote
    it, then settled before pending, then by its other fields."""
    settled = F.upper(trim_blanks("status")) != F.lit(PENDING)
    return F.struct("updated_at", settled.alias("settled"), "order_datetime", "total", "status",
                    "customer_document_number")


def latest_orders(exports: DataFrame) -> DataFrame:
    """One current row per order id from export rows that carry ``updated_at``, in whatever
    order and however often they were delivered."""
    return (exports.groupBy("id").agg(F.max(version_of_order()).alias("v"))
            .select("id", *[f"v.{c}" for c in ORDER_COLUMNS[1:]]))


def run_table_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the order table differs from what the nightly exports add up to."""
    orders, exports = read_tables(spark, source_dir, "b2b_order", "b2b_order_export")
    return table_diff(orders.select(*ORDER_COLUMNS), latest_orders(exports), ["id"])
