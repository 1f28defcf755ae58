"""Sales by every combination of country, product, month and status, for dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.functions.convert import month_start, quantity_int, trim_blanks
from marketlake.plans.customers import customer_dedup
from marketlake.plans.merge import merge_orders
from marketlake.sources.scratch import stored
from marketlake.sources.tables import read_tables

DIMENSIONS = ["country", "product_id", "month", "status"]
OF_ORDER = ["country", "month", "status"]


def _cube(rows: DataFrame, dimensions: list[str], always: list[str]) -> DataFrame:
    """Subtotals of ``rows`` (orders, units, revenue) over all subsets of ``dimensions``, each with ``always``."""
    cells = (rows.groupBy(*always, *dimensions)
             .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    subsets = reduce(lambda some, d: some + [[*s, d] for s in some], dimensions, [always])
    return cells.groupingSets([[F.col(d) for d in s] for s in subsets], *always, *dimensions).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS if d in always + dimensions])
        .alias("grouped_by"),
        F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


def sales_cube(lines: DataFrame, orders: DataFrame, buyers: DataFrame, n: int = 10) -> DataFrame:
    """Orders, units and revenue of every group with at least ``n`` different orders.

    ``orders`` has one row per id and ``buyers`` one per document number. ``grouped_by`` names the
    fixed dimensions; the others are null. Lines are first added up per order and product,
    and per order: each order is then one row in any group with a product, or one in any group
    without, so orders can be counted by adding up and the cube is made from a small table of
    totals instead of from lines.
    """
    known = (orders.join(buyers.select("document_number", "country"),
                         F.col("customer_document_number") == F.col("document_number"), "left")
             .select(F.col("id").alias("order_id"), "country", month_start("order_datetime").alias("month"),
                     F.upper(trim_blanks("status")).alias("status")))
    sold = lines.groupBy("order_id", "product_id").agg(
        F.coalesce(F.sum(quantity_int("quantity")), F.lit(0)).alias("units"), F.sum("total").alias("revenue"))
    sold = stored(sold.join(known, "order_id").withColumn("orders", F.lit(1)), "sold-per-order")
    per_order = sold.groupBy("order_id", *OF_ORDER).agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.lit(1).alias("orders"))
    by_product = _cube(sold, OF_ORDER, ["product_id"])
    others = _cube(per_order, OF_ORDER, []).withColumn("product_id", F.lit(None).cast("long"))
    return (by_product.unionByName(others).where(F.col("orders") >= n)
            .select("grouped_by", *DIMENSIONS, "orders", "units", F.col("revenue").cast("decimal(20,2)").alias("revenue")))


def run_sales_cube(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    lines, orders, customers = read_tables(spark, source_dir, "b2b_order_line", "b2b_order", "b2b_customer")
    return sales_cube(lines, merge_orders(None, orders), customer_dedup(customers), n)
