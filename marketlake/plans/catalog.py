"""Catalogue and inventory analyses: unsold products, stock value, prices and stock cover.

Products, companies and inventory are reference tables of fixed size; order
lines are the growing fact table and are only ever aggregated per product
before meeting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.functions.convert import quantity_int
from marketlake.sources.tables import read_table

DEFAULT_AS_OF = "2022-08-01 00:00:00"


def products_never_sold(products: DataFrame, lines: DataFrame) -> DataFrame:
    # Reduce the lines to distinct product ids first (map-side), so the anti
    # join meets at most one row per catalogue product.
    sold = lines.select(F.col("product_id").alias("id")).distinct()
    return (products.join(sold, "id", "left_anti")
            .groupBy(F.col("id").alias("product_id"))
            .agg(F.min("name").alias("name"), F.max("default_price").alias("default_price")))


def inventory_stock_value(inventory: DataFrame) -> DataFrame:
    value = (F.col("price") * F.col("stock_count")).cast("decimal(30,2)")
    return (inventory.groupBy("company_cuit")
            .agg(F.countDistinct("product_id").alias("products"),
                 F.sum("stock_count").cast("bigint").alias("units"),
                 F.sum(value).cast("decimal(30,2)").alias("stock_value")))


def price_deviation(inventory: DataFrame, products: DataFrame) -> DataFrame:
    list_prices = products.select(F.col("id").alias("product_id"), "default_price").distinct()
    markup = F.when(F.col("default_price") != 0,
                    F.col("price").cast("double") / F.col("default_price").cast("double") - 1)
    return (inventory.join(list_prices, "product_id")
            .select("product_id", "company_cuit", "price", "default_price",
                    markup.cast("double").alias("markup")))


def multi_price_products(inventory: DataFrame) -> DataFrame:
    return (inventory.groupBy("product_id")
            .agg(F.countDistinct("company_cuit").alias("sellers"),
                 F.countDistinct("price").alias("_prices"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .where(F.col("_prices") >= 2)
            .select("product_id", "sellers", "min_price", "max_price",
                    (F.col("max_price") - F.col("min_price")).cast("decimal(11,2)").alias("spread")))


def stock_cover(inventory: DataFrame, lines: DataFrame, orders: DataFrame,
                as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Days of demand (over the last ``days`` days before ``as_of``) the stock covers."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    recent = (orders.where((F.col("order_datetime") >= start) & (F.col("order_datetime") < end))
              .select(F.col("id").alias("order_id"), "order_datetime").distinct())
    sold = (lines.withColumn("qty", quantity_int("quantity"))
            .join(recent, "order_id")
            .groupBy("product_id").agg(F.sum("qty").alias("_sold")))
    stock = inventory.groupBy("product_id").agg(F.sum("stock_count").cast("bigint").alias("stock"))
    joined = stock.join(sold, "product_id", "left")
    sold_30d = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    cover = F.when(sold_30d > 0, F.col("stock") / (sold_30d / F.lit(float(days))))
    return joined.select("product_id", "stock", sold_30d.alias("sold_30d"),
                         cover.cast("double").alias("cover_days"))


def _read(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


def run_products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_never_sold(*_read(spark, source_dir, "b2b_product", "b2b_order_line"))


def run_inventory_stock_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory_stock_value(*_read(spark, source_dir, "b2b_inventory"))


def run_price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_deviation(*_read(spark, source_dir, "b2b_inventory", "b2b_product"))


def run_multi_price_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return multi_price_products(*_read(spark, source_dir, "b2b_inventory"))


def run_stock_cover(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return stock_cover(*_read(spark, source_dir, "b2b_inventory", "b2b_order_line", "b2b_order"),
                       as_of=as_of)
