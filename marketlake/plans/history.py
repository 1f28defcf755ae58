"""Customers over time: how each record changed, and what it said when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlake.sources.tables import read_tables


def customer_history(changes: DataFrame) -> DataFrame:
    """Every state of a customer record with the period in which it held.

    ``valid_to`` is exclusive and null for the current state. Of different versions saved
    at the same time the greatest counts, by address first. Saving a record unchanged
    starts no new state; a state that returns later does.
    """
    version = F.max(F.struct("address", "country", "full_name", "date_of_birth"))
    versions = changes.groupBy("document_number", "updated_at").agg(version.alias("state"))
    by_time = Window.partitionBy("document_number").orderBy("updated_at")
    states = (versions.withColumn("changed", ~F.col("state").eqNullSafe(F.lag("state").over(by_time)))
              .where("changed"))
    return states.select("document_number", "state.full_name", "state.date_of_birth", "state.address",
                         "state.country", F.col("updated_at").alias("valid_from"),
                         F.lead("updated_at").over(by_time).alias("valid_to"))


def order_buyer_at_purchase(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each distinct order with the buyer's name, address and country at its time; nulls
    where the buyer was not known yet."""
    orders = orders.select("id", "order_datetime", "customer_document_number").distinct()
    states = customer_history(changes)
    held = ((orders["customer_document_number"] == states["document_number"])
            & (states["valid_from"] <= orders["order_datetime"])
            & (states["valid_to"].isNull() | (orders["order_datetime"] < states["valid_to"])))
    return orders.join(states, held, "left").select(*orders.columns, "full_name", "address", "country")


def run_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_history(*read_tables(spark, source_dir, "b2b_customer_change"))


def run_order_buyer_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_buyer_at_purchase(*read_tables(spark, source_dir, "b2b_order", "b2b_customer_change"))
