"""The shop's invoice run: one numbered invoice per customer and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.functions.convert import month_start, trim_blanks
from marketlake.operators.ordered import count_strictly_before
from marketlake.plans.history import customer_history
from marketlake.plans.merge import merge_orders
from marketlake.sources.tables import read_tables


def monthly_invoices(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Invoices over all completed orders with a customer; ``orders`` has one row per id.

    Name, address and country are those the customer had when the month ended, null if it was not known
    by then. Numbers run from 1 without gaps by month, then by customer, and are given by a distributed
    count of the invoices before each one. Orders without a time share an invoice without a month.
    """
    completed = orders.where((F.upper(trim_blanks("status")) == "COMPLETED")
                             & F.col("customer_document_number").isNotNull())
    invoices = (completed.groupBy(month_start("order_datetime").alias("month"), "customer_document_number")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast("decimal(20,2)").alias("total")))
    states = customer_history(changes).select("document_number", "full_name", "address", "country",
                                              "valid_from", "valid_to")
    end = F.add_months("month", 1).cast("timestamp_ntz")
    held = ((F.col("customer_document_number") == F.col("document_number")) & (F.col("valid_from") < end)
            & (F.col("valid_to").isNull() | (F.col("valid_to") >= end)))
    # Month and customer come first and are unique, so whole invoices sort as their numbers run.
    invoice = F.struct("month", "customer_document_number", "full_name", "address", "country", "orders", "total")
    addressed = invoices.join(states, held, "left").select(invoice.alias("invoice"))
    return (count_strictly_before(addressed, "invoice")
            .select((F.col("before") + 1).alias("invoice_number"), "invoice.*"))


def run_monthly_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, changes = read_tables(spark, source_dir, "b2b_order", "b2b_customer_change")
    return monthly_invoices(merge_orders(None, orders), changes)
