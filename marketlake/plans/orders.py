"""Order-level analyses: totals, reconciliation, status, revenue over time, customers.

Order headers may repeat exactly or appear twice with different statuses;
each analysis states which distinct projection of ``b2b_order`` it counts,
so repeats never inflate revenue. Per-customer time scans use the chunked
operators of :mod:`marketlake.operators.ordered`, because one large reseller
places a sizeable share of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlake.functions.convert import month_start, quantity_int, trim_blanks
from marketlake.operators.broadcast import bounded_broadcast
from marketlake.operators.ordered import count_strictly_before, previous_row
from marketlake.plans.sales import customer_country_pairs
from marketlake.sources.scratch import stored
from marketlake.sources.tables import read_table

DEFAULT_AS_OF = "2022-08-01 00:00:00"
QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _ntz(text: str) -> F.Column:
    return F.lit(text).cast("timestamp_ntz")


def order_rows(orders: DataFrame) -> DataFrame:
    """Distinct (id, order_datetime, customer, total) rows: status is ignored."""
    return orders.select("id", "order_datetime", "customer_document_number", "total").distinct()


def order_totals(lines: DataFrame) -> DataFrame:
    """Line count and exact sum of line totals per order id of the lines."""
    return (lines.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("total").cast("decimal(20,2)").alias("total")))


def order_total_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Header totals that disagree with their lines, headers without lines, lines without headers."""
    sums = lines.groupBy("order_id").agg(F.sum("total").cast("decimal(20,2)").alias("lines_total"))
    # Hash-partition the headers by order id once: the distinct (id, total)
    # step and the join with the line sums both reuse that partitioning.
    headers = (orders.select(F.col("id").alias("order_id"), F.col("total").alias("header_total"))
               .repartition("order_id").distinct())
    joined = headers.join(sums, "order_id", "full")
    mismatch = (F.col("header_total").isNull() | F.col("lines_total").isNull()
                | (F.col("header_total") != F.col("lines_total")))
    return joined.where(mismatch).select("order_id", "header_total", "lines_total")


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Distinct orders per month and normalised (trimmed, upper-case) status."""
    status = F.upper(trim_blanks("status"))
    return (orders.select(month_start("order_datetime").alias("month"), status.alias("status"), "id")
            .groupBy("month", "status").agg(F.countDistinct("id").alias("orders")))


def _orders_with_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows with each country of their customer (NULL when unknown or missing)."""
    rows = order_rows(orders)
    countries = customer_country_pairs(customers)
    return (rows.join(countries, rows["customer_document_number"] == countries["document_number"],
                      "left").drop("document_number"))


def revenue_by_country_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    joined = _orders_with_country(orders, customers)
    return (joined.groupBy("country", month_start("order_datetime").alias("month"))
            .agg(F.countDistinct("id").alias("orders"),
                 F.sum("total").cast("decimal(20,2)").alias("revenue")))


def running_revenue_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue per country with its running total (one row per country-month)."""
    monthly = revenue_by_country_month(orders, customers)
    running = Window.partitionBy("country").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select("country", "month", "revenue",
                          F.sum("revenue").over(running).cast("decimal(30,2)")
                          .alias("cumulative_revenue"))


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    rows = order_rows(orders).where(F.col("customer_document_number").isNotNull())
    return (rows.groupBy("customer_document_number")
            .agg(F.countDistinct("id").alias("orders"),
                 F.sum("total").cast("decimal(20,2)").alias("revenue"),
                 F.min("order_datetime").alias("first_order"),
                 F.max("order_datetime").alias("last_order")))


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Each customer's orders with the previous order (by time, then id) and the gap."""
    events = (orders.where(F.col("customer_document_number").isNotNull())
              .select("customer_document_number", F.col("id").alias("order_id"),
                      "order_datetime").distinct())
    # Hour chunks: a large reseller's orders are scanned an hour at a time.
    hour = F.floor(F.unix_timestamp(F.col("order_datetime").cast("timestamp")) / F.lit(3600))
    with_prev = previous_row(events, ["customer_document_number"], ["order_datetime", "order_id"],
                             chunk=hour, out="_prev")
    gap = (F.unix_timestamp(F.col("order_datetime").cast("timestamp"))
           - F.unix_timestamp(F.col("_prev.order_datetime").cast("timestamp")))
    return with_prev.select("customer_document_number", "order_id", "order_datetime",
                            F.col("_prev.order_id").alias("previous_order_id"),
                            gap.cast("bigint").alias("gap_seconds"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per cohort (month of first order) and months since it."""
    active = (orders.where(F.col("customer_document_number").isNotNull())
              .select("customer_document_number", month_start("order_datetime").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_document_number").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = (active.join(cohorts, "customer_document_number")
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "customers", "cohort_size"))


def customer_rfm(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency (days), frequency and monetary value per customer before ``as_of``."""
    rows = order_rows(orders).where(F.col("customer_document_number").isNotNull()
                                    & (F.col("order_datetime") < _ntz(as_of)))
    seconds = (F.unix_timestamp(_ntz(as_of).cast("timestamp"))
               - F.unix_timestamp(F.max("order_datetime").cast("timestamp")))
    return (rows.groupBy("customer_document_number")
            .agg(F.floor(seconds / F.lit(86400)).cast("int").alias("recency_days"),
                 F.countDistinct("id").alias("frequency"),
                 F.sum("total").cast("decimal(20,2)").alias("monetary")))


def customer_rfm_segments(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """RFM scores 1..5: score = 1 + floor(5 * worse / N), worse = customers strictly worse."""
    rfm = stored(customer_rfm(orders, as_of), "customer-rfm")
    total = rfm.agg(F.count(F.lit(1)).alias("_n"))
    scored = rfm
    for measure, descending, score in (("recency_days", True, "r_score"),
                                       ("frequency", False, "f_score"),
                                       ("monetary", False, "m_score")):
        worse = count_strictly_before(rfm.select(measure), measure, descending=descending,
                                      out=f"_{score}_worse").drop("count")
        scored = scored.join(worse, measure)
    scored = scored.crossJoin(F.broadcast(total))
    return scored.select(
        "customer_document_number", "recency_days", "frequency", "monetary",
        *[(F.lit(1) + F.floor(F.lit(5) * F.col(f"_{s}_worse") / F.col("_n"))).cast("int").alias(s)
          for s in ("r_score", "f_score", "m_score")])


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.select(F.col("customer_document_number").alias("document_number")).distinct()
    return (customers.join(buyers, "document_number", "left_anti")
            .groupBy("document_number")
            .agg(F.min("full_name").alias("full_name"), F.min("country").alias("country")))


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = (orders.where(F.col("customer_document_number").isNotNull())
                    .groupBy(F.col("customer_document_number").alias("document_number"))
                    .agg(F.countDistinct("id").alias("_orders")))
    joined = per_customer.join(customer_country_pairs(customers), "document_number")
    return (joined.groupBy("country")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("_orders") >= 2, True)).alias("repeat_buyers"))
            .withColumn("rate", F.col("repeat_buyers") / F.col("buyers")))


def approx_order_total_quantiles(orders: DataFrame,
                                 probabilities: list[float] = QUANTILE_PROBABILITIES,
                                 accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style approximate quantiles of distinct (id, total) pairs."""
    pairs = orders.select("id", "total").distinct()
    q = pairs.agg(F.percentile_approx("total", probabilities, accuracy).alias("_q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (q.select(F.posexplode("_q").alias("_i", "value"))
            .select(F.get(probs, F.col("_i")).alias("p"),
                    F.col("value").cast("decimal(10,2)").alias("value")))


def price_order_lines(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Price each line from the inventory when its product has exactly one price."""
    prices = bounded_broadcast(inventory.groupBy("product_id")
              .agg(F.min("price").alias("_min"), F.max("price").alias("_max"))
              .select("product_id", F.when(F.col("_min") == F.col("_max"), F.col("_min"))
                      .alias("unit_price")))
    priced = lines.join(prices, "product_id", "left")
    qty = quantity_int("quantity")
    return priced.select("order_id", "product_id", qty.alias("quantity"), "unit_price",
                         (F.col("unit_price") * qty).cast("decimal(21,2)").alias("line_total"))


def order_line_total_mismatch(lines: DataFrame) -> DataFrame:
    """Order lines whose total is not their converted quantity times their unit price.

    Lines without a convertible quantity or without a unit price cannot be
    checked and are listed with a NULL ``expected_total``; identical lines
    each appear.
    """
    qty = quantity_int("quantity")
    expected = (F.col("price_per_unit") * qty).cast("decimal(21,2)")
    checked = lines.select("order_id", "product_id", "quantity", "price_per_unit", "total",
                           expected.alias("expected_total"))
    return checked.where(F.col("expected_total").isNull()
                         | (F.col("expected_total") != F.col("total")))


def _read(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


def run_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_totals(*_read(spark, source_dir, "b2b_order_line"))


def run_order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_total_reconciliation(*_read(spark, source_dir, "b2b_order", "b2b_order_line"))


def run_order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_summary(*_read(spark, source_dir, "b2b_order"))


def run_revenue_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_country_month(*_read(spark, source_dir, "b2b_order", "b2b_customer"))


def run_running_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_revenue_by_country(*_read(spark, source_dir, "b2b_order", "b2b_customer"))


def run_customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_lifetime_value(*_read(spark, source_dir, "b2b_order"))


def run_customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_order_gaps(*_read(spark, source_dir, "b2b_order"))


def run_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(*_read(spark, source_dir, "b2b_order"))


def run_customer_rfm_segments(spark: SparkSession, source_dir: str,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return customer_rfm_segments(*_read(spark, source_dir, "b2b_order"), as_of=as_of)


def run_customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_without_orders(*_read(spark, source_dir, "b2b_customer", "b2b_order"))


def run_repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_purchase_rate(*_read(spark, source_dir, "b2b_order", "b2b_customer"))


def run_approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_total_quantiles(*_read(spark, source_dir, "b2b_order"))


def run_price_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_order_lines(*_read(spark, source_dir, "b2b_order_line", "b2b_inventory"))



def run_order_line_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_line_total_mismatch(*_read(spark, source_dir, "b2b_order_line"))
