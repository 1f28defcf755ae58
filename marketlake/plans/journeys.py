"""What visitors do on the site: their way through its sections, products looked at, and
users who turn up in two countries at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlake.functions.convert import month_start, route_of
from marketlake.operators.range_join import join_points_to_ranges
from marketlake.plans.sales import revenue_by_product_month
from marketlake.plans.traffic import SESSION_GAP_SECONDS
from marketlake.plans.weblog import read_requests
from marketlake.sources.scratch import stored
from marketlake.sources.tables import read_table, read_tables

CHUNK_SECONDS = 3600
JUMP_SECONDS = 3600


def visitor_flow(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Steps between the sections of the site, and how many addresses took each.

    A session's first step comes from null and its last one leads to null. Requests are
    followed within one address and hour; only the last request of an hour and the first of
    the next are then compared per address, so a busy gateway is spread over many tasks.
    """
    section = F.substring_index(route_of("path"), "/", 2)
    visits = stored(requests.groupBy("ipnumber", "date_time", section.alias("section"))
                    .agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("chunk", F.floor(F.unix_timestamp("date_time") / CHUNK_SECONDS)),
                    "visits")
    visit = F.struct("date_time", "section")
    in_chunk = Window.partitionBy("ipnumber", "chunk").orderBy("date_time", "section")
    inside = (visits.select("ipnumber", F.lag(visit).over(in_chunk).alias("a"), visit.alias("b"))
              .where("a IS NOT NULL"))
    chunks = visits.groupBy("ipnumber", "chunk").agg(F.min(visit).alias("first"), F.max(visit).alias("last"))
    by_chunk = Window.partitionBy("ipnumber").orderBy("chunk")
    between = chunks.select("ipnumber", F.lag("last").over(by_chunk).alias("a"), F.col("first").alias("b"))
    ends = (chunks.groupBy("ipnumber").agg(F.max("last").alias("a"))
            .select("ipnumber", "a", F.lit(None).cast(inside.schema["b"].dataType).alias("b")))

    # A long pause ends one session and begins another.
    pause = F.unix_timestamp("b.date_time") - F.unix_timestamp("a.date_time")
    step = lambda a, b: F.struct(a.alias("from_section"), b.alias("to_section"))
    none, left, reached = F.lit(None).cast("string"), F.col("a.section"), F.col("b.section")
    taken = F.when(pause <= gap_seconds, F.array(step(left, reached))).otherwise(
        F.array_compact(F.array(F.when(F.col("a").isNotNull(), step(left, none)),
                                F.when(F.col("b").isNotNull(), step(none, reached)))))
    steps = (inside.union(between).union(ends).select("ipnumber", F.inline(taken))
             .withColumn("n", F.lit(1).cast("long")))
    again = visits.where("n > 1").select("ipnumber", F.col("section").alias("from_section"),
                                         F.col("section").alias("to_section"), F.col("n") - 1)
    return (steps.union(again).groupBy("from_section", "to_section", "ipnumber").agg(F.sum("n").alias("n"))
            .groupBy("from_section", "to_section")
            .agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("visitors")))


def product_views_and_sales(requests: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Page views and visitors beside units sold, per product and month with any views."""
    number = F.regexp_extract(route_of("path"), r"^/product/([0-9]+)\z", 1).try_cast("bigint")
    views = stored(requests.select(number.alias("product_id"), month_start("date_time").alias("month"),
                                   "ipnumber")
                   .where("product_id IS NOT NULL").groupBy("product_id", "month")
                   .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("ipnumber").alias("visitors")),
                   "product-views")
    # One row per calendar month.
    months = F.broadcast(views.select("month").distinct())
    sold = (revenue_by_product_month(lines, orders).select("product_id", "month", "units")
            .join(months, "month", "left_semi"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return (views.join(sold, ["product_id", "month"], "full")
            .select("product_id", "month", zero("views"), zero("visitors"), zero("units"),
                    (F.coalesce("units", F.lit(0)) / F.col("views")).alias("units_per_view")))


def login_country_jumps(requests: DataFrame, ranges: DataFrame,
                        max_seconds: int = JUMP_SECONDS) -> DataFrame:
    """Pairs of countries from which one user sent requests within ``max_seconds``.

    Addresses in no country or in several are left out. A user has at most one row per
    country and second. Each is compared only with the next one from every other country in its own
    and the following time slot, so a login shared by many costs no more than its rows.
    """
    seen = requests.where("user IS NOT NULL").select("user", "ipnumber", "date_time").distinct()
    places = (join_points_to_ranges(seen.select("ipnumber").distinct(),
                                    ranges.select("ip_start", "ip_end", "country"))
              .groupBy("ipnumber").agg(F.min("country").alias("country"), F.max("country").alias("other"))
              .where("country = other AND country <> '-'").select("ipnumber", "country"))
    second = F.unix_timestamp("date_time")
    visits = stored(seen.join(places, "ipnumber").select("user", "country", second.alias("second")).distinct(),
                    "user-countries")
    # Two visits at most max_seconds apart share the slot of the earlier one.
    slot = F.floor(F.col("second") / max(max_seconds, 1))
    slots = visits.withColumn("slot", F.explode(F.array(slot, slot - 1)))
    met = (slots.groupBy("user", "slot").agg(F.collect_set("country").alias("countries"))
           .where(F.size("countries") > 1))
    pairs = (slots.join(met, ["user", "slot"])
             .withColumn("other", F.explode(F.array_remove("countries", F.col("country"))))
             .withColumns({"country_a": F.least("country", "other"), "country_b": F.greatest("country", "other")}))
    later = (Window.partitionBy("user", "slot", "country_a", "country_b").orderBy(F.desc("second"))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    following = lambda country: F.min(F.when(F.col("country") == F.col(country), F.col("second"))).over(later)
    gap = F.when(F.col("country") == F.col("country_a"), F.col("next_b")).otherwise(F.col("next_a")) - F.col("second")
    return (pairs.withColumns({"next_a": following("country_a"), "next_b": following("country_b")})
            .withColumn("gap", gap).where(F.col("gap") <= max_seconds)
            .groupBy("user", "country_a", "country_b")
            .agg(F.min("gap").alias("min_gap_seconds"), F.timestamp_seconds(F.min("second")).alias("first_seen")))


def run_visitor_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitor_flow(read_requests(spark, source_dir))


def run_product_views_and_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_views_and_sales(read_requests(spark, source_dir),
                                   *read_tables(spark, source_dir, "b2b_order_line", "b2b_order"))


def run_login_country_jumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return login_country_jumps(read_requests(spark, source_dir), read_table(spark, source_dir, "ip_range"))
