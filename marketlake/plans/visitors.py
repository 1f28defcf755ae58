"""Distinct and returning visitors over any days, from one small summary per day.

A summary is a theta sketch of the addresses seen on a day. Sketches can be united and
intersected, so questions about weeks and months never read the logs again. Summaries are
only ever appended: a new day, or late lines of an old one, add a file, and a day loaded twice
counts once, because uniting a set with itself changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlake.plans.weblog import read_requests
from marketlake.sources.scratch import scratch_dir

#: Sketches keep up to 2^14 hashes (128 KB): a standard error of 0.8 %.
SKETCH_BITS = 14
SHORT, LONG = 7, 30


def add_daily_summaries(requests: DataFrame, path: str) -> None:
    """Append the summaries of the days in ``requests`` to the table at ``path``."""
    (requests.where("ipnumber IS NOT NULL").groupBy(F.to_date("date_time").alias("day"))
     .agg(F.theta_sketch_agg("ipnumber", SKETCH_BITS).alias("visitors"))
     .write.mode("append").partitionBy("day").parquet(path))


def _united(sketch: Column) -> Column:
    return F.theta_union_agg(sketch, SKETCH_BITS)


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")


def distinct_visitors(summaries: DataFrame, first: str, last: str) -> float:
    """Estimated distinct visitors from day ``first`` to day ``last``, both included."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(_estimate(_united(F.col("visitors")))).first()[0]


def active_visitors(summaries: DataFrame) -> DataFrame:
    """Per day from the first to the last one: visitors of the last 7 and 30 days, and how many of
    the last 7 days' visitors also came in the 7 days before."""
    ends = summaries.agg(F.max("day").alias("last"))
    # Each summary counts towards its own day and the 29 after it.
    age = summaries.crossJoin(F.broadcast(ends)).select(
        "day", "last", "visitors", F.explode(F.sequence(F.lit(0), F.lit(LONG - 1))).alias("age"))
    aged = age.select(F.date_add("day", F.col("age")).alias("day"), "last", "age", "visitors").where("day <= last")
    recent = F.when(F.col("age") < SHORT, F.col("visitors"))
    earlier = F.when(F.col("age").between(SHORT, 2 * SHORT - 1), F.col("visitors"))
    found = aged.groupBy("day").agg(_united(F.col("visitors")).alias("long"), _united(recent).alias("recent"),
                                    _united(earlier).alias("earlier"))
    days = summaries.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return days.join(found, "day", "left").select(
        "day", _estimate(F.col("recent")).alias(f"visitors_{SHORT}d"),
        _estimate(F.col("long")).alias(f"visitors_{LONG}d"),
        _estimate(F.theta_intersection("recent", "earlier")).alias(f"returning_{SHORT}d"))


def run_active_visitors(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Summarise the delivered logs day by day, then answer from the summaries alone."""
    path = path or f"{scratch_dir(spark, 'visitors')}/daily"
    add_daily_summaries(read_requests(spark, source_dir), path)
    return active_visitors(spark.read.parquet(path))
