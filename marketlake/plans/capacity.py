"""How busy the web servers get: sessions open at once, and hours out of the ordinary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketlake.plans.traffic import visitor_sessions
from marketlake.plans.weblog import read_requests
from marketlake.sources.scratch import stored


def _every(first: Column, last: Column, step: str) -> Column:
    return F.explode(F.sequence(first, last, F.expr(f"INTERVAL {step}")))


def peak_visitors(sessions: DataFrame) -> DataFrame:
    """Per UTC day the most sessions open in one second, and the first such second.

    Sessions become +1 at their start and -1 in the second after their end, added up per second
    before they are shuffled. Each day then runs through its own changes, starting from what the
    days before left open, so no task holds more than the seconds of a day.
    """
    change = F.inline(F.array(
        F.struct(F.col("session_start").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("session_end") + F.expr("INTERVAL 1 SECOND")).alias("at"), F.lit(-1).alias("change"))))
    # Midnights have a row of their own, since a peak may come over from the day before.
    span = sessions.agg(F.date_trunc("day", F.min("session_start")).alias("first"),
                        F.date_trunc("day", F.max("session_start")).alias("last"))
    midnights = span.select(_every(F.col("first"), F.col("last"), "1 DAY").alias("at"), F.lit(0).alias("change"))
    changes = stored(sessions.select(change).unionByName(midnights).groupBy("at")
                     .agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at")), "open-sessions")
    # One row a day: small enough for a single task.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.groupBy("day").agg(F.sum("change").alias("net"))
               .select("day", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("carried")))
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = (changes.withColumn("within", F.sum("change").over(so_far)).join(F.broadcast(carried), "day")
              .select("day", "at", (F.col("carried") + F.col("within")).alias("open")))
    peak = F.max(F.struct("open", (-F.unix_timestamp("at")).alias("earliest")))
    days = levels.groupBy("day").agg(peak.alias("peak")).join(F.broadcast(span), F.col("day") <= F.to_date("last"))
    return days.select("day", F.col("peak.open").alias("peak_sessions"),
                       F.when(F.col("peak.open") > 0, F.timestamp_seconds(-F.col("peak.earliest"))).alias("peak_at"))


def traffic_anomalies(requests: DataFrame, factor: float = 4) -> DataFrame:
    """Every UTC hour compared with the same hour of the week in all other weeks.

    ``expected`` is the median of those hours and ``spread`` the median distance from it, so a few wild
    weeks move neither. An hour is high or low beyond ``factor`` spreads; a spread below 1, or below
    the square root of ``expected``, is taken for chance and raised to that.
    """
    counted = stored(requests.groupBy(F.date_trunc("hour", "date_time").alias("hour"))
                     .agg(F.count(F.lit(1)).alias("requests")), "requests-per-hour")
    hours = counted.agg(F.min("hour").alias("first"), F.max("hour").alias("last")) \
        .select(_every(F.col("first"), F.col("last"), "1 HOUR").alias("hour"))
    all_hours = hours.join(counted, "hour", "left").withColumn("requests", F.coalesce("requests", F.lit(0)))
    alike = Window.partitionBy(F.dayofweek("hour"), F.hour("hour"))
    known = (all_hours.withColumn("expected", F.median("requests").over(alike))
             .withColumn("spread", F.median(F.abs(F.col("requests") - F.col("expected"))).over(alike)))
    bound = F.lit(float(factor)) * F.greatest("spread", F.lit(1.0), F.sqrt("expected"))
    above = F.col("requests") - F.col("expected")
    verdict = F.when(above > bound, "high").when(-above > bound, "low").otherwise("normal")
    return known.select("hour", "requests", "expected", "spread", verdict.alias("verdict"))


def run_peak_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_visitors(stored(visitor_sessions(read_requests(spark, source_dir)), "sessions"))


def run_traffic_anomalies(spark: SparkSession, source_dir: str, factor: float = 4) -> DataFrame:
    return traffic_anomalies(read_requests(spark, source_dir), factor)
