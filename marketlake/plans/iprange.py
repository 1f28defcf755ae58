"""Checks and summaries of the IPv4-range table: validation, merging and address space.

The table is a fixed-size reference table (tens of thousands of ranges), but
every step still runs as distributed interval operators: no step pulls the
table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.operators.intervals import IPV4_MAX, gaps, islands, overlapping_pairs
from marketlake.sources.tables import read_table

RANGE_COLUMNS = ["ip_start", "ip_end", "country_abbr", "country"]


def valid_ranges(ranges: DataFrame) -> DataFrame:
    """Distinct rows with ``ip_start <= ip_end``."""
    return ranges.select(*RANGE_COLUMNS).distinct().where(F.col("ip_start") <= F.col("ip_end"))


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Reversed, repeated and overlapping ranges and unassigned gaps (kind, bounds, rows)."""
    occurrences = ranges.groupBy(*RANGE_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    reversed_ = (occurrences.where(F.col("ip_start") > F.col("ip_end"))
                 .select(F.lit("reversed").alias("kind"), "ip_start", "ip_end", "rows"))
    repeats = (occurrences.where(F.col("rows") >= 2)
               .select(F.lit("repeat").alias("kind"), "ip_start", "ip_end", "rows"))
    valid = valid_ranges(ranges)
    overlaps = (overlapping_pairs(valid, ident=["country_abbr", "country"])
                .select(F.lit("overlap").alias("kind"), "ip_start", "ip_end",
                        F.lit(2).cast("bigint").alias("rows")))
    holes = gaps(valid).select(F.lit("gap").alias("kind"), "ip_start", "ip_end",
                               F.lit(0).cast("bigint").alias("rows"))
    return reversed_.unionByName(repeats).unionByName(overlaps).unionByName(holes)


def merge_adjacent(ranges: DataFrame) -> DataFrame:
    """Maximal ranges per (country_abbr, country) from overlapping or touching ranges."""
    merged = islands(valid_ranges(ranges), ["country_abbr", "country"])
    return merged.select("country_abbr", "country", "ip_start", "ip_end", "ranges")


def space_by_country(ranges: DataFrame) -> DataFrame:
    """Addresses held by each country, overlaps within a country counted once."""
    merged = islands(ranges.where(F.col("ip_start") <= F.col("ip_end"))
                     .select(*RANGE_COLUMNS).distinct(), ["country_abbr", "country"])
    size = F.col("ip_end") - F.col("ip_start") + F.lit(1)
    return (merged.groupBy("country_abbr", "country").agg(F.sum(size).cast("bigint").alias("addresses"))
            .withColumn("share", F.col("addresses") / F.lit(float(IPV4_MAX + 1))))


def run_ip_range_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_ranges(read_table(spark, source_dir, "ip_range"))


def run_ip_range_merge_adjacent(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge_adjacent(read_table(spark, source_dir, "ip_range"))


def run_ip_space_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return space_by_country(read_table(spark, source_dir, "ip_range"))
