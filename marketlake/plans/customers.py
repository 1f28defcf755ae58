"""Customer master data: country name conformance and resolving repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlake.functions.convert import trim_blanks
from marketlake.operators.broadcast import bounded_broadcast
from marketlake.sources.tables import read_table

UNASSIGNED = "-"


def country_name_conformance(customers: DataFrame, ranges: DataFrame) -> DataFrame:
    """Customer country texts matching no IP-range country name, with a suggestion.

    The suggestion is the range country equal to the text once trimmed and
    compared without case.
    """
    names = bounded_broadcast(ranges.where(F.col("country") != UNASSIGNED)
                              .select(F.col("country").alias("_name")).distinct())
    per_value = customers.groupBy("country").agg(
        F.countDistinct("document_number").alias("customers"))
    unmatched = per_value.join(names, per_value["country"] == names["_name"], "left_anti")
    key = F.lower(trim_blanks(F.col("country")))
    suggestions = unmatched.join(names, key == F.lower(F.col("_name")), "left")
    return (suggestions.groupBy("country", "customers")
            .agg(F.min("_name").alias("suggestion"))
            .select("country", "customers", "suggestion"))


def _normalise_text(c: F.Column) -> F.Column:
    return F.regexp_replace(trim_blanks(c), r"\s+", " ")


def customer_dedup(customers: DataFrame) -> DataFrame:
    """One current record per document number.

    Records are compared after trimming and collapsing blanks in text. Among
    the different records of a number, the current one is the version
    delivered most often, then the most complete one (fewest missing fields,
    placeholder birth date counted as missing), then the greatest address
    text so the choice is deterministic. ``versions`` counts the different
    records that were merged.
    """
    placeholder_birth = F.col("date_of_birth") == F.lit("1900-01-01").cast("date")
    normal = customers.select(
        "document_number",
        _normalise_text(F.col("full_name")).alias("full_name"),
        F.when(~placeholder_birth, F.col("date_of_birth")).alias("date_of_birth"),
        _normalise_text(F.col("address")).alias("address"),
        F.nullif(_normalise_text(F.col("country")), F.lit("")).alias("country"))
    versions = normal.groupBy(*normal.columns).agg(F.count(F.lit(1)).alias("_copies"))
    missing = sum(F.col(c).isNull().cast("int") for c in ("full_name", "date_of_birth",
                                                            "address", "country"))
    pick = Window.partitionBy("document_number").orderBy(
        F.desc("_copies"), missing.asc(), F.desc_nulls_last("address"),
        F.desc_nulls_last("full_name"), F.desc_nulls_last("country"),
        F.desc_nulls_last("date_of_birth"))
    count = Window.partitionBy("document_number")
    ranked = (versions.withColumn("_pos", F.row_number().over(pick))
              .withColumn("versions", F.count(F.lit(1)).over(count)))
    return ranked.where(F.col("_pos") == 1).drop("_pos", "_copies")


def run_country_name_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_name_conformance(read_table(spark, source_dir, "b2b_customer"),
                                    read_table(spark, source_dir, "ip_range"))


def run_customer_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_dedup(read_table(spark, source_dir, "b2b_customer"))
