"""Differences between two tables, found without comparing what is equal.

Both tables are summarised by ranges of hashed keys: how many rows a range has and the sum of
their hashes. Only ranges that differ are summarised again, more finely, and only the rows of
the fine ranges that still differ are compared. Two tables that differ in a few rows cost one
scan of each and a shuffle of one row per range and task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

RANGES = 4096
LEVELS = 2


def _range(keys: list[str], level: int) -> Column:
    """The range of a row's key on a level; ranges of different levels cut across each other."""
    return F.pmod(F.xxhash64(F.lit(level), *keys), F.lit(RANGES)).cast("int")


def _summary(rows: DataFrame, keys: list[str], level: int, side: str) -> DataFrame:
    rows_hash = F.xxhash64(*rows.columns).cast("decimal(20,0)")
    return (rows.groupBy(_range(keys, level).alias("range"))
            .agg(F.count(F.lit(1)).alias(f"{side}_n"), F.sum(rows_hash).alias(f"{side}_sum")))


def _only_different(left: DataFrame, right: DataFrame, keys: list[str], level: int) -> tuple[DataFrame, DataFrame]:
    """Both tables without the ranges that are equal on this level."""
    both = _summary(left, keys, level, "left").join(_summary(right, keys, level, "right"), "range", "full")
    same = F.col("left_n").eqNullSafe(F.col("right_n")) & F.col("left_sum").eqNullSafe(F.col("right_sum"))
    # At most ``RANGES`` numbers.
    ranges = [row[0] for row in both.where(~same).select("range").collect()]
    if len(ranges) == RANGES:
        return left, right
    differs = _range(keys, level).isin(ranges) if ranges else F.lit(False)
    return left.where(differs), right.where(differs)


def table_diff(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Every different row that the tables don't hold equally often.

    Both need the same columns. Adds ``left_rows`` and ``right_rows``, how often the row occurs on
    either side, and ``change``: ``added`` when its key has no row on the left, ``removed`` when it
    has none on the right, else ``changed``. Nulls equal nulls, in keys too; row order is ignored.
    """
    columns = left.columns
    right = right.select(*columns)
    for level in range(LEVELS):
        left, right = _only_different(left, right, keys, level)
    sides = left.withColumn("_side", F.lit(0)).unionByName(right.withColumn("_side", F.lit(1)))
    counted = sides.groupBy(*columns).agg(F.count_if(F.col("_side") == 0).alias("left_rows"),
                                          F.count_if(F.col("_side") == 1).alias("right_rows"))
    present = (counted.groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
               .agg(F.sum("left_rows").alias("_left"), F.sum("right_rows").alias("_right")))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    change = (F.when(F.col("_left") == 0, "added").when(F.col("_right") == 0, "removed").otherwise("changed"))
    return (counted.where("left_rows <> right_rows").join(present, same_key)
            .select(*columns, "left_rows", "right_rows", change.alias("change")))
