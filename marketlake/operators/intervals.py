"""Interval algebra over inclusive integer ranges: islands, gaps, overlaps.

Built on :mod:`marketlake.operators.ordered`: ranges are ordered by start and
chunked by the high bits of their start, so no window ever holds a whole
(possibly huge) group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlake.operators.ordered import prefix_max
from marketlake.operators.range_join import join_points_to_ranges

IPV4_MAX = 4294967295
CHUNK_BITS = 16


def _chunk(start: str) -> F.Column:
    return F.shiftright(F.col(start), CHUNK_BITS)


def with_previous_reach(ranges: DataFrame, keys: list[str], start: str = "ip_start",
                        end: str = "ip_end", tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``_reach``: the largest end among ranges before this one (by start) per key."""
    order = [start, end, *(tiebreak or [])]
    return prefix_max(ranges, keys, order, F.col(end), _chunk(start), "_reach", inclusive=False)


def islands(ranges: DataFrame, keys: list[str], start: str = "ip_start", end: str = "ip_end",
            touching: bool = True, tiebreak: list[str] | None = None) -> DataFrame:
    """Merge overlapping (and, when ``touching``, adjacent) ranges per key.

    Returns keys, start, end and ``ranges`` (input rows merged into each island).
    """
    gap = 1 if touching else 0
    reach = with_previous_reach(ranges, keys, start, end, tiebreak)
    opens = F.col("_reach").isNull() | (F.col(start) > F.col("_reach") + F.lit(gap))
    marked = reach.withColumn("_open", F.when(opens, F.col(start)))
    order = [start, end, *(tiebreak or [])]
    labelled = prefix_max(marked, keys, order, F.col("_open"), _chunk(start), "_island")
    return (labelled.groupBy(*keys, "_island")
            .agg(F.min(start).alias(start), F.max(end).alias(end),
                 F.count(F.lit(1)).alias("ranges"))
            .drop("_island"))


def gaps(ranges: DataFrame, start: str = "ip_start", end: str = "ip_end",
         low: int = 0, high: int = IPV4_MAX) -> DataFrame:
    """Maximal runs of [low, high] covered by no range, as (start, end)."""
    reach = with_previous_reach(ranges.select(start, end), [], start, end)
    inner = (reach.where(F.col("_reach").isNotNull()
                         & (F.col(start) > F.col("_reach") + F.lit(1)))
             .select((F.col("_reach") + F.lit(1)).alias(start),
                     (F.col(start) - F.lit(1)).alias(end)))
    bounds = ranges.agg(F.min(start).alias("_lo"), F.max(end).alias("_hi"))
    edges = bounds.select(F.explode(F.array(
        F.struct(F.lit(low).cast("bigint").alias(start),
                 F.coalesce(F.col("_lo") - F.lit(1), F.lit(high).cast("bigint")).alias(end)),
        F.struct(F.coalesce(F.col("_hi") + F.lit(1), F.lit(high + 1).cast("bigint")).alias(start),
                 F.lit(high).cast("bigint").alias(end)))).alias("g")).select("g.*")
    return inner.unionByName(edges.where(F.col(start) <= F.col(end)))


def overlapping_pairs(ranges: DataFrame, start: str = "ip_start", end: str = "ip_end",
                      ident: list[str] | None = None) -> DataFrame:
    """Unordered pairs of distinct ranges sharing addresses, with their intersection.

    Each pair is found once: the later range (by start, end, then ``ident``)
    has its start inside the earlier one, which is a point-in-range join.
    Returns ``a_*`` and ``b_*`` columns plus ``start``/``end`` of the overlap.
    """
    ident = ident or []
    cols = [start, end, *ident]
    earlier = ranges.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    later = ranges.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    pairs = join_points_to_ranges(later, earlier, point=f"b_{start}",
                                  start=f"a_{start}", end=f"a_{end}")
    a_key = F.struct(*[F.col(f"a_{c}") for c in cols])
    b_key = F.struct(*[F.col(f"b_{c}") for c in cols])
    return (pairs.where(a_key < b_key)
            .withColumn(start, F.col(f"b_{start}"))
            .withColumn(end, F.least(F.col(f"a_{end}"), F.col(f"b_{end}"))))
