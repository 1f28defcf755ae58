"""Running totals over a whole table in a fixed order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.sources.scratch import stored


def offsets(parts: DataFrame, part: str, total: Column, by: list[str] | None = None) -> DataFrame:
    """(by, part, offset): what all earlier parts add up to, per ``by``.

    A part is what one task wrote, so the window sees one row per task and group.
    """
    sums = parts.groupBy(*(by or []), part).agg(total.alias("total"))
    before = (Window.partitionBy(*(by or [])).orderBy(part)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sums.withColumn("offset", F.coalesce(F.sum("total").over(before), F.lit(0)))
            .drop("total"))


def numbered(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """``rows`` with their numbers 1, 2, 3, ... in the given order as column ``name``.

    The order should tell all rows apart: equal ones are sorted by one task.
    """
    at = F.monotonically_increasing_id()
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(name, at), f"numbered-{name}")
    # The upper bits of such an id are the task, the lower 33 the row in it.
    placed = placed.withColumn("part", F.shiftright(name, 33))
    return (placed.join(F.broadcast(offsets(placed, "part", F.count(F.lit(1)))), "part")
            .withColumn(name, F.col("offset") + F.col(name).bitwiseAND((1 << 33) - 1) + 1)
            .drop("part", "offset"))
