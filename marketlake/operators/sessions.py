"""Gap-based sessionization that stays exact and balanced for hot keys.

Requests are first reduced to one row per (key, instant) with summed
measures (map-side combined, so a hot key shrinks before the shuffle). The
instants of a key are then cut into fixed time chunks and scanned once per
``(key, chunk)`` partition. Only the first instant of a chunk depends on
earlier chunks; that dependency is settled on one summary row per
``(key, chunk)`` (first and last instant, last session start inside the
chunk), scanned per key in chunk order, and joined back. A key therefore
never has to fit in one task, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.session import checkpoint_root


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int,
               measures: dict[str, Column], chunk_seconds: int = 3600) -> DataFrame:
    """One row per session: key, session_start, session_end and summed measures.

    A session starts at a key's first event and at every event more than
    ``gap_seconds`` after the previous one (exactly ``gap_seconds`` continues).
    ``measures`` maps output names to per-event numeric columns to sum.
    """
    epoch = F.unix_timestamp(F.col(ts))
    per_instant = (events.groupBy(key, ts)
                   .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
                   .withColumn("_chunk", F.floor(epoch / F.lit(chunk_seconds))))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(ts)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(F.col(ts)).over(in_chunk)
    inner_start = F.when(prev.isNotNull()
                         & (epoch - F.unix_timestamp(prev) > F.lit(gap_seconds)), F.col(ts))
    # Both the chunk summary and the final labelling read the scanned rows:
    # checkpoint them once (reliably, in the shared checkpoint folder) instead
    # of recomputing the whole input twice.
    checkpoint_root(events.sparkSession)
    scanned = (per_instant.withColumn("_inner_start", inner_start)
               .withColumn("_inner_upto", F.max("_inner_start").over(upto))
               .checkpoint())

    summary = scanned.groupBy(key, "_chunk").agg(F.min(ts).alias("_first"),
                                                 F.max(ts).alias("_last"),
                                                 F.max("_inner_start").alias("_last_inner"))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(by_chunk)
    first_starts = (prev_last.isNull()
                    | (F.unix_timestamp("_first") - F.unix_timestamp(prev_last)
                       > F.lit(gap_seconds)))
    summary = (summary.withColumn("_first_start", F.when(first_starts, F.col("_first")))
               .withColumn("_chunk_last_start", F.coalesce("_last_inner", "_first_start")))
    carried = summary.select(
        key, "_chunk", "_first_start",
        F.max("_chunk_last_start").over(
            by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))

    labelled = scanned.join(carried, [key, "_chunk"]).withColumn(
        "session_start", F.greatest("_inner_upto", "_first_start", "_carry"))
    return (labelled.groupBy(key, "session_start")
            .agg(F.max(ts).alias("session_end"),
                 *[F.sum(name).cast("bigint").alias(name) for name in measures]))
