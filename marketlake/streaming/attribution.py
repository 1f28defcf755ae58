"""Which outside site or campaign last brought the visitor who checks out, from arriving logs.

A checkout is credited to the latest request of its address that came from outside, up to ``REACH``
seconds before it. It is decided once no line in time can precede it any more, so a row is never
changed. Of an address are kept its undecided checkouts, the visits since the mark and the one visit before
it: no later checkout can need an older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.plans.weblog import parse_lines
from marketlake.session import ensure_utc
from marketlake.streaming.marks import LATENESS_SECONDS, decide_by_mark

REACH = 24 * 3600
OWN_SITE = "shop.example.com"
FOUND = "ipnumber bigint, checkout_at timestamp, source string, visited_at timestamp"


def request_source(path: Column, referer: Column, own_site: str = OWN_SITE) -> Column:
    """The campaign named in the path's query, else the referring host unless it is the shop; else null."""
    campaign = F.regexp_extract(path, r"^[^?#]*\?(?:[^#]*?&)?utm_source=([^&#]+)", 1)
    host = F.lower(F.regexp_extract(referer, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.coalesce(F.nullif(campaign, F.lit("")), F.when(~host.isin("", own_site), host))


def credit_checkouts(rows: DataFrame, mark: int, moved: int) -> tuple[DataFrame, DataFrame]:
    """The checkouts between the two marks with their sources, and what later ones need."""
    address = Window.partitionBy("ipnumber")
    so_far = address.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    visited = F.when(F.col("source").isNotNull(), F.col("second"))
    visit = F.last(F.when(F.col("source").isNotNull(), F.struct("source", "second")), ignorenulls=True).over(so_far)
    near = F.when(F.col("visit.second") >= F.col("second") - REACH, F.col("visit"))
    found = (rows.withColumn("visit", visit)
             .where((F.col("checkouts") > 0) & (F.col("second") >= mark) & (F.col("second") < moved))
             .select("ipnumber", "second", F.explode(F.array_repeat(near, F.col("checkouts").cast("int"))).alias("visit"))
             .select("ipnumber", F.timestamp_seconds("second").alias("checkout_at"), "visit.source",
                     F.timestamp_seconds("visit.second").alias("visited_at")))
    newest = F.max(F.when(F.col("second") < moved, visited)).over(address)
    kept = (rows.withColumn("newest", newest)
            .where((F.col("second") >= moved) | ((visited == F.col("newest")) & (visited >= moved - REACH))))
    return found, kept


def checkout_sources_stream(lines: DataFrame, table_path: str, checkpoint: str,
                            lateness_seconds: int = LATENESS_SECONDS, trigger: dict | None = None) -> DataFrame:
    """(ipnumber, checkout_at, source, visited_at) of all checkouts decided so far, one row each.

    The mark is the newest request time of earlier micro-batches less ``lateness_seconds``: lines before
    it are dropped, and checkouts before it are decided. Of several sources in one second the smallest
    counts; ``source`` and ``visited_at`` are null if nothing outside led to the checkout.
    """
    ensure_utc(lines.sparkSession)
    source, checkouts = request_source(F.col("path"), F.col("referer")), F.col("path").startswith("/checkout")
    requests = (parse_lines(lines).where("reason IS NULL")
                .select("ipnumber", F.unix_timestamp("date_time").alias("second"), source.alias("source"),
                        checkouts.cast("long").alias("checkouts"))
                .withColumn("step", F.expr("checkouts > 0 OR source IS NOT NULL")))
    return decide_by_mark(requests, {"source": F.min, "checkouts": F.sum}, credit_checkouts, FOUND, table_path, checkpoint,
                          lateness_seconds, trigger)
