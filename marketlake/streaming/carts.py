"""Carts left without a checkout, each reported once and as soon as that is certain.

A cart counts as abandoned at its last view if neither a checkout nor another view of the same
address follows within ``PATIENCE``. What is kept of an address is what it did lately, counted per
second, so it is bounded by the lateness allowance however busy the address is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlake.plans.weblog import parse_lines
from marketlake.session import ensure_utc
from marketlake.streaming.marks import LATENESS_SECONDS, decide_by_mark

PATIENCE = 1800
FOUND = "ipnumber bigint, abandoned_at timestamp, cart_views bigint"


def decide_carts(rows: DataFrame, mark: int, moved: int) -> tuple[DataFrame, DataFrame]:
    """The carts whose time for a checkout ended between the two marks, and what later ones need."""
    times = Window.partitionBy("ipnumber").orderBy("second")
    after, due = F.lead("second").over(times), F.col("second") + PATIENCE
    found = (rows.withColumn("after", after)
             .withColumn("cart_views", F.sum("views").over(times.rangeBetween(-PATIENCE, 0)))
             .where((F.col("checkouts") == 0) & (due >= mark) & (due < moved)
                    & (F.col("after").isNull() | (F.col("after") > due)))
             .select("ipnumber", F.timestamp_seconds("second").alias("abandoned_at"), "cart_views"))
    # Views are still counted for carts up to PATIENCE later, which are open for as long again.
    return found, rows.where(F.col("second") >= moved - 2 * PATIENCE)


def abandoned_carts_stream(lines: DataFrame, table_path: str, checkpoint: str,
                           lateness_seconds: int = LATENESS_SECONDS, trigger: dict | None = None) -> DataFrame:
    """(ipnumber, abandoned_at, cart_views) of all carts found abandoned so far.

    ``cart_views`` counts the views of the ``PATIENCE`` seconds up to the last one. The mark is the newest
    request time of earlier micro-batches less ``lateness_seconds``: lines before it are dropped, and
    a cart is decided once its time for a checkout ended before it.
    """
    ensure_utc(lines.sparkSession)
    cart, bought = F.col("path").startswith("/cart"), F.col("path").startswith("/checkout")
    requests = (parse_lines(lines).where("reason IS NULL")
                .select("ipnumber", F.unix_timestamp("date_time").alias("second"), (cart | bought).alias("step"),
                        cart.cast("long").alias("views"), bought.cast("long").alias("checkouts")))
    return decide_by_mark(requests, {"views": F.sum, "checkouts": F.sum}, decide_carts, FOUND, table_path, checkpoint,
                          lateness_seconds, trigger)
