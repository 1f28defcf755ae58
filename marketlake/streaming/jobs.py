"""Incremental versions of the log ingestion, device counts, login countries,
hourly traffic and order-line conversion.

All jobs run with ``trigger(availableNow=True)`` by default: they process
every file not yet recorded in their checkpoint and stop, which is how a
scheduled incremental run behaves; pass ``trigger={"processingTime": ...}``
to run continuously instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.functions.convert import quantity_int
from marketlake.operators.quality import conform
from marketlake.operators.range_join import join_points_to_ranges
from marketlake.plans.geo import login_requests
from marketlake.plans.weblog import WEBLOG_COLUMNS, parse_lines
from marketlake.session import ensure_utc
from marketlake.sources.files import exists

DEFAULT_TRIGGER = {"availableNow": True}


def _run(writer, checkpoint: str, trigger: dict | None):
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(**(trigger or DEFAULT_TRIGGER)).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """A table written one folder per micro-batch, without the batch column."""
    return spark.read.parquet(root).drop("batch")


def ingest_new_logs(lines: DataFrame, weblogs_path: str, quarantine_path: str,
                    checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Parse unseen log files into weblogs (append) and set malformed lines aside.

    ``lines`` is a streaming (file_name, line) DataFrame. Each micro-batch is
    parsed once, written to ``batch=<id>`` folders of both tables (a replay
    replaces its own folder) and the weblogs table is returned as read back.
    """
    spark = lines.sparkSession
    ensure_utc(spark)
    parsed = parse_lines(lines).select("file_name", "line", "reason", *WEBLOG_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.where("reason IS NULL").select(*WEBLOG_COLUMNS)
             .write.mode("overwrite").parquet(_batch_folder(weblogs_path, batch_id)))
            (batch.where("reason IS NOT NULL").select("file_name", "line", "reason")
             .write.mode("overwrite").parquet(_batch_folder(quarantine_path, batch_id)))
        finally:
            batch.unpersist()

    _run(parsed.writeStream.foreachBatch(write_batch), checkpoint, trigger)
    return read_batches(spark, weblogs_path)


def device_counts_stream(lines: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> DataFrame:
    """Requests per device label, kept in the checkpoint's state and republished
    to ``table_path`` after every micro-batch."""
    spark = lines.sparkSession
    ensure_utc(spark)
    requests = parse_lines(lines).where(F.col("reason").isNull())
    counts = requests.groupBy("device_id").agg(F.count(F.lit(1)).alias("entries"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)
    return spark.read.parquet(table_path)


def login_country_stream(lines: DataFrame, ranges: DataFrame, table_path: str,
                         checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Distinct login addresses per country, with seen (country, address) pairs kept
    in the checkpoint, so an address seen again later never counts twice.

    After each micro-batch the counts are republished to ``table_path`` and
    the leading country (ties by name) to ``table_path + '_top'``.
    """
    spark = lines.sparkSession
    ensure_utc(spark)
    requests = parse_lines(lines).where(F.col("reason").isNull())
    ips = login_requests(requests).select("ipnumber")
    located = join_points_to_ranges(ips, ranges.select("ip_start", "ip_end", "country"))
    seen = located.select("country", "ipnumber").dropDuplicates(["country", "ipnumber"])
    counts = seen.groupBy("country").agg(F.count(F.lit(1)).alias("login_ips"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(table_path)
            (batch.orderBy(F.desc("login_ips"), F.asc("country")).limit(1)
             .write.mode("overwrite").parquet(f"{table_path}_top"))
        finally:
            batch.unpersist()

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)
    return spark.read.parquet(table_path)


def hourly_requests_stream(lines: DataFrame, table_path: str, checkpoint: str,
                           lateness: str = "2 hours", trigger: dict | None = None) -> DataFrame:
    """Requests per UTC hour, each hour emitted once the watermark (newest request
    time minus ``lateness``) has passed its end; later lines are dropped.

    Written by an exactly-once Parquet file sink; returns the hours closed so far.
    The number of lines dropped as too late in this run is appended to
    ``table_path + '_late'`` (one row per run): all lines of the hours that the watermark
    has passed, counted by a second query without one, less those in the table.
    """
    spark = lines.sparkSession
    ensure_utc(spark)
    requests = parse_lines(lines).where(F.col("reason").isNull()).select("date_time")
    hourly = (requests.withWatermark("date_time", lateness)
              .groupBy(F.window("date_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("requests"))
              .select(F.col("window.start").alias("hour"), "requests"))
    query = _run(hourly.writeStream.outputMode("append").format("parquet")
                 .option("path", table_path), checkpoint, trigger)

    def count_all(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.date_trunc("hour", "date_time").alias("hour"))
         .agg(F.count(F.lit(1)).alias("requests"))
         .write.mode("overwrite").parquet(_batch_folder(f"{table_path}_seen", batch_id)))

    _run(requests.writeStream.foreachBatch(count_all), f"{checkpoint}_seen", trigger)
    closed = spark.read.parquet(table_path)
    progress = query.lastProgress
    if progress is not None and progress.eventTime:
        passed = F.lit(progress.eventTime["watermark"]).cast("timestamp")
        seen = (read_batches(spark, f"{table_path}_seen")
                .where(F.col("hour") + F.expr("INTERVAL 1 HOUR") <= passed))
        total = lambda df, column: df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]
        before = (total(spark.read.parquet(f"{table_path}_late"), "dropped_lines")
                  if exists(spark, f"{table_path}_late") else 0)
        dropped = total(seen, "requests") - total(closed, "requests") - before
        spark.createDataFrame([(str(query.runId), dropped)], "run_id string, dropped_lines bigint") \
            .write.mode("append").parquet(f"{table_path}_late")
    return closed


def conform_order_lines_stream(rows: DataFrame, sales_path: str, quarantine_path: str,
                               checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Convert quantities of arriving order lines; unconvertible rows go to quarantine.

    Returns the sales table (converted rows, quantity as int) as read back.
    """
    spark = rows.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            loaded, rejected = conform(batch, {"quantity": quantity_int("quantity")})
            loaded.write.mode("overwrite").parquet(_batch_folder(sales_path, batch_id))
            rejected.write.mode("overwrite").parquet(_batch_folder(quarantine_path, batch_id))
        finally:
            batch.unpersist()

    _run(rows.writeStream.foreachBatch(write_batch), checkpoint, trigger)
    return read_batches(spark, sales_path)
