"""Parsing raw access-log lines into the ``weblogs`` lake table.

Every step is a native column expression (regular expressions, splits,
``try_to_timestamp``), so the parse runs inside whole-stage code generation and
columns a caller does not use are pruned away. Lines are processed
independently: no shuffle, except that an input arriving in fewer splits than
there are cores is spread round-robin first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.functions import weblog as W
from marketlake.functions.convert import ipv4_to_number
from marketlake.session import ensure_utc, lake_home
from marketlake.sources.logs import read_log_files
from marketlake.sources.scratch import stored
from marketlake.sources.tables import read_table

WEBLOG_COLUMNS = ["log", "host", "ipnumber", "path", "user", "date_time", "device_id"]


def spread(raw: DataFrame) -> DataFrame:
    """Round-robin a batch input that arrives in fewer splits than there are cores.

    A file written as one row group would otherwise be parsed by one task. What
    is moved is at most one split per core, however large the cluster.
    """
    if raw.isStreaming:
        return raw
    cores = raw.sparkSession.sparkContext.defaultParallelism
    splits = raw._jdf.queryExecution().toRdd().getNumPartitions()
    return raw if splits >= cores else raw.repartition(cores)


def parse_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """All combined-format fields of each line plus ``reason`` (NULL when well formed).

    Keeps every other input column (such as ``file_name``). The full-line
    regular expression runs once per line inside a generator, which Catalyst
    does not inline into later filters and projections; a second generator
    splits its result once, and the field-level expressions above work on
    short strings. Inputs read as fewer splits than the cluster has cores are
    spread out first (see :func:`spread`).
    """
    line = F.col(line_col)
    joined = spread(raw).select(
        "*", F.inline(F.array(F.struct(W.joined_fields(line).alias("_joined")))))
    layout, fields = W.fields_from_joined(line, F.col("_joined"))
    split = joined.select("*", F.inline(F.array(F.struct(
        layout.alias("_layout_ok"), fields.alias("_fields")))))
    field = {name: F.get(F.col("_fields"), group - 1) for name, group in W.FIELD_GROUPS.items()}
    request = field["request"]
    # Address number and instant feed both the well-formedness filter and the
    # output: a third generator computes them once per line.
    split = split.select("*", F.inline(F.array(F.struct(
        ipv4_to_number(field["host"]).alias("_ipnumber"),
        W.log_timestamp(field["time"]).alias("_date_time")))))
    ipnumber = F.col("_ipnumber")
    date_time = F.col("_date_time")
    reason = (F.when(~F.col("_layout_ok"), F.lit("layout"))
              .when(ipnumber.isNull(), F.lit("host"))
              .when(date_time.isNull(), F.lit("time"))
              .when(W.request_token_count(request) < 2, F.lit("request")))
    passthrough = [c for c in raw.columns]
    return split.select(
        *passthrough,
        line.alias("log"),
        field["host"].alias("host"),
        field["ident"].alias("ident"),
        W.dash_null(field["user"]).alias("user"),
        field["time"].alias("time_text"),
        date_time.alias("date_time"),
        request.alias("request"),
        W.request_token(request, 1).alias("method"),
        W.request_token(request, 2).alias("path"),
        W.request_token(request, 3).alias("protocol"),
        W.dash_null(field["status"]).try_cast("int").alias("status"),
        W.dash_null(field["bytes"]).try_cast("bigint").alias("bytes"),
        W.dash_null(field["referer"]).alias("referer"),
        field["agent"].alias("agent_text"),
        W.dash_null(field["agent"]).alias("agent"),
        ipnumber.alias("ipnumber"),
        W.device_id(field["agent"]).alias("device_id"),
        reason.alias("reason"),
    )


def fail_on_malformed(parsed: DataFrame) -> DataFrame:
    """Stop the job at the first malformed line (the default ingestion mode)."""
    message = F.concat(F.lit("malformed access-log line ("), F.col("reason"), F.lit("): "),
                       F.substring(F.col("log"), 1, 200))
    check = F.when(F.col("reason").isNotNull(), F.raise_error(message)).cast("boolean")
    return parsed.where(F.coalesce(check, F.lit(True)))


def requests(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed requests with the weblogs columns (identical lines all kept)."""
    parsed = parse_lines(raw)
    return parsed.where(F.col("reason").isNull()).select(*keep, *WEBLOG_COLUMNS)


def weblogs(raw: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """The weblogs table: one row per well-formed line.

    ``on_malformed='fail'`` raises on the first malformed line; ``'skip'``
    leaves malformed lines out (use :func:`quarantine` to keep them).
    """
    parsed = parse_lines(raw)
    if on_malformed == "fail":
        parsed = fail_on_malformed(parsed)
    elif on_malformed not in ("skip", "quarantine"):
        raise ValueError(f"unknown on_malformed mode: {on_malformed!r}")
    return parsed.where(F.col("reason").isNull()).select(*WEBLOG_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Malformed lines with their file name and the first reason they fail."""
    return (parse_lines(raw).where(F.col("reason").isNotNull())
            .select("file_name", F.col("line"), "reason"))


def log_fields(raw: DataFrame) -> DataFrame:
    """Every combined-format field of each well-formed line."""
    return (parse_lines(raw).where(F.col("reason").isNull())
            .select("file_name", "line", "host", "user", "date_time", "method", "path",
                    "protocol", "status", "bytes", "referer", "agent"))


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Malformed lines per first failing reason; all four reasons present."""
    spark = raw.sparkSession
    counts = (parse_lines(raw).where(F.col("reason").isNotNull())
              .groupBy("reason").agg(F.count(F.lit(1)).alias("lines")))
    reasons = spark.createDataFrame([(r,) for r in W.REASONS], "reason string")
    return (reasons.join(F.broadcast(counts), "reason", "left")
            .select("reason", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def ingest_weblogs(raw: DataFrame, weblogs_path: str, on_malformed: str = "fail",
                   quarantine_path: str | None = None) -> DataFrame:
    """Overwrite the weblogs table at ``weblogs_path`` from raw lines; return it read back.

    In quarantine mode malformed lines are written, with their file name, to
    ``quarantine_path``. Parsing happens once: the parsed lines are written to shared
    storage, split by whether they are well formed, and each output reads its part.
    """
    spark = raw.sparkSession
    ensure_utc(spark)
    if on_malformed == "quarantine":
        if quarantine_path is None:
            raise ValueError("quarantine mode needs a quarantine_path")
        parsed = stored(parse_lines(raw).select("file_name", "reason", *WEBLOG_COLUMNS,
                                                F.col("reason").isNotNull().alias("malformed")),
                        "parsed-logs", partition_by=["malformed"])
        parsed.where("NOT malformed").select(*WEBLOG_COLUMNS) \
            .write.mode("overwrite").parquet(weblogs_path)
        parsed.where("malformed") \
            .select("file_name", F.col("log").alias("line"), "reason") \
            .write.mode("overwrite").parquet(quarantine_path)
    else:
        weblogs(raw, on_malformed).write.mode("overwrite").parquet(weblogs_path)
    return spark.read.parquet(weblogs_path)


def read_weblogs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ingested weblogs table, for analyses that should not parse logs again.

    Every traffic analysis takes a requests DataFrame; passing this table
    instead of freshly parsed lines reads only the columns it needs.
    """
    return spark.read.parquet(f"{lake_dir}/weblogs")


def read_requests(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed requests parsed from ``<source_dir>/access_log.parquet``."""
    ensure_utc(spark)
    return requests(read_table(spark, source_dir, "access_log"), keep)


def run_weblog_ingest(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                      on_malformed: str = "fail") -> DataFrame:
    """Parse the delivered access log into ``<lake>/weblogs``. Fails on a malformed line
    unless ``on_malformed='quarantine'``, which keeps them in ``<lake>/weblogs_quarantine``."""
    lake = lake_dir or lake_home(spark)
    raw = read_table(spark, source_dir, "access_log")
    return ingest_weblogs(raw, f"{lake}/weblogs", on_malformed, f"{lake}/weblogs_quarantine")


def run_weblog_ingest_quarantine(spark: SparkSession, source_dir: str,
                                 lake_dir: str | None = None) -> DataFrame:
    """The same load for logs that are known to hold malformed lines: they are set aside."""
    return run_weblog_ingest(spark, source_dir, lake_dir, "quarantine")


def run_weblog_ingest_files(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                            on_malformed: str = "fail") -> DataFrame:
    """Parse a folder of raw log files into ``<lake>/weblogs`` (the shop's daily load).

    Fails on the first malformed line unless ``on_malformed='quarantine'``,
    which keeps malformed lines in ``<lake>/weblogs_quarantine``.
    """
    lake = lake_dir or lake_home(spark)
    raw = read_log_files(spark, source_dir)
    return ingest_weblogs(raw, f"{lake}/weblogs", on_malformed, f"{lake}/weblogs_quarantine")


def parse_lines_with(raw: DataFrame, parser, schema: str, line_col: str = "line") -> DataFrame:
    """Parse lines of another log layout with a caller's own Python function.

    ``parser(line) -> tuple`` must return values matching ``schema`` (a DDL
    struct body such as ``"host string, path string"``) or None for a line it
    rejects. It runs as an Arrow-batched Python UDF, the slow path: the
    built-in :func:`parse_lines` handles the combined format natively.
    """
    udf = F.udf(parser, schema, useArrow=True)
    return raw.withColumn("parsed", udf(F.col(line_col))).select("*", "parsed.*").drop("parsed")


def run_weblog_quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quarantine_report(read_table(spark, source_dir, "access_log"))


def run_log_field_split(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return log_fields(read_table(spark, source_dir, "access_log"))
