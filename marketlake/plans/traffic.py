"""Web-traffic analytics over parsed requests (the weblogs rows).

All jobs start from well-formed requests (identical lines kept) and reduce
them with combinable aggregations; per-address time scans (sessions) use the
chunked operators, since one shared gateway sends a large share of all lines.
Days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlake.functions import weblog as W
from marketlake.functions.convert import ipv4_to_number, route_of
from marketlake.operators.broadcast import bounded_broadcast
from marketlake.operators.components import bipartite_components
from marketlake.operators.sessions import sessionize
from marketlake.plans.weblog import parse_lines, read_requests
from marketlake.session import ensure_utc, shared_dir
from marketlake.sources.scratch import stored
from marketlake.sources.tables import read_table

SESSION_GAP_SECONDS = 1800
AUTOMATED_MARKERS = ["bot", "crawl", "spider"]
AUTOMATED_PREFIXES = ["curl/"]


def _day() -> F.Column:
    return F.to_date("date_time").alias("day")


def hourly_requests(requests: DataFrame) -> DataFrame:
    return (requests.groupBy(F.date_trunc("hour", "date_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("ipnumber").alias("distinct_ips")))


def approx_distinct_ips_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (requests.groupBy(_day())
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("ipnumber", rsd).cast("double").alias("approx_ips")))


def daily_status_summary(fields: DataFrame) -> DataFrame:
    status_class = F.when(F.col("status").isNull(), F.lit("-")).otherwise(
        F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx")))
    return (fields.groupBy(_day(), status_class.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests")))


def error_rate_by_path(fields: DataFrame) -> DataFrame:
    errors = F.count(F.when(F.col("status").between(500, 599), True))
    return (fields.groupBy(route_of("path").alias("route"))
            .agg(F.count(F.lit(1)).alias("requests"), errors.alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("requests")))


def top_paths(requests: DataFrame, n: int = 10) -> DataFrame:
    counts = requests.groupBy(route_of("path").alias("route")).agg(
        F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.desc("requests"), F.asc("route")).limit(n)
    order = Window.orderBy(F.desc("requests"), F.asc("route"))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def top_client_ips(requests: DataFrame, n: int = 10) -> DataFrame:
    per_ip = stored(requests.groupBy("ipnumber").agg(F.min("host").alias("host"),
                                                     F.count(F.lit(1)).alias("requests")),
                    "requests-per-address")
    total = per_ip.agg(F.sum("requests").alias("_total"))
    top = per_ip.orderBy(F.desc("requests"), F.asc("ipnumber")).limit(n)
    return (top.crossJoin(F.broadcast(total))
            .select("ipnumber", "host", "requests",
                    (F.col("requests") / F.col("_total")).alias("share")))


def heavy_hitter_routes(requests: DataFrame, threshold: float = 0.01,
                        tracked: int = 10_000) -> DataFrame:
    """Routes with at least ``threshold`` of the requests, from one frequent-items sketch.

    ``tracked`` routes are counted at a time; the error of a count is a small multiple of
    requests / ``tracked``, far below the threshold.
    """
    most = int(1 / threshold) + 1
    found = requests.select(route_of("path").alias("route")).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(route, {most}, {tracked})").alias("top"))
    return (found.select("total", F.inline("top"))
            .where(F.col("count") >= threshold * F.col("total"))
            .select(F.col("item").alias("route"), F.col("count").alias("approx_requests")))


def late_log_lines(requests_with_file: DataFrame) -> DataFrame:
    """Per file: lines, lines older than the file's UTC day, and the worst lateness."""
    day_text = F.regexp_extract("file_name", r"access_log_([0-9]{8})", 1)
    day_start = F.try_to_timestamp(day_text, F.lit("yyyyMMdd"))
    lateness = F.unix_timestamp(day_start) - F.unix_timestamp("date_time")
    late = F.col("date_time") < day_start
    return (requests_with_file.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, True)).alias("late_lines"),
                 F.max(F.when(late, lateness)).cast("bigint").alias("max_lateness_seconds")))


def new_vs_returning_ips(requests: DataFrame) -> DataFrame:
    days = requests.select(_day(), "ipnumber").distinct()
    # An address has one row per day at most.
    first = F.min("day").over(Window.partitionBy("ipnumber"))
    return (days.withColumn("_first", first).groupBy("day")
            .agg(F.count(F.lit(1)).alias("ips"),
                 F.count(F.when(F.col("day") == F.col("_first"), True)).alias("new_ips"))
            .withColumn("returning_ips", F.col("ips") - F.col("new_ips")))


def visitor_sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    measures = {"requests": F.lit(1),
                "logins": F.when(F.col("path").contains("login"), 1).otherwise(0)}
    return sessionize(requests, "ipnumber", "date_time", gap_seconds, measures).select(
        "ipnumber", "session_start", "session_end", "requests", "logins")


def session_summary_daily(requests: DataFrame,
                          gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    sessions = visitor_sessions(requests, gap_seconds)
    duration = F.unix_timestamp("session_end") - F.unix_timestamp("session_start")
    return (sessions.groupBy(F.to_date("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg("requests").cast("double").alias("avg_requests"),
                 F.avg(duration).cast("double").alias("avg_duration_seconds"),
                 F.count(F.when(F.col("requests") == 1, True)).alias("single_request_sessions")))


def checkout_funnel(requests: DataFrame) -> DataFrame:
    path = F.col("path")
    flags = (requests.groupBy(_day(), "ipnumber")
             .agg(F.max(path.contains("login").cast("int")).alias("_login"),
                  F.max(path.startswith("/cart").cast("int")).alias("_cart"),
                  F.max(path.startswith("/checkout").cast("int")).alias("_checkout")))
    return (flags.groupBy("day")
            .agg(F.sum("_login").cast("bigint").alias("login_ips"),
                 F.sum("_cart").cast("bigint").alias("cart_ips"),
                 F.sum("_checkout").cast("bigint").alias("checkout_ips"),
                 F.count(F.when((F.col("_login") == 1) & (F.col("_cart") == 1)
                                & (F.col("_checkout") == 1), True)).alias("funnel_ips")))


def is_automated(agent: F.Column) -> F.Column:
    """Self-declared robots and scripted clients (case-insensitive markers)."""
    low = F.lower(agent)
    hit = None
    for marker in AUTOMATED_MARKERS:
        cond = low.contains(marker)
        hit = cond if hit is None else hit | cond
    for prefix in AUTOMATED_PREFIXES:
        hit = hit | low.startswith(prefix)
    return hit


def bot_traffic(fields: DataFrame) -> DataFrame:
    agent = F.col("agent")
    automated = is_automated(agent)
    return (fields.groupBy(_day())
            .agg(F.count(F.when(agent.isNotNull() & automated, True)).alias("automated"),
                 F.count(F.when(agent.isNotNull() & ~automated, True)).alias("browser"),
                 F.count(F.when(agent.isNull(), True)).alias("no_agent")))


def user_ip_components(requests: DataFrame) -> DataFrame:
    """Users and addresses linked by shared requests, labelled by the smallest address."""
    edges = requests.where(F.col("user").isNotNull()).select("user", "ipnumber").distinct()
    users, ips = bipartite_components(edges, "user", "ipnumber")
    sizes_u = users.groupBy("component").agg(F.count(F.lit(1)).alias("users"))
    sizes_i = ips.groupBy("component").agg(F.count(F.lit(1)).alias("ips"))
    return (users.join(sizes_u, "component").join(sizes_i, "component")
            .select("user", "component", "users", "ips"))


def host_numbers(raw: DataFrame) -> DataFrame:
    """Each distinct host text (before the first space of non-empty lines) with its number."""
    host = F.substring_index(F.col("line"), " ", 1)
    return (raw.where(F.col("line") != "").groupBy(host.alias("host"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("host", ipv4_to_number("host").alias("ipnumber"), "lines"))


def device_classification(raw: DataFrame) -> DataFrame:
    """Distinct user agents of well-formed lines with their device classification."""
    parsed = parse_lines(raw).where(F.col("reason").isNull())
    agents = parsed.groupBy(F.col("agent_text").alias("agent")).agg(
        F.count(F.lit(1)).alias("requests"))
    is_mobile, brand, model = W.device_parts("agent")
    return agents.select("agent", is_mobile.alias("is_mobile"), brand.alias("brand"),
                         model.alias("model"),
                         W.device_label(is_mobile, brand, model).alias("device_id"), "requests")


def _or_dash(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit("-"))


def render_access_log(raw: DataFrame) -> DataFrame:
    """(log, rendered): each well-formed line rendered back in UTC combined format."""
    parsed = parse_lines(raw).where(F.col("reason").isNull())
    when = F.concat(F.date_format("date_time", "dd/MMM/yyyy:HH:mm:ss"), F.lit(" +0000"))
    rendered = F.concat(
        F.col("host"), F.lit(" - "), _or_dash(F.col("user")), F.lit(" ["), when, F.lit('] "'),
        F.col("request"), F.lit('" '), _or_dash(F.lpad(F.col("status").cast("string"), 3, "0")), F.lit(" "),
        _or_dash(F.col("bytes").cast("string")), F.lit(' "'), _or_dash(F.col("referer")),
        F.lit('" "'), _or_dash(F.col("agent")), F.lit('"'))
    return parsed.select(F.col("log"), rendered.alias("rendered"))


def export_access_log(raw: DataFrame, folder: str) -> DataFrame:
    """Write the rendered lines as text files in ``folder``; return (log, rendered)."""
    rendered = render_access_log(raw)
    rendered.select("rendered").write.mode("overwrite").text(folder)
    return rendered


def exact_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines occurring more than once within the same file, with their count.

    Two passes keep the shuffle small: first only 64-bit hashes of
    (file, line) are counted, then the lines whose hash repeats (a small
    set, broadcast after a size check) are grouped exactly. Equal lines
    always share a hash, so nothing is missed; hash collisions are removed
    by the exact second step.
    """
    keyed = raw.select("file_name", "line", F.xxhash64("file_name", "line").alias("_h"))
    repeated = stored(keyed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") >= 2).select("_h"), "repeated-lines")
    candidates = keyed.join(bounded_broadcast(repeated), "_h", "left_semi")
    return (candidates.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= 2))


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, source_dir, "access_log")


def _fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_lines(_raw(spark, source_dir)).where(F.col("reason").isNull())


def run_hourly_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_requests(read_requests(spark, source_dir))


def run_approx_distinct_ips_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_ips_daily(read_requests(spark, source_dir))


def run_daily_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_status_summary(_fields(spark, source_dir))


def run_error_rate_by_path(spark: SparkSession, source_dir: str) -> DataFrame:
    return error_rate_by_path(_fields(spark, source_dir))


def run_top_paths(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return top_paths(read_requests(spark, source_dir), n)


def run_top_client_ips(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return top_client_ips(read_requests(spark, source_dir), n)


def run_heavy_hitter_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_routes(read_requests(spark, source_dir))


def run_late_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_log_lines(read_requests(spark, source_dir, keep=("file_name",)))


def run_new_vs_returning_ips(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_vs_returning_ips(read_requests(spark, source_dir))


def run_visitor_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitor_sessions(read_requests(spark, source_dir))


def run_session_summary_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_summary_daily(read_requests(spark, source_dir))


def run_checkout_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return checkout_funnel(read_requests(spark, source_dir))


def run_bot_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return bot_traffic(_fields(spark, source_dir))


def run_user_ip_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_ip_components(read_requests(spark, source_dir))


def run_ipv4_to_number(spark: SparkSession, source_dir: str) -> DataFrame:
    return host_numbers(_raw(spark, source_dir))


def run_device_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    return device_classification(_raw(spark, source_dir))


def run_access_log_export(spark: SparkSession, source_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    folder = out_dir or shared_dir(spark, "exports", "access_log", fresh=True)
    return export_access_log(_raw(spark, source_dir), folder)


def run_weblog_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact_duplicate_lines(_raw(spark, source_dir))
