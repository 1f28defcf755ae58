"""Streaming jobs equal their batch counterparts across restarts."""

from decimal import Decimal

from marketlake.plans import  weblog
from marketlake.streaming import jobs
from marketlake.streaming.sources import log_file_stream, order_line_stream
from tests.conftest import rows


def _line(ip, day, hour, path, agent="Mozilla/5.0 (iPhone; CPU iPhone OS 15_0)"):
    return (f'{ip} - - [{day:02d}/Jun/2022:{hour:02d}:00:00 +0000] "GET {path} HTTP/1.1" '
            f'200 10 "-" "{agent}"')


def _land(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")


FILES = {
    "access_log_20220601.log": [_line("1.0.0.1", 1, 1, "/login"), _line("1.0.0.1", 1, 1, "/login"),
                                "not a log line", _line("2.0.0.1", 1, 3, "/cart")],
    "access_log_20220602.log": [_line("1.0.0.1", 2, 4, "/login"),
                                _line("3.0.0.1", 1, 23, "/login", agent="curl/8.0")],
    "access_log_20220603.log": [_line("2.0.0.1", 3, 5, "/x/login?next=1"), ""],
}


def test_incremental_ingest_equals_batch_across_restarts(spark, scratch):
    landing, out = scratch / "landing", scratch / "out"
    names = sorted(FILES)
    def run():
        return jobs.ingest_new_logs(
            log_file_stream(spark, str(landing)), str(out / "weblogs"), str(out / "quarantine"),
            str(out / "checkpoint"))
    _land(landing, names[0], FILES[names[0]])
    assert run().count() == 3
    assert run().count() == 3
    for n in names[1:]:
        _land(landing, n, FILES[n])
    result = run()
    all_lines = spark.createDataFrame(
        [(n, ln) for n in names for ln in FILES[n]], "file_name string, line string")
    batch = weblog.requests(all_lines)
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0
    quarantined = spark.read.parquet(str(out / "quarantine")).count()
    assert quarantined == 2


def test_order_line_stream_conform(spark, scratch):
    landing, out = scratch / "landing", scratch / "out"
    schema = ("order_id long, product_id long, quantity string, price_per_unit decimal(10,2), "
              "total decimal(10,2)")
    first = spark.createDataFrame([(1, 1, "2", Decimal("1.00"), Decimal("2.00")),
                                   (1, 1, "2", Decimal("1.00"), Decimal("2.00")),
                                   (2, 5, "2.0", Decimal("1.00"), Decimal("2.00"))], schema)
    second = spark.createDataFrame([(3, 1, None, None, Decimal("9.00"))], schema)
    first.write.parquet(str(landing / "a"))
    def run():
        return jobs.conform_order_lines_stream(
            order_line_stream(spark, str(landing)), str(out / "sales"), str(out / "q"),
            str(out / "ck"))
    assert run().count() == 2
    second.write.parquet(str(landing / "b"))
    sales = run()
    assert rows(sales, "order_id", "quantity") == [(1, 2), (1, 2), (3, None)]
    assert dict(sales.dtypes)["quantity"] == "int"
    assert rows(spark.read.parquet(str(out / "q")), "quantity") == [("2.0",)]


def test_hourly_watermark_drops_late_lines(spark, scratch):
    landing, out = scratch / "landing", scratch / "out"
    _land(landing, "a.log", [_line("1.0.0.1", 1, h, "/") for h in (1, 2, 3)])
    def run():
        return jobs.hourly_requests_stream(
            log_file_stream(spark, str(landing), max_files_per_trigger=1), str(out / "hourly"),
            str(out / "ck"), lateness="1 hour")
    run()
    _land(landing, "b.log", [_line("1.0.0.1", 1, 10, "/"), _line("1.0.0.1", 1, 12, "/")])
    run()
    # 02:00 arrives after the watermark has passed 10:00 - 1 hour: dropped.
    _land(landing, "c.log", [_line("1.0.0.1", 1, 2, "/"), _line("1.0.0.1", 1, 14, "/")])
    hours = run()
    got = {r.hour.hour: r.requests for r in hours.collect()}
    assert got[1] == 1 and got[2] == 1 and got[3] == 1 and got[10] == 1
    late = spark.read.parquet(str(out / "hourly") + "_late")
    assert late.count() == 3 and sum(r.dropped_lines for r in late.collect()) == 1


def test_every_late_line_is_counted(spark, scratch):
    landing, out = scratch / "landing", scratch / "out"
    def run():
        return jobs.hourly_requests_stream(log_file_stream(spark, str(landing)),
                                           str(out / "hourly"), str(out / "ck"), lateness="1 hour")
    _land(landing, "a.log", [_line("1.0.0.1", 1, h, "/") for h in (1, 10)])
    run()
    _land(landing, "b.log", [_line("1.0.0.1", 1, 2, "/")] * 5 + [_line("1.0.0.1", 1, 14, "/")])
    run()
    late = spark.read.parquet(str(out / "hourly") + "_late")
    assert sum(r.dropped_lines for r in late.collect()) == 5
