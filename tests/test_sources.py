"""Raw log folders, SQL over views and report history."""

from marketlake.plans import weblog
from tests.conftest import rows

LINE = '10.0.0.{} - - [01/Jun/2022:10:00:0{} +0200] "GET /login HTTP/1.1" 200 5 "-" "Mozilla/5.0 (iPad)"'


def test_ingest_from_raw_log_folder(spark, scratch):
    folder = scratch / "logs" / "web00"
    folder.mkdir(parents=True)
    (folder / "access_log_20220601.log").write_text("\n".join(LINE.format(i, i) for i in range(3)))
    (folder / "access_log_20220602.log").write_text(LINE.format(7, 7) + "\n")
    table = weblog.run_weblog_ingest_files(spark, str(scratch / "logs"), str(scratch / "lake"))
    assert table.count() == 4
    assert {r.device_id for r in table.collect()} == {"PC Apple iPad"}
    # Made-up malformed line to check the default mode fails.
    (folder / "access_log_20220603.log").write_text("not a log line\n")
    try:
        weblog.run_weblog_ingest_files(spark, str(scratch / "logs"), str(scratch / "lake2"))
        raised = False
    except Exception:
        raised = True
    assert raised


def test_custom_parser_hook(spark):
    raw = spark.createDataFrame([("f", "a|b"), ("f", "c|d")], "file_name string, line string")
    out = weblog.parse_lines_with(raw, lambda s: tuple(s.split("|")), "left string, right string")
    assert rows(out, "left", "right") == [("a", "b"), ("c", "d")]
