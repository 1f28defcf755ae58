"""Lake loads, quality reports, CSV and JDBC round trips."""

from decimal import Decimal

import pytest
from marketlake.plans import  weblog
from marketlake.sources.tables import read_table
from tests.conftest import rows


def test_weblog_ingest_fails_by_default_and_quarantines(spark, scratch):
    raw = spark.createDataFrame(
        [("f1", '1.2.3.4 - - [01/Jun/2022:00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "-"'),
         ("f1", "garbage")], "file_name string, line string")
    with pytest.raises(Exception):
        weblog.ingest_weblogs(raw, str(scratch / "w"))
    out = weblog.ingest_weblogs(raw, str(scratch / "w2"), "quarantine", str(scratch / "q"))
    assert out.count() == 1
    assert rows(spark.read.parquet(str(scratch / "q")), "file_name", "reason") == [("f1", "layout")]


def test_quarantine_law_on_odd_logs(spark, data_root):
    raw = read_table(spark, str(data_root / "odd"), "access_log")
    bad = sum(r.lines for r in weblog.quarantine_report(raw).collect())
    assert bad + weblog.requests(raw).count() == raw.count()


def test_line_break_ends_no_log_line(spark):
    good = '1.2.3.4 - - [01/Jul/2022:00:00:00 +0000] "GET / HTTP/1.1" 007 5 "-" "x"'
    raw = spark.createDataFrame([("f", good), ("f", good + "\r"), ("f", good + "\n")],
                                "file_name string, line string")
    assert weblog.requests(raw).count() == 1
    from marketlake.plans import traffic
    assert '" 007 5 ' in traffic.render_access_log(raw).first().rendered
