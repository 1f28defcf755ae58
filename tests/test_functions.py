"""Column expressions: quantity text, IPv4 numbers, the log grammar and device rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.functions import weblog as W
from marketlake.functions.convert import ipv4_to_number, number_to_ipv4, quantity_int, route_of
from marketlake.plans.weblog import parse_lines


def test_quantity_conversion(spark):
    texts = [" 2", "-1", "0", "+7", "1 ", "", "2.0", "abc", "３", None, "2147483648",
             "2147483647", "0012"]
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = [r[0] for r in df.select(quantity_int("q")).collect()]
    assert got == [2, -1, 0, 7, 1, None, None, None, None, None, None, 2147483647, 12]


def test_ipv4_to_number_edges(spark):
    hosts = ["0.0.0.0", "128.0.0.0", "255.255.255.255", "203.0.113.7", "256.1.1.1", "10.0.0",
             "2001:db8::1", "proxy.example.net", "-", "01.002.3.4", "1.2.3.4.5", "1234.1.1.1"]
    df = spark.createDataFrame([(h,) for h in hosts], "h string")
    got = [r[0] for r in df.select(ipv4_to_number("h")).collect()]
    assert got == [0, 2147483648, 4294967295, 3405803783, None, None, None, None, None,
                   16909060, None, None]
    back = df.where(F.col("h") == "203.0.113.7").select(number_to_ipv4(ipv4_to_number("h")))
    assert back.first()[0] == "203.0.113.7"


def test_route_drops_query(spark):
    df = spark.createDataFrame([("/search?q=a?b",), ("/cart",)], "p string")
    assert [r[0] for r in df.select(route_of("p")).collect()] == ["/search", "/cart"]


# Sample agents written for the test, one per rule and two without a rule.
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) Chrome/104.0", "PC"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 15_0 like Mac OS X) Mobile Safari/604.1",
     "MOBILE Apple iPhone"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) Safari/605.1", "PC Apple Mac"),
    ("Mozilla/5.0 (Android 12; Mobile; rv:104.0) Firefox/104.0", "MOBILE Generic Smartphone"),
    ("Mozilla/5.0 (iPad; CPU OS 15_0 like Mac OS X) Mobile Safari/604.1", "PC Apple iPad"),
    ("Mozilla/5.0 (Android 12; Tablet; rv:104.0) Firefox/104.0", "PC Generic Tablet"),
    ("Mozilla/5.0 (iPod; CPU iPhone OS 12_0 like Mac OS X) Mobile Safari/604.1",
     "MOBILE Apple iPod"),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:104.0) Firefox/104.0", "PC"),
    ("-", "PC"),
]


def test_device_rules(spark):
    df = spark.createDataFrame([(a,) for a, _ in AGENTS], "agent string")
    got = [r[0] for r in df.select(W.device_id("agent")).collect()]
    assert got == [label for _, label in AGENTS]
    parts = df.select(W.device_label(*W.device_parts("agent"))).collect()
    assert [r[0] for r in parts] == [label for _, label in AGENTS]


def test_device_label_skips_empty_parts(spark):
    df = spark.createDataFrame([(False, "", "X")], "m boolean, b string, o string")
    assert df.select(W.device_label(F.col("m"), F.col("b"), F.col("o"))).first()[0] == "PC X"


def _line(host="203.0.113.7", time="31/Aug/2022:23:30:00 -0500", request="GET /login HTTP/1.0",
          status="200", size="5012", referer="-", agent=AGENTS[1][0], user="-"):
    return f'{host} - {user} [{time}] "{request}" {status} {size} "{referer}" "{agent}"'


def test_parse_reference_line(spark):
    raw = spark.createDataFrame([("f", _line())], "file_name string, line string")
    row = parse_lines(raw).first()
    assert row.reason is None
    assert row.host == "203.0.113.7" and row.ipnumber == 3405803783
    assert row.path == "/login" and row.user is None
    assert row.date_time == dt.datetime(2022, 9, 1, 4, 30, 0)
    assert row.device_id == "MOBILE Apple iPhone"


@pytest.mark.parametrize("line,reason", [
    ("", "layout"),
    ("\x16\x03\x01 binary noise", "layout"),
    (_line(request="-"), "request"),
    (_line(host="proxy-3.corp.example.net"), "host"),
    (_line(host="2001:db8::7a1f"), "host"),
    (_line(host="10.0.256.1"), "host"),
    (_line(time="31/Feb/2022:10:00:00 +0000"), "time"),
    (_line(time="01/JUN/2022:10:00:00 +0000"), "time"),
    (_line(status="20"), "layout"),
    (_line().replace(" 5012 ", " "), "layout"),
    (_line(request='GET /a\\"b HTTP/1.1'), None),
    (_line(user="alice", status="-", size="-"), None),
])
def test_malformed_reasons(spark, line, reason):
    raw = spark.createDataFrame([("f", line)], "file_name string, line string")
    assert parse_lines(raw).first().reason == reason


def test_escaped_quotes_and_missing_fields(spark):
    raw = spark.createDataFrame(
        [("f", _line(request='GET /a\\"b HTTP/1.1', user="alice", status="-", size="-",
                     referer='x \\" y'))], "file_name string, line string")
    row = parse_lines(raw).first()
    assert row.path == '/a\\"b' and row.user == "alice"
    assert row.status is None and row.bytes is None and row.referer == 'x \\" y'
