"""Sources of checkouts from a stream of log files, against their definition applied to all lines in time."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlake.streaming.attribution import REACH, checkout_sources_stream, credit_checkouts, request_source
from marketlake.streaming.sources import log_file_stream

START = int(dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc).timestamp())
LATENESS = 7200
# Requests made up for the test: path, referer and the source they come from.
REQUESTS = [("/checkout", "-", None), ("/checkout?utm_source=mail", "https://shop.example.com/cart", "mail"),
            ("/checkout", "https://shop.example.com/cart", None), ("/", "https://Search.example.net/?q=1", "search.example.net"),
            ("/product/3?a=1&utm_source=Ads&b=2", "https://search.example.net/", "Ads"), ("/cart", "-", None)]


def log_line(address, second, request):
    when = dt.datetime.fromtimestamp(second, dt.timezone.utc).strftime("%d/%b/%Y:%H:%M:%S +0000")
    path, referer, _ = REQUESTS[request]
    return f'10.0.0.{address} - - [{when}] "GET {path} HTTP/1.1" 200 5 "{referer}" "agent"'


def credited(requests, mark):
    """Every checkout before the mark with its source, by looking at all requests of its address."""
    found = []
    for address, second, request in requests:
        if REQUESTS[request][0].startswith("/checkout") and second < mark:
            before = [(-s, REQUESTS[r][2]) for a, s, r in requests
                      if a == address and REQUESTS[r][2] and second - REACH <= s <= second]
            visited, source = min(before, default=(None, None))
            found.append((address, second, source, visited and -visited))
    return sorted(found, key=str)


@pytest.mark.parametrize("path, referer, source", [
    *REQUESTS, ("/?utm_source=", "https://user@a.example:8080/x", "a.example"), ("/?xutm_source=no", None, None),
    ("/?utm_source=&utm_source=b", None, "b"), ("/utm_source=no", "android-app", None),
    ("/?a#&utm_source=no", "HTTPS://SHOP.example.com", None)])
def test_source_of_a_request(spark, path, referer, source):
    row = spark.range(1).select(request_source(F.lit(path), F.lit(referer).cast("string")).alias("s")).first()
    assert row.s == source


def test_each_checkout_is_credited_once(spark, scratch):
    draw = random.Random(8)
    # Few addresses are busy; steps of an hour over days give many visits exactly REACH before a checkout.
    waves = [[(draw.choice([1, 1, 2, 3, 4, 5, 6, 7]), START + wave * 60_000 + draw.randrange(-6, 17) * 3600,
               draw.choice([0, 0, 1, 2, 3, 4, 5, 5])) for _ in range(60)] for wave in range(4)]
    waves[0] += [(8, START, 3), (8, START + REACH, 0), (9, START, 3), (9, START + REACH + 1, 0)]
    waves.append([(10, START + 400_000, 5)])
    in_time, mark, last = [], 0, 0
    landing, table, checkpoint = (str(scratch / name) for name in ("landing", "sources", "checkpoint"))
    seconds = lambda t: t and int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    for k, wave in enumerate(waves):
        in_time += [r for r in wave if r[1] >= mark]
        mark = max([mark, *(r[1] - LATENESS for r in wave)])
        lines = [(log_line(*r),) for r in wave] + [("broken",)]
        spark.createDataFrame(lines, "value string").coalesce(1).write.text(f"{landing}/{k}")
        # Every run starts anew from the checkpoint.
        out = checkout_sources_stream(log_file_stream(spark, landing), table, checkpoint, LATENESS)
        got = sorted([(r.ipnumber & 255, seconds(r.checkout_at), r.source, seconds(r.visited_at))
                      for r in out.collect()], key=str)
        assert got == credited(in_time, mark)
        assert len(got) >= last
        last = len(got)
    assert (8, START + REACH, "search.example.net", START) in got
    assert (9, START + REACH + 1, None, None) in got
    assert len(in_time) < sum(map(len, waves)) and len(set(got)) < len(got)
    again = checkout_sources_stream(log_file_stream(spark, landing), table, checkpoint, LATENESS)
    assert again.count() == len(got)


def test_only_visits_that_later_checkouts_need_are_kept(spark):
    visits = [(1, START - 9, "a", 0), (1, START - 5, "b", 1), (1, START + 5, None, 1), (2, START - REACH - 1, "c", 0),
              (3, START - 5, None, 1), (4, START, "d", 0), (4, START - 1, "e", 0)]
    found, kept = credit_checkouts(spark.createDataFrame(visits, "ipnumber long, second long, source string, checkouts long"),
                                   START - 7, START)
    assert sorted((r.ipnumber, r.source) for r in found.collect()) == [(1, "b"), (3, None)]
    assert sorted((r.ipnumber, r.second - START) for r in kept.collect()) == [(1, -5), (1, 5), (4, -1), (4, 0)]
