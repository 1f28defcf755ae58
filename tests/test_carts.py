"""Abandoned carts from a stream of log files, against their definition applied to all lines in time."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException

from marketlake.streaming import carts
from marketlake.streaming.carts import PATIENCE, abandoned_carts_stream, decide_carts
from marketlake.streaming.sources import log_file_stream

START = int(dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc).timestamp())
LATENESS = 7200


def log_line(address, second, path):
    when = dt.datetime.fromtimestamp(second, dt.timezone.utc).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'10.0.0.{address} - - [{when}] "GET {path} HTTP/1.1" 200 5 "-" "agent"'


def test_each_abandoned_cart_is_reported_once(spark, scratch):
    draw = random.Random(4)
    # Requests made up for the test. Steps of 900 seconds give many gaps of exactly PATIENCE.
    waves = [[(draw.randrange(1, 9), START + wave * 20_000 + draw.randrange(-12, 23) * 900 + draw.choice([0, 0, 1]),
               draw.choice(["/cart", "/cart?x=1", "/checkout", "/product/3"])) for _ in range(120)]
             for wave in range(4)]
    waves.append([(9, START + 90_000, "/")])
    in_time, mark = [], 0
    landing, table, checkpoint = (str(scratch / name) for name in ("landing", "carts", "checkpoint"))
    reported = []
    for k, wave in enumerate(waves):
        in_time += [r for r in wave if r[1] >= mark]
        mark = max([mark, *(r[1] - LATENESS for r in wave)])
        lines = [(log_line(*r),) for r in wave] + [("broken",)]
        spark.createDataFrame(lines, "value string").coalesce(1).write.text(f"{landing}/{k}")
        # Every run starts anew from the checkpoint.
        out = abandoned_carts_stream(log_file_stream(spark, landing), table, checkpoint, LATENESS)
        reported.append({(r.ipnumber & 255, int(r.abandoned_at.replace(tzinfo=dt.timezone.utc).timestamp()), r.cart_views)
                         for r in out.collect()})
        assert len(reported[-1]) == out.count()
        views = [(a, t) for a, t, path in in_time if path.startswith("/cart")]
        bought = [(a, t) for a, t, path in in_time if path == "/checkout"]
        want = {(a, t, sum(b == a and t - PATIENCE <= s <= t for b, s in views)) for a, t in views
                if t + PATIENCE < mark and not any(b == a and t <= s <= t + PATIENCE for b, s in bought)
                and not any(b == a and t < s <= t + PATIENCE for b, s in views)}
        assert reported[-1] == want
    assert len(want) > 20 and all(a <= b for a, b in zip(reported, reported[1:]))
    assert len(in_time) < sum(map(len, waves))
    again = abandoned_carts_stream(log_file_stream(spark, landing), table, checkpoint, LATENESS)
    assert again.count() == len(want)


def test_only_requests_that_later_carts_need_are_kept(spark):
    views = [(1, START - 2 * PATIENCE - 1, 1, 0), (1, START - 2 * PATIENCE, 2, 0), (2, START - PATIENCE, 1, 0)]
    found, kept = decide_carts(spark.createDataFrame(views, "ipnumber long, second long, views long, checkouts long"),
                               START - PATIENCE, START)
    assert [(r.ipnumber, r.cart_views) for r in found.collect()] == [(1, 3)]
    assert sorted(r.ipnumber for r in kept.collect()) == [1, 2]


def test_a_failed_batch_is_run_again_without_loss(spark, scratch, monkeypatch):
    # Requests made up for the test: a cart a day, each decided by the next one.
    landing, table, checkpoint = (str(scratch / name) for name in ("landing", "carts", "checkpoint"))
    run = lambda: abandoned_carts_stream(log_file_stream(spark, landing), table, checkpoint, 3600)

    def land(day):
        line = f'10.0.0.1 - - [{day:02d}/Jun/2022:10:00:00 +0000] "GET /cart HTTP/1.1" 200 5 "-" "agent"'
        spark.createDataFrame([(line,)], "value string").write.text(f"{landing}/{day}")

    land(1)
    assert run().count() == 0
    land(2)

    def written_then_lost(rows, mark, moved):
        found, kept = decide_carts(rows, mark, moved)
        return found, kept.selectExpr("*", "raise_error('disk lost') AS x").where("x IS NULL")

    with monkeypatch.context() as broken:
        broken.setattr(carts, "decide_carts", written_then_lost)
        with pytest.raises(StreamingQueryException):
            run()
    assert [r.abandoned_at.day for r in run().collect()] == [1]
    land(3)
    assert sorted(r.abandoned_at.day for r in run().collect()) == [1, 2]
