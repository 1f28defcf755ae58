"""Figures kept up by retraction, table differences and visitor summaries, against plain recounts."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.operators import diff
from marketlake.plans.visitors import active_visitors, add_daily_summaries, distinct_visitors
from marketlake.schemas import ORDER_EXPORT, as_nullable
from marketlake.streaming.sources import order_export_stream
from marketlake.streaming.upkeep import revenue_stream

DAY = dt.timedelta(days=1)
START = dt.datetime(2022, 1, 30, 2)


def exported_versions():
    """Nine exports of 40 orders whose versions change, repeat and arrive late (made up for the test)."""
    draw = random.Random(3)
    versions = [(k % 40 or None, START + draw.randrange(3) * DAY, 7, Decimal(draw.randrange(1, 500)) if k % 9 else None,
                 draw.choice(["PENDING", "completed ", "REFUNDED"]), START + draw.randrange(60) * DAY / 10)
                for k in range(160)]
    return [(*draw.choice(versions), START + export * DAY) for export in range(9) for _ in range(40)]


def newest(rows):
    """The current version of every order, by definition."""
    key = lambda r: tuple((v is not None, v) for v in (r[5], r[4].strip().upper() != "PENDING", r[1], r[3], r[4], r[2]))
    best = {}
    for r in rows:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    return best.values()


def figures(rows):
    found = {}
    for r in newest(rows):
        group = (r[1].date().replace(day=1), r[4].strip().upper())
        n, total = found.get(group, (0, Decimal(0)))
        found[group] = (n + 1, total + (r[3] or 0))
    return found


def test_revenue_equals_a_recount_after_every_export(spark, scratch):
    rows = exported_versions()
    want, before = [], {}
    for at in sorted({r[6] for r in rows}):
        now = figures([r for r in rows if r[6] <= at])
        want += [(at, *group, *now.get(group, (0, Decimal(0)))) for group in now.keys() | before.keys()
                 if now.get(group, (0, 0)) != before.get(group, (0, 0))]
        before = now
    paths = [str(scratch / name) for name in ("changes", "figures", "checkpoint")]
    for k, exports in enumerate([[0], [1, 2, 3, 4], [5, 6, 7, 8]]):
        some = [r for r in rows if (r[6] - START).days in exports]
        spark.createDataFrame(some, as_nullable(ORDER_EXPORT)).write.parquet(str(scratch / "landing" / str(k)))
        # Every run starts anew from the checkpoint.
        out = revenue_stream(order_export_stream(spark, str(scratch / "landing")), *paths)
    again = revenue_stream(order_export_stream(spark, str(scratch / "landing")), *paths)
    assert sorted(map(tuple, out.collect())) == sorted(want) == sorted(map(tuple, again.collect()))
    latest = {(r.month, r.status): (r.orders, r.revenue) for r in spark.read.parquet(paths[1]).collect()}
    assert {g: v for g, v in latest.items() if v[0]} == before


def test_difference_of_tables(spark, monkeypatch):
    monkeypatch.setattr(diff, "RANGES", 16)
    draw = random.Random(2)
    left = [(k // 3 or None, draw.choice(["a", "A", "a ", None])) for k in range(300)]
    right = [r for r in left if r[0] != 5] + [left[0]] * 2 + [(1000, "x"), (1000, "x"), (20, "new")]
    draw.shuffle(right)
    tables = [spark.createDataFrame(t, "id long, name string") for t in (left, right)]
    a, b = Counter(left), Counter(right)
    ids = [{r[0] for r in t} for t in (left, right)]
    want = {(*r, a[r], b[r], "added" if r[0] not in ids[0] else "removed" if r[0] not in ids[1] else "changed")
            for r in a.keys() | b.keys() if a[r] != b[r]}
    assert {tuple(r) for r in diff.table_diff(*tables, ["id"]).collect()} == want
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {(i, n, y, x, swap[c]) for i, n, x, y, c in map(tuple, diff.table_diff(*tables[::-1], ["id"]).collect())}
    assert back == want and len(want) > 4
    assert diff.table_diff(tables[0], tables[0].orderBy("name"), ["id"]).count() == 0
    assert diff.table_diff(tables[0].limit(0), tables[0], ["id"]).where("change = 'added'").count() == len(a)


def test_visitor_summaries(spark, scratch):
    first = dt.date(2022, 6, 1)
    # Every address comes on a few days around its own; nobody comes on the days from 20 to 30.
    days = {k: {(v * 7 + j) % 2500 for v in range(400) for j in (k, k + 1)} for k in range(50) if not 20 <= k <= 30}
    rows = [(dt.datetime.combine(first + k * DAY, dt.time(5)), v) for k, seen in days.items() for v in seen]
    requests = spark.createDataFrame(rows + rows[:500] + [(rows[0][0], None)], "date_time timestamp, ipnumber long")
    path = str(scratch / "daily")
    late = F.col("date_time") >= F.lit("2022-07-10").cast("timestamp")
    add_daily_summaries(requests.where(~late), path)
    add_daily_summaries(requests.where(late), path)
    add_daily_summaries(requests.where(late), path)
    summaries = spark.read.parquet(path)
    out = {r.day: r for r in active_visitors(summaries).collect()}
    assert sorted(out) == [first + k * DAY for k in range(50)]
    seen = lambda a, b: set().union(*(days.get(k, set()) for k in range(a, b)))
    for k in range(50):
        row, week, before = out[first + k * DAY], seen(k - 6, k + 1), seen(k - 13, k - 6)
        assert abs(row.visitors_7d - len(week)) <= 0.05 * len(week)
        assert abs(row.visitors_30d - len(seen(k - 29, k + 1))) <= 0.05 * len(seen(k - 29, k + 1))
        assert abs(row.returning_7d - len(week & before)) <= 0.05 * len(week | before)
    assert abs(distinct_visitors(summaries, "2022-06-03", "2022-06-05") - len(seen(2, 5))) <= 0.05 * len(seen(2, 5))
