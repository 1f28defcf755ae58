"""Sessions open at once, unusual hours, failing rows and the sales cube, on small tables with known answers."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from marketlake.plans.capacity import peak_visitors, traffic_anomalies
from marketlake.plans.cube import DIMENSIONS, sales_cube

DAY = dt.datetime(2022, 6, 6)
SPAN = "session_start timestamp, session_end timestamp"


def test_peak_over_midnight_and_on_empty_days(spark):
    at = lambda day, seconds: DAY + dt.timedelta(days=day, seconds=seconds)
    sessions = [(at(0, 10), at(0, 20)), (at(0, 20), at(0, 20)), (at(0, 21), at(0, 30)), (at(0, 86_000), at(1, 5)),
                (at(0, 86_100), at(1, 0)), (at(1, 1), at(1, 1)), (at(3, 7), at(4, 7))]
    out = peak_visitors(spark.createDataFrame(sessions, SPAN)).orderBy("day").collect()
    assert [tuple(r) for r in out] == [
        (at(0, 0).date(), 2, at(0, 20)), (at(1, 0).date(), 2, at(1, 0)), (at(2, 0).date(), 0, None),
        (at(3, 0).date(), 1, at(3, 7))]
    assert peak_visitors(spark.createDataFrame([], SPAN)).count() == 0


def test_planted_hours_are_found(spark):
    # Five weeks that are all alike, busy by day, with one attack and one outage (made up for the test).
    usual = {DAY + dt.timedelta(hours=h): 3 + 2 * (h % 24) for h in range(5 * 168)}
    attack, outage = DAY + dt.timedelta(hours=200), DAY + dt.timedelta(hours=407)
    rows = lambda counts: spark.createDataFrame([(h,) for h, n in counts.items() for _ in range(n)], "date_time timestamp")
    verdicts = lambda counts: {r.hour: r.verdict for r in traffic_anomalies(rows(counts)).collect()}
    assert set(verdicts(usual).values()) == {"normal"}
    found = verdicts(usual | {attack: 400, outage: 0})
    assert {h: v for h, v in found.items() if v != "normal"} == {attack: "high", outage: "low"}
    assert len(found) == len(usual) and verdicts(usual | {attack: 900, outage: 0}) == found


def test_cube_has_every_group_that_is_large_enough(spark):
    draw = random.Random(5)
    orders = [(k, DAY + dt.timedelta(days=30 * draw.randrange(3)), draw.randrange(6), None, draw.choice(["A", " a", "B"]))
              for k in range(60)]
    lines = [(draw.randrange(70), draw.choice([1, 2, None]), draw.choice(["2", "x"]), None, Decimal(draw.randrange(9)))
             for _ in range(200)]
    countries = {0: "Chile", 1: "Chile", 2: "Peru", 3: None}
    want = defaultdict(lambda: [set(), 0, Decimal(0)])
    for order_id, product, quantity, _, total in lines:
        if order_id < 60:
            _, at, buyer, _, status = orders[order_id]
            values = (countries.get(buyer), product, at.date().replace(day=1), status.strip().upper())
            for fixed in (set(c) for n in range(5) for c in combinations(range(4), n)):
                group = want[(",".join(d for i, d in enumerate(DIMENSIONS) if i in fixed),
                              *(v if i in fixed else None for i, v in enumerate(values)))]
                group[0].add(order_id)
                group[1] += 2 if quantity == "2" else 0
                group[2] += total
    out = sales_cube(
        spark.createDataFrame(lines, "order_id long, product_id long, quantity string, price_per_unit decimal(10,2), total decimal(10,2)"),
        spark.createDataFrame(orders, "id long, order_datetime timestamp_ntz, customer_document_number long, total decimal(10,2), status string"),
        spark.createDataFrame(list(countries.items()), "document_number long, country string"), n=4)
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(
        repr((*k, len(ids), units, revenue.quantize(Decimal("0.01")))) for k, (ids, units, revenue) in want.items() if len(ids) >= 4)
