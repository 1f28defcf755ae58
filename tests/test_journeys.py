"""Users seen in two countries, against all pairs of their visits."""

import datetime as dt
import random

from marketlake.plans.journeys import login_country_jumps

START = dt.datetime(2022, 6, 1)


def test_country_jumps_equal_all_pairs(spark):
    draw = random.Random(3)
    countries = ["Aland", "Borduria", "Carpania", "-"]
    ranges = [(10 * i, 10 * i + 9, c) for i, c in enumerate(countries)] + [(28, 29, "Aland")]
    # Visits made up for the test. Steps of 600 seconds give many gaps of exactly the limit.
    visits = [(draw.choice("uvwxyz"), draw.randrange(45), draw.randrange(600) * 600 + draw.choice([0, 0, 1]))
              for _ in range(500)]
    visits += [(None, 1, 0), (None, 11, 0), ("same", 1, 50), ("same", 11, 50), ("same", 11, 50)]
    # A login that many share: one request a second from each of two countries.
    visits += [("shared", 1 + 10 * (s % 2), s) for s in range(3000)]
    requests = spark.createDataFrame([(u, a, START + dt.timedelta(seconds=s)) for u, a, s in visits],
                                     "user string, ipnumber bigint, date_time timestamp")
    got = {(r.user, r.country_a, r.country_b): (r.min_gap_seconds, r.first_seen) for r in login_country_jumps(
        requests, spark.createDataFrame(ranges, "ip_start bigint, ip_end bigint, country string")).collect()}
    want = {}
    placed = sorted({(u, countries[a // 10], s) for u, a, s in visits if u and a < 28}, key=lambda v: (v[0], v[2]))
    for i, (user, country, second) in enumerate(placed):
        for other_user, other, later in placed[i + 1:]:
            if other_user != user or later - second > 3600:
                break
            if other != country:
                key = (user, *sorted([country, other]))
                gap, first = want.get(key, (later - second, second))
                want[key] = min(gap, later - second), min(first, second)
    assert got == {k: (gap, START + dt.timedelta(seconds=first)) for k, (gap, first) in want.items()}
    assert got["same", "Aland", "Borduria"][0] == 0 and len(got) > 10
