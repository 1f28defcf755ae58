"""Operators checked against brute force on small made-up inputs, including hot keys."""

import random

import pandas as pd
from pyspark.sql import functions as F

from marketlake.operators.components import bipartite_components
from marketlake.operators.intervals import gaps, islands, overlapping_pairs
from marketlake.operators.ordered import count_strictly_before, prefix_max, previous_row
from marketlake.operators.sessions import sessionize
from tests.conftest import row_key, rows


def _brute_islands(rs, touching=True):
    out = []
    for s, e in sorted(rs):
        if out and s <= out[-1][1] + (1 if touching else 0):
            out[-1][1] = max(out[-1][1], e)
            out[-1][2] += 1
        else:
            out.append([s, e, 1])
    return [tuple(x) for x in out]


def test_islands_gaps_overlaps_brute_force(spark):
    rnd = random.Random(5)
    rs = sorted({(s, s + rnd.randrange(0, 400)) for s in
                 (rnd.randrange(0, 200000) for _ in range(400))})
    # Ranges spread over several 16-bit chunks; one key holds most of them.
    data = [("hot" if i % 5 else "cold", s, e) for i, (s, e) in enumerate(rs)]
    df = spark.createDataFrame(data, "k string, ip_start long, ip_end long")
    got = rows(islands(df, ["k"]), "k", "ip_start", "ip_end", "ranges")
    want = sorted([(k, *isl) for k in ("hot", "cold")
                   for isl in _brute_islands([(s, e) for kk, s, e in data if kk == k])], key=row_key)
    assert got == want
    merged = _brute_islands(rs)
    want_gaps = []
    prev = -1
    for s, e, _ in merged:
        if s > prev + 1:
            want_gaps.append((prev + 1, s - 1))
        prev = max(prev, e)
    want_gaps.append((prev + 1, 4294967295))
    assert rows(gaps(df.select("ip_start", "ip_end"))) == sorted(want_gaps, key=row_key)
    pairs = rows(overlapping_pairs(df.select("ip_start", "ip_end")), "ip_start", "ip_end")
    want_pairs = sorted(((b[0], min(a[1], b[1])) for i, a in enumerate(rs) for b in rs[i + 1:]
                         if b[0] <= a[1]), key=row_key)
    assert pairs == want_pairs


def test_gaps_of_empty_table_is_whole_space(spark):
    df = spark.createDataFrame([], "ip_start long, ip_end long")
    assert rows(gaps(df)) == [(0, 4294967295)]


def test_ordered_scans_with_hot_key(spark):
    rnd = random.Random(9)
    data = [("hot" if rnd.random() < 0.6 else f"k{rnd.randrange(20)}", i, rnd.randrange(1000))
            for i in range(3000)]
    df = spark.createDataFrame(data, "k string, t long, v long")
    chunk = F.floor(F.col("t") / 100)
    got = prefix_max(df, ["k"], ["t"], F.col("v"), chunk, "m").toPandas()
    pdf = pd.DataFrame(data, columns=["k", "t", "v"]).sort_values(["k", "t"])
    pdf["m"] = pdf.groupby("k").v.cummax()
    merged = got.merge(pdf, on=["k", "t"], suffixes=("", "_want"))
    assert len(merged) == len(data) and (merged.m == merged.m_want).all()
    prev = previous_row(df, ["k"], ["t"], chunk, "p").toPandas()
    pdf["p"] = pdf.groupby("k").t.shift()
    merged = prev.merge(pdf, on=["k", "t"], suffixes=("", "_want"))
    got_prev = merged.p.map(lambda s: None if s is None else s["t"])
    assert list(got_prev.fillna(-1)) == list(merged.p_want.fillna(-1))


def test_count_strictly_before(spark):
    vals = [5, 1, 5, 3, 9, 1, 1]
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    asc = dict((r.x, r.before) for r in count_strictly_before(df, "x", partitions=3).collect())
    assert asc == {1: 0, 3: 3, 5: 4, 9: 6}
    desc = dict((r.x, r.before) for r in
                count_strictly_before(df, "x", descending=True, partitions=2).collect())
    assert desc == {9: 0, 5: 1, 3: 3, 1: 4}


def test_sessionize_gap_boundary(spark):
    data = [(1, 0), (1, 1800), (1, 3601), (1, 3601), (2, 10)]
    df = spark.createDataFrame(data, "ip long, s long").select(
        "ip", F.timestamp_seconds("s").alias("ts"))
    out = rows(sessionize(df, "ip", "ts", 1800, {"n": F.lit(1)}).select(
        "ip", F.unix_timestamp("session_start"), F.unix_timestamp("session_end"), "n"))
    assert out == [(1, 0, 1800, 2), (1, 3601, 3601, 2), (2, 10, 10, 1)]


def test_bipartite_components(spark):
    edges = spark.createDataFrame(
        [("a", 5), ("a", 3), ("b", 3), ("c", 9), ("d", 7), ("d", 9), ("e", 1)],
        "user string, ip long")
    users, ips = bipartite_components(edges, "user", "ip")
    assert rows(users) == [("a", 3), ("b", 3), ("c", 7), ("d", 7), ("e", 1)]
    assert rows(ips) == [(1, 1), (3, 3), (5, 3), (7, 7), (9, 7)]


def test_components_on_long_random_chains(spark):
    rnd = random.Random(11)
    ids = rnd.sample(range(1, 10_000_000), 600)
    edges = []
    # Three chains user_k - ip_k - user_{k+1} with addresses in random order,
    # plus some extra links inside each chain.
    for c in range(3):
        chain = ids[c * 200:(c + 1) * 200]
        for k, ip in enumerate(chain):
            edges.append((f"c{c}u{k}", ip))
            if k:
                edges.append((f"c{c}u{k}", chain[k - 1]))
        for _ in range(20):
            edges.append((f"c{c}u{rnd.randrange(200)}", rnd.choice(chain)))
    users, ips = bipartite_components(spark.createDataFrame(edges, "user string, ip long"),
                                      "user", "ip")
    want = {f"c{c}u{k}": min(ids[c * 200:(c + 1) * 200]) for c in range(3) for k in range(200)}
    assert dict(users.collect()) == want
    assert {r.ip: r.component for r in ips.collect()} == {
        ip: min(ids[c * 200:(c + 1) * 200]) for c in range(3) for ip in ids[c * 200:(c + 1) * 200]}


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    from marketlake.operators.broadcast import bounded_broadcast
    small = spark.range(10)
    assert "broadcast" in bounded_broadcast(small)._jdf.queryExecution().logical().toString().lower()
    wide = spark.range(100).selectExpr("id", "repeat('x', 10) AS s")
    kept = bounded_broadcast(wide, max_rows=1000, max_bytes=1000)
    assert "broadcast" not in kept._jdf.queryExecution().logical().toString().lower()
