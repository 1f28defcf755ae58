"""Baskets, customers and models on small made-up tables."""

import datetime as dt
from decimal import Decimal
from itertools import combinations

from marketlake.plans import baskets, customers, orders
from tests.conftest import rows

LINES = "order_id long, product_id long, quantity string"


def _lines(spark, baskets_by_order):
    data = [(o, p, "1") for o, ps in baskets_by_order.items() for p in ps]
    return spark.createDataFrame(data, LINES)


def test_pairs_itemsets_rules_brute_force(spark):
    carts = {1: [1, 2, 3], 2: [1, 2], 3: [1, 2, 2], 4: [2, 3], 5: [4], 6: [1, 3, 4], 7: [1, 2, 3]}
    lines = _lines(spark, carts)
    sets = {o: sorted(set(ps)) for o, ps in carts.items()}
    counts = {}
    for items in sets.values():
        for r in range(1, len(items) + 1):
            for c in combinations(items, r):
                counts[c] = counts.get(c, 0) + 1
    pairs = rows(baskets.basket_pairs(lines, 2))
    assert pairs == sorted((a, b, n) for (a, b), n in ((k, v) for k, v in counts.items()
                                                         if len(k) == 2) if n >= 2)
    support = 2 / 7
    itemsets = {tuple(r.items): r.orders for r in baskets.frequent_itemsets(lines, support).collect()}
    assert itemsets == {k: v for k, v in counts.items() if v >= 2}
    rules = {(tuple(r.antecedent), r.consequent): r.confidence
             for r in baskets.association_rules(lines, support, 0.6).collect()}
    want = {}
    for s, n in counts.items():
        if len(s) >= 2 and n >= 2:
            for y in s:
                x = tuple(i for i in s if i != y)
                if n / counts[x] >= 0.6:
                    want[(x, y)] = n / counts[x]
    assert rules.keys() == want.keys()


def test_support_threshold_is_exact(spark):
    assert baskets.min_basket_count(0.001, 3000) == 3
    assert baskets.min_basket_count(0.001, 2995) == 3
    assert baskets.min_basket_count(0.5, 3) == 2


def test_country_name_conformance(spark):
    cust = spark.createDataFrame(
        [(1, "Aland"), (2, "ALAND "), (3, None), (4, ""), (5, "Nowhere"), (6, "ALAND ")],
        "document_number long, country string")
    ranges = spark.createDataFrame([(0, 1, "A", "Aland"), (2, 3, "-", "-")],
                                   "ip_start long, ip_end long, country_abbr string, country string")
    out = rows(customers.country_name_conformance(cust, ranges))
    assert out == [("", 1, None), ("ALAND ", 2, "Aland"), ("Nowhere", 1, None), (None, 1, None)]


def test_customer_dedup_prefers_repeated_version(spark):
    cust = spark.createDataFrame([
        (1, "Ana  Li", dt.date(1990, 1, 1), "Old St", "Aland"),
        (1, "Ana Li", dt.date(1990, 1, 1), "New St", "Aland"),
        (1, "Ana Li", dt.date(1990, 1, 1), "New St", "Aland"),
        (2, "Bo", dt.date(1900, 1, 1), "Main", None),
    ], "document_number long, full_name string, date_of_birth date, address string, country string")
    out = {r.document_number: r for r in customers.customer_dedup(cust).collect()}
    assert out[1].address == "New St" and out[1].versions == 2 and out[1].full_name == "Ana Li"
    assert out[2].date_of_birth is None and out[2].versions == 1


def _orders(spark):
    data = []
    for c in range(1, 41):
        for k in range(c % 5 + 1):
            data.append((c * 100 + k, dt.datetime(2022, 1 + (c + k) % 7, 1 + k, 10), c,
                         Decimal(f"{c * 10 + k}.00"), "COMPLETED"))
    return spark.createDataFrame(data, "id long, order_datetime timestamp_ntz, "
                                       "customer_document_number long, total decimal(10,2), "
                                       "status string")


def test_rfm_scores_share_ties(spark):
    scored = orders.customer_rfm_segments(_orders(spark)).collect()
    assert len(scored) == 40
    by_freq = {}
    for r in scored:
        by_freq.setdefault(r.frequency, set()).add(r.f_score)
        assert 1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5
    assert all(len(s) == 1 for s in by_freq.values())
    assert by_freq[1] == {1} and by_freq[5] == {5}
