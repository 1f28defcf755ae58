"""Recommendations against their definition, with customers and products dealt to several tasks."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from marketlake.plans import recommend


@pytest.mark.parametrize("scores", [1, 1 << 22])
def test_recommendations_equal_their_definition_in_parts(spark, monkeypatch, scores):
    for name, value in [("TASK_PURCHASES", 60), ("TASK_SIMILARITIES", 200), ("SCORES", scores)]:
        monkeypatch.setattr(recommend, name, value)
    draw = random.Random(3)
    orders = [(k, draw.choice([None, *range(40)])) for k in range(150)] + [(1, 2), (1, 2)]
    lines = [(draw.randrange(160), int(draw.paretovariate(0.7)) % 30) for _ in range(300)] + [(1, None), (None, 3)]
    bought = defaultdict(set)
    for order, product in lines:
        for known, customer in orders:
            if order == known and None not in (customer, product):
                bought[customer].add(product)
    buyers = defaultdict(set)
    for customer, products in bought.items():
        for product in products:
            buyers[product].add(customer)
    alike = lambda a, b: Decimal(len(buyers[a] & buyers[b]) / (len(buyers[a]) * len(buyers[b])) ** 0.5).quantize(
        Decimal("1E-9"), ROUND_HALF_UP)
    want = []
    for customer, products in bought.items():
        scored = [(-sum(alike(p, q) for q in products), p) for p in buyers if p not in products]
        want += [(customer, rank, p, -s) for rank, (s, p) in enumerate(sorted(x for x in scored if x[0])[:5], 1)]
    out = recommend.product_recommendations(
        spark.createDataFrame(lines, "order_id long, product_id long"),
        spark.createDataFrame(orders, "id long, customer_document_number long"))
    assert sorted(map(tuple, out.collect())) == sorted(want) and len(want) > 100
