"""Order documents: nothing changes on the way through JSON, and partners' own fields stay."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from marketlake.plans.documents import (LINE_FIELDS, ORDER_FIELDS, order_documents, read_documents,
                                        run_order_documents, write_documents)

LINE_TABLE = "order_id bigint, " + ", ".join(f"{n} {t}" for n, t in LINE_FIELDS.items())
ORDER_TABLE = ", ".join(f"{n} {t}" for n, t in ORDER_FIELDS.items())


def expected(orders, lines):
    """The documents by definition, from tuples of both tables."""
    of = defaultdict(list)
    for order_id, *line in lines:
        of[order_id].append(tuple(line))
    order = lambda line: [(v is not None, v.encode() if isinstance(v, str) else v) for v in line]
    known = {o[0] for o in orders}
    documents = list(set(orders)) + [(i, None, None, None, None) for i in of if i not in known]
    return Counter((*d, tuple(sorted(of[d[0]], key=order))) for d in documents)


def found(documents):
    return Counter((*r[:5], tuple(tuple(line)[:4] for line in r.lines)) for r in documents.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delivered_orders_survive(spark, data_root, name):
    folder = str(data_root / name)
    read = lambda table, columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet")
                                   .select(*columns).collect()]
    want = expected(read("b2b_order", ORDER_FIELDS), read("b2b_order_line", ["order_id", *LINE_FIELDS]))
    assert found(run_order_documents(spark, folder)) == want


def test_odd_values_survive(spark, scratch):
    at = dt.datetime(2022, 3, 27, 2, 30, 0, 123456)
    orders = [(1, at, 7, Decimal("0.10"), "a\n\"b\" é\U0001f600"), (1, at, 7, Decimal("0.10"), ""),
              (1, at, 7, Decimal("0.10"), ""), (None, None, None, None, None), (2, at, None, Decimal("99999999.99"), " ")]
    lines = [(1, 5, "2", Decimal("1.00"), None), (1, 5, "2", Decimal("1.00"), None), (1, None, None, None, None),
             (None, 1, "￿", None, None), (None, 1, "\U0001f600", None, None), (9, 2, "", None, Decimal("-1.50"))]
    tables = spark.createDataFrame(orders, ORDER_TABLE), spark.createDataFrame(lines, LINE_TABLE)
    write_documents(order_documents(*tables), str(scratch / "documents"))
    assert found(read_documents(spark, str(scratch / "documents"))) == expected(orders, lines)
    write_documents(order_documents(*[t.limit(0) for t in tables]), str(scratch / "none"))
    assert read_documents(spark, str(scratch / "none")).count() == 0


def test_fields_of_partners_stay(spark, scratch):
    # Documents as partners might send them, made up for the test.
    files = [[{"id": 1, "total": 12.5, "lines": [{"product_id": 3, "gift": {"to": ["x", None]}}], "channel": "web"}],
             [{"id": 2, "lines": [], "priority": 1, "note": None}, {"id": 3, "status": "PENDING"}]]
    for k, documents in enumerate(files):
        (scratch / "in").mkdir(exist_ok=True)
        (scratch / "in" / f"{k}.json").write_text("\n".join(map(json.dumps, documents)))
    read = read_documents(spark, str(scratch / "in"))
    assert {r.id: r.total for r in read.collect()} == {1: Decimal("12.50"), 2: None, 3: None}
    write_documents(read, str(scratch / "out"))
    sent = {d["id"]: d for d in map(json.loads, [r.value for r in spark.read.text(str(scratch / "out")).collect()])}
    assert sent[1]["channel"] == "web" and sent[1]["lines"][0]["gift"] == {"to": ["x", None]}
    assert sent[2]["priority"] == 1 and "note" in sent[2] and sent[3]["status"] == "PENDING"
