"""Order exports merged into versioned lake tables."""

import datetime as dt
from decimal import Decimal

from marketlake.plans.merge import apply_order_export, latest_version, merge_orders
from tests.conftest import rows

SCHEMA = ("id long, order_datetime timestamp_ntz, customer_document_number long, "
          "total decimal(10,2), status string")
T0, T1 = dt.datetime(2022, 1, 1, 10), dt.datetime(2022, 1, 2, 10)


def test_merge_precedence(spark):
    export = spark.createDataFrame([
        (1, T0, 7, Decimal("5.00"), "PENDING"),
        (1, T0, 7, Decimal("5.00"), "completed "),
        (2, T0, 8, Decimal("1.00"), "PENDING"),
        (2, T0, 8, Decimal("1.00"), "PENDING"),
    ], SCHEMA)
    merged = merge_orders(None, export)
    assert rows(merged, "id", "status") == [(1, "completed "), (2, "PENDING")]
    newer = spark.createDataFrame([(2, T1, 8, Decimal("1.00"), "CANCELLED")], SCHEMA)
    again = merge_orders(merged, newer)
    assert rows(again, "id", "status") == [(1, "completed "), (2, "CANCELLED")]


def test_versions_accumulate(spark, scratch):
    root = str(scratch / "orders")
    first = spark.createDataFrame([(1, T0, 7, Decimal("5.00"), "PENDING")], SCHEMA)
    second = spark.createDataFrame([(1, T1, 7, Decimal("5.00"), "COMPLETED"),
                                    (3, T1, 9, Decimal("2.00"), "COMPLETED")], SCHEMA)
    apply_order_export(spark, root, first)
    table = apply_order_export(spark, root, second)
    assert latest_version(spark, root) == 1
    assert rows(table, "id", "status") == [(1, "COMPLETED"), (3, "COMPLETED")]
    assert rows(spark.read.parquet(f"{root}/version=0"), "id", "status") == [(1, "PENDING")]


def test_pending_never_replaces_a_final_status(spark, scratch):
    root = str(scratch / "late")
    done = spark.createDataFrame([(1, T0, 7, Decimal("5.00"), "COMPLETED")], SCHEMA)
    old = spark.createDataFrame([(1, T0, 7, Decimal("5.00"), "PENDING")], SCHEMA)
    apply_order_export(spark, root, done)
    (scratch / "late" / "version=1").mkdir()  # a write that broke off
    assert rows(apply_order_export(spark, root, old), "id", "status") == [(1, "COMPLETED")]
    assert latest_version(spark, root) == 2
