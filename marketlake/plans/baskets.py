"""Market-basket analysis over order lines: co-bought pairs, frequent itemsets, rules.

A basket is the set of distinct product ids of one order. Frequent itemsets
and association rules use Spark ML's parallel FP-growth, which mines
conditional pattern bases per item group on the executors. Pair counting
first keeps only products that are themselves in enough baskets (a pair can
never be more frequent than either product), then pairs them within each
basket: the order lines are shuffled by order id, pairs are produced inside
the join and combined by a partial aggregate in the same task, so only
per-task pair counts are shuffled, never pair rows. A basket's size is
bounded by the catalogue, not by the data volume.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.operators.broadcast import bounded_broadcast
from marketlake.session import checkpoint_root
from marketlake.sources.scratch import stored
from marketlake.sources.tables import read_table

DEFAULT_MIN_SUPPORT = 0.001
DEFAULT_MIN_CONFIDENCE = 0.2


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs, hash-partitioned by order id.

    Partitioning by the order first lets the distinct step, the grouping into
    baskets and the pairing self-join all reuse one shuffle.
    """
    return lines.select("order_id", "product_id").repartition("order_id").distinct()


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order with its sorted distinct product ids (``items``)."""
    return (basket_items(lines).groupBy("order_id")
            .agg(F.array_sort(F.collect_list("product_id")).alias("items")))


def basket_pairs(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs product_a < product_b bought together in at least ``min_orders`` orders."""
    items = stored(basket_items(lines), "basket-items")
    frequent = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_orders).select("product_id"))
    kept = items.join(bounded_broadcast(frequent), "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def min_basket_count(min_support: float, total: int) -> int:
    """Smallest basket count reaching ``min_support * total``, in decimal arithmetic
    (so 0.001 of 3000 baskets is 3, not 4 through binary rounding)."""
    return max(1, math.ceil(Decimal(repr(min_support)) * total))


def _model(lines: DataFrame, min_support: float, min_confidence: float):
    checkpoint_root(lines.sparkSession)
    data = baskets(lines).checkpoint()
    total = data.count()
    threshold = min_basket_count(min_support, total)
    # Half a basket below the exact threshold, so FP-growth's own rounding
    # cannot move it.
    fp = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / max(total, 1),
                  minConfidence=min_confidence)
    return fp.fit(data), total


def frequent_itemsets(lines: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Every product set in at least ``min_support`` of the baskets."""
    model, total = _model(lines, min_support, DEFAULT_MIN_CONFIDENCE)
    return model.freqItemsets.select(
        F.array_sort("items").cast("array<bigint>").alias("items"),
        F.col("freq").cast("bigint").alias("orders"),
        (F.col("freq") / F.lit(float(total))).alias("support"))


def association_rules(lines: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                      min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Rules X -> y from the frequent sets with confidence of at least ``min_confidence``."""
    model, _ = _model(lines, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").cast("array<bigint>").alias("antecedent"),
        F.get(F.col("consequent"), 0).cast("bigint").alias("consequent"),
        F.col("support").cast("double"), F.col("confidence").cast("double"),
        F.col("lift").cast("double"))


def run_basket_pairs(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    return basket_pairs(read_table(spark, source_dir, "b2b_order_line"), min_orders)


def run_frequent_itemsets(spark: SparkSession, source_dir: str,
                          min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    return frequent_itemsets(read_table(spark, source_dir, "b2b_order_line"), min_support)


def run_association_rules(spark: SparkSession, source_dir: str,
                          min_support: float = DEFAULT_MIN_SUPPORT,
                          min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    return association_rules(read_table(spark, source_dir, "b2b_order_line"), min_support,
                             min_confidence)
