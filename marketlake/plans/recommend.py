"""Products to suggest to a customer, from what buyers of the same products bought."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlake.plans.reports import DEFAULT_N, validate_n
from marketlake.sources.scratch import stored
from marketlake.sources.tables import read_tables

#: Purchases and similarities that meet in one task.
TASK_PURCHASES, TASK_SIMILARITIES = 400_000, 2_000_000
#: Scores that a task holds at once, apart from those of a single customer.
SCORES = 1 << 22


def product_similarities(bought: DataFrame) -> DataFrame:
    """(product_id, other, similarity): common buyers of two products over the geometric
    mean of their buyers, for products that have any."""
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    # Both orders of a pair are alike, so only one is counted.
    pairs = (bought.join(bought.withColumnRenamed("product_id", "other"), "customer")
             .where("product_id < other").groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("both")))
    share = F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))
    alike = (pairs.join(buyers, "product_id")
             .join(buyers.select(F.col("product_id").alias("other"),
                                 F.col("buyers").alias("other_buyers")), "other")
             .select("product_id", "other", F.round(share, 9).cast("decimal(10,9)").alias("similarity")))
    return alike.unionByName(alike.select(F.col("other").alias("product_id"), F.col("product_id").alias("other"),
                                          "similarity"))


def best_products(purchases: pd.DataFrame, similar: pd.DataFrame, n: int) -> pd.DataFrame:
    """(customer, other, score): the ``n`` best of the products in ``similar.other`` for each customer.

    Similarities and scores are whole billionths. Sums of doubles are exact for them up to nine
    million purchases of one customer.
    """
    similar = similar.sort_values("product_id")
    products, start = np.unique(similar["product_id"].to_numpy(), return_index=True)
    start = np.append(start, len(similar))
    others, column = np.unique(similar["other"].to_numpy(), return_inverse=True)
    value, width = similar["similarity"].to_numpy(np.float64), len(others)

    purchases = purchases.sort_values("customer")
    customers, row = np.unique(purchases["customer"].to_numpy(), return_inverse=True)
    product = purchases["product_id"].to_numpy()
    place = np.searchsorted(products, product)
    known = products[np.minimum(place, len(products) - 1)] == product
    first = np.where(known, start[np.minimum(place, len(products) - 1)], 0)
    terms = np.where(known, start[np.minimum(place + 1, len(products))] - first, 0)
    own = np.minimum(np.searchsorted(others, product), width - 1)
    own_known = others[own] == product

    # Customers are taken together until their scores and terms fill the room.
    size = np.cumsum(np.bincount(row, terms, len(customers)) + width)
    batch = (size // SCORES)[row]
    found = []
    for some in np.split(np.arange(len(row)), np.flatnonzero(np.diff(batch)) + 1):
        base, length = row[some[0]], terms[some]
        count = row[some[-1]] - base + 1
        at = np.arange(length.sum()) + np.repeat(first[some] - np.cumsum(length) + length, length)
        cell = np.repeat((row[some] - base) * width, length) + column[at]
        score = np.bincount(cell, value[at], count * width).reshape(count, width)
        mine = some[own_known[some]]
        score[row[mine] - base, own[mine]] = 0
        least = np.partition(score, width - n, axis=1)[:, width - n, None] if width > n else 0
        who, what = np.nonzero((score >= least) & (score > 0))
        points = score[who, what]
        order = np.lexsort((what, -points, who))
        who, what, points = who[order], what[order], points[order]
        best = np.arange(len(who)) - np.searchsorted(who, who) < n
        found.append(pd.DataFrame({"customer": customers[who[best] + base], "other": others[what[best]],
                                   "score": points[best].astype(np.int64)}))
    return pd.concat(found)


def product_recommendations(lines: DataFrame, orders: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """For every buying customer the ``n`` products most like the ones they bought.

    Scores are the product of two tables, purchases and similarities. Each task multiplies a part
    of the customers with a part of the suggested products, so its memory is bounded for any number of
    either; the best of the parts are then ranked.
    """
    n = validate_n(n)
    buyers = (orders.where("customer_document_number IS NOT NULL")
              .select(F.col("id").alias("order_id"), F.col("customer_document_number").alias("customer"))
              .distinct())
    bought = stored(lines.where("product_id IS NOT NULL").select("order_id", "product_id").distinct()
                    .join(buyers, "order_id").select("customer", "product_id").distinct(), "purchases")
    similar = stored(product_similarities(bought), "product-similarities")
    parts = 1 + bought.count() // TASK_PURCHASES
    blocks = 1 + similar.count() // TASK_SIMILARITIES
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    purchases = bought.select("*", dealt("customer", parts).alias("part"), every(blocks).alias("block"))
    alike = similar.select("product_id", "other", (F.col("similarity") * 1_000_000_000).cast("long").alias("similarity"),
                           dealt("other", blocks).alias("block"), every(parts).alias("part"))

    def best(some: pd.DataFrame, like: pd.DataFrame) -> pd.DataFrame:
        if some.empty or like.empty:
            return pd.DataFrame({"customer": [], "other": [], "score": []}, dtype="int64")
        return best_products(some, like, n)

    scores = (purchases.groupBy("part", "block").cogroup(alike.groupBy("part", "block"))
              .applyInPandas(best, "customer long, other long, score long"))
    order = Window.partitionBy("customer").orderBy(F.desc("score"), "other")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select(F.col("customer").alias("customer_document_number"), "rank", F.col("other").alias("product_id"),
                    F.expr("CAST(score * 0.000000001BD AS DECIMAL(20,9))").alias("score")))


def run_product_recommendations(spark: SparkSession, source_dir: str, n: int = DEFAULT_N) -> DataFrame:
    return product_recommendations(*read_tables(spark, source_dir, "b2b_order_line", "b2b_order"), n=n)
