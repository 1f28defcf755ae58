"""Connected components of a bipartite graph: min-label propagation with pointer jumping.

Labels live on the ``right`` nodes (for example addresses) and are always the
id of a right node in the same component. Each round

1. propagates: every left node takes the smallest label among its right
   neighbours, and every right node learns the smallest label among the
   left nodes it touches (two joins and two combinable ``min`` aggregations);
2. hooks: that smaller label is offered both to the node and to the node's
   current label (its root), so whole label trees merge, not single nodes;
3. jumps: every right node replaces its label by its label's label, which
   halves the depth of the label forest.

Hooking plus jumping converges in a number of rounds that grows with the
logarithm of the component size, where plain propagation needs as many
rounds as the longest path.

At the fixed point all right nodes of a component carry the component's
smallest right id. Each round's labels are written as a Parquet table in a
fresh folder under the shared checkpoint folder and read back: that cuts the
lineage (a lost executor recomputes only the current round) and resets the
optimizer's size estimates, which would otherwise compound round after round
through the self-join. A node with very many edges is handled by
partial aggregation and AQE's skew handling rather than by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from marketlake.session import shared_dir
from marketlake.sources.files import remove_own_folder


def bipartite_components(edges: DataFrame, left: str, right: str,
                         max_rounds: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest ``right`` value in its component.

    ``edges`` holds (left, right) pairs; ``right`` must be orderable (for
    example a number). Returns (left labels, right labels), each with
    columns (node, ``component``). Raises if ``max_rounds`` pass without
    convergence instead of returning partial labels.
    """
    spark = edges.sparkSession
    work = shared_dir(spark, "components", fresh=True)

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def materialize_counting_changes(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        # The number of changed labels is observed while the round is
        # written, so convergence costs no extra pass.
        observed = Observation(f"changes-{name}")
        counted = df.observe(observed, F.count_if(F.col("component") != F.col("_old"))
                             .alias("changed"))
        table = materialize(counted, name)
        return table, int(observed.get["changed"] or 0)

    e = materialize(edges.select(left, right).distinct(), "edges")
    # Every address starts as its own label; derived from the stored edges.
    labels = e.select(right).distinct().withColumn("component", F.col(right))
    for round_no in range(1, max_rounds + 1):
        by_left = (e.join(labels, right).groupBy(left)
                   .agg(F.min("component").alias("_m")))
        proposed = (e.join(by_left, left).groupBy(right)
                    .agg(F.min("_m").alias("_p")))
        offers = (labels.join(proposed, right)
                  .where(F.col("_p") < F.col("component"))
                  .select(F.explode(F.array(
                      F.struct(F.col(right).alias("_to"), F.col("_p").alias("_offer")),
                      F.struct(F.col("component").alias("_to"), F.col("_p").alias("_offer"))))
                      .alias("_o"))
                  .groupBy(F.col("_o._to").alias(right))
                  .agg(F.min("_o._offer").alias("_best")))
        propagated = (labels.join(offers, right, "left")
                      .select(right, F.col("component").alias("_old"),
                              F.least("component", "_best").alias("_new")))
        parents = propagated.select(F.col(right).alias("_parent"),
                                    F.col("_new").alias("_pl"))
        jumped, changed = materialize_counting_changes(
            propagated.join(parents, propagated["_new"] == parents["_parent"], "left")
            .select(right, "_old",
                    F.least(F.col("_new"), F.coalesce("_pl", "_new")).alias("component")),
            f"labels-{round_no}")
        if round_no > 1:
            remove_own_folder(spark, f"{work}/labels-{round_no - 1}")
        labels = jumped.drop("_old")
        if changed == 0:
            by_left = (e.join(labels, right).groupBy(left)
                       .agg(F.min("component").alias("component")))
            return by_left, labels
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
