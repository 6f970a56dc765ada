"""Connected components by iterated min-label propagation with pointer jumping.

Each round gives every node the smallest label among itself and its
neighbours, then replaces each label by its own label's label, which halves
long chains. Rounds repeat until no label changes; labels are checkpointed
between rounds, so lineage stays short. Every round is a join and a grouped
``min`` with map-side partial aggregation, so a high-degree node does not
gather its edges into one task. Joins are merge joins: well-compressed input makes the
labels look small enough to send whole to every task, which they aren't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst)`` with long ids -> ``(id, component)``; component = min id."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        offers = both.join(labels.select(F.col("id").alias("src"), F.col("label").alias("label")).hint("merge"), "src").select(
            F.col("dst").alias("id"), "label")
        best = (offers.withColumn("old", F.lit(None).cast("long")).unionByName(labels.withColumn("old", F.col("label")))
                .groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        hop = best.select(F.bitwise_not("id").alias("_hid"), F.col("label").alias("_hlabel"))
        # keys of their own: both sides are shuffled, so Spark can split a label that many nodes carry
        jumped = (best.join(hop.hint("merge"), F.bitwise_not(best["label"]) == hop["_hid"], "left")
                  .select("id", F.least(F.col("label"), F.coalesce(F.col("_hlabel"), F.col("label"))).alias("label"), "old"))
        jumped = jumped.checkpoint()
        labels = jumped.select("id", "label")
        if jumped.where("label != old").isEmpty():
            break
    return labels.withColumnRenamed("label", "component")
