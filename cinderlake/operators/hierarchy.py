"""Walks of a parent-pointer tree, one join per level.

Each iteration extends every unfinished walk by one parent, so the number of
iterations is the tree's depth. The state is checkpointed between iterations
to keep the plan small. Walks stop at a missing parent (``broken``) or
before a node would repeat (a cycle, also ``broken``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def walk_to_root(nodes: DataFrame, id_col: str = "unit_id", parent_col: str = "parent_unit_id") -> DataFrame:
    """Per node: root_id, depth, path (ids from the root down, '/'-joined) and broken."""
    parents = nodes.select(F.col(id_col).alias("_cur"), F.col(parent_col).alias("_p"))
    ids = nodes.select(F.col(id_col).alias("_p"), F.lit(True).alias("_known"))
    state = nodes.select(F.col(id_col).alias("node"), F.col(id_col).alias("_cur"),
                         F.array(F.col(id_col)).alias("_path"), F.lit(0).alias("depth"),
                         F.lit(False).alias("broken"), F.lit(False).alias("_done"))
    while True:
        done = state.where("_done")
        active = state.where("NOT _done").join(parents, "_cur", "left").join(ids, "_p", "left")
        stop_root = F.col("_p").isNull()
        stop_missing = F.col("_p").isNotNull() & F.col("_known").isNull()
        stop_cycle = F.array_contains(F.col("_path"), F.coalesce(F.col("_p"), F.lit("")))
        stop = stop_root | stop_missing | stop_cycle
        stepped = active.select(
            "node",
            F.when(stop, F.col("_cur")).otherwise(F.col("_p")).alias("_cur"),
            F.when(stop, F.col("_path")).otherwise(F.concat(F.array(F.col("_p")), F.col("_path"))).alias("_path"),
            F.when(stop, F.col("depth")).otherwise(F.col("depth") + 1).alias("depth"),
            (stop_missing | (~stop_root & stop_cycle)).alias("broken"),
            stop.alias("_done"))
        state = done.unionByName(stepped).checkpoint()
        if state.where("NOT _done").isEmpty():
            break
    return state.select(F.col("node").alias(id_col), F.col("_cur").alias("root_id"),
                        F.col("depth").cast("int"), F.array_join("_path", "/").alias("path"), "broken",
                        F.col("_path").alias("ancestors"))


def roll_up(paths: DataFrame, counts: DataFrame, id_col: str, value_col: str, out: str) -> DataFrame:
    """Sum ``value_col`` of each node and every node below it along the walked paths."""
    anc = paths.select(F.col(id_col).alias("_node"), F.explode("ancestors").alias(id_col))
    below = anc.join(counts.select(F.col(id_col).alias("_node"), value_col), "_node")
    return below.groupBy(id_col).agg(F.sum(value_col).alias(out))
