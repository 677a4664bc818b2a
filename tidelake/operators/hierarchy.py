"""Trees stored as parent-pointer tables: subtrees with paths, closures and roll-ups.

Traversal is level by level: each step is one distributed join of the frontier with the edge
table, and the accumulated result is checkpointed to the shared folder every few levels so the
plan does not grow with the depth. A cycle raises an error instead of looping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.session import shared_root

CHECKPOINT_EVERY = 4


class HierarchyCycleError(ValueError):
    pass


def _cut(df: DataFrame, level: int) -> DataFrame:
    if level % CHECKPOINT_EVERY == 0:
        shared_root(df.sparkSession)
        return df.checkpoint()
    return df


def subtree(nodes: DataFrame, id_col: str, parent_col: str, name_col: str, root_name: str,
            sep: str = " > ") -> DataFrame:
    """The named root and all its descendants with depth (root 0) and a name path."""
    edges = nodes.select(F.col(id_col).alias("_child"), F.col(parent_col).alias("_parent"),
                         F.col(name_col).alias("_name"))
    frontier = nodes.where(F.col(name_col) == root_name).select(
        F.col(id_col).alias("_id"), F.col(name_col).alias("node_name"),
        F.lit(0).alias("depth"), F.col(name_col).alias("path"))
    result = frontier
    level = 0
    while True:
        level += 1
        nxt = (frontier.join(edges, frontier["_id"] == edges["_parent"])
               .select(F.col("_child").alias("_id"), F.col("_name").alias("node_name"),
                       F.lit(level).alias("depth"), F.concat_ws(sep, "path", "_name").alias("path")))
        nxt = _cut(nxt, level)
        # one job per level: new nodes, and how many of them were already visited
        seen = result.select("_id").withColumn("_seen", F.lit(1))
        found, revisits = nxt.join(seen, "_id", "left").agg(F.count(F.lit(1)), F.count("_seen")).first()
        if found == 0:
            break
        if revisits:
            raise HierarchyCycleError(f"cycle under {root_name!r}")
        result = _cut(result.unionByName(nxt), level)
        frontier = nxt
    return result.select("path", "node_name", "depth")


def closure(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Every (ancestor_id, employee_id, levels) pair, each node paired with itself at level 0.

    Walks upward: the frontier holds pairs whose ancestor still has a parent; a pair that comes
    back to its own member is a cycle.
    """
    ids = nodes.select(F.col(id_col).alias("_a"))
    parents = (nodes.select(F.col(id_col).alias("_a"), F.col(parent_col).alias("_up"))
               .join(ids.select(F.col("_a").alias("_up")), "_up")  # a parent that is not a node is none
               .select("_a", "_up"))
    frontier = nodes.select(F.col(id_col).alias("_a"), F.col(id_col).alias("employee_id"),
                            F.lit(0).alias("levels"))
    result = frontier
    level = 0
    while True:
        level += 1
        nxt = (frontier.join(parents, "_a")
               .select(F.col("_up").alias("_a"), "employee_id", F.lit(level).alias("levels")))
        nxt = _cut(nxt, level)
        # one job per level: new pairs, and pairs that came back to their own member
        found, loops = nxt.agg(F.count(F.lit(1)), F.count_if(F.col("_a") == F.col("employee_id"))).first()
        if found == 0:
            break
        if loops:
            raise HierarchyCycleError("cycle in the reporting tree")
        result = _cut(result.unionByName(nxt), level)
        frontier = nxt
    return result.select(F.col("_a").alias("ancestor_id"), "employee_id", "levels")


def tree_totals(nodes: DataFrame, id_col: str, parent_col: str, facts: DataFrame, member_col: str, measure: str,
                out_own: str, out_team: str) -> DataFrame:
    """Per node: its own total and the total over itself and all nodes below it (0 when none).

    Each round doubles the depth that the totals cover: a node adds the totals of the nodes that
    lie one span below it, and then points two spans up. So a tree takes as many rounds as its depth
    has binary digits, and only one row per node, never a row per pair of relatives.
    """
    shared_root(nodes.sparkSession)
    own = facts.groupBy(F.col(member_col).alias("_id")).agg(F.sum(measure).alias("_own"))
    known = nodes.select(F.col(id_col).alias("_up"))  # a parent that is not a node is none
    parents = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_up")).join(known, "_up")
    state = (nodes.select(F.col(id_col).alias("_id")).join(parents, "_id", "left").join(own, "_id", "left")
             .select("_id", "_up", F.coalesce("_own", F.lit(0)).alias("_own"), F.coalesce("_own", F.lit(0)).alias("_team"))
             .checkpoint())
    size, span = state.count(), 1
    while state.where("_up IS NOT NULL").limit(1).count():
        if span > size:
            raise HierarchyCycleError("cycle in the reporting tree")
        below = state.where("_up IS NOT NULL").groupBy(F.col("_up").alias("_id")).agg(F.sum("_team").alias("_below"))
        above = state.select(F.col("_id").alias("_up"), F.col("_up").alias("_next"))
        state = (state.join(below, "_id", "left").join(above, "_up", "left")
                 .select("_id", F.col("_next").alias("_up"), "_own", (F.col("_team") + F.coalesce("_below", F.lit(0))).alias("_team"))
                 .checkpoint())
        span *= 2
    return state.select(F.col("_id").alias(member_col), F.col("_own").alias(out_own), F.col("_team").alias(out_team))
