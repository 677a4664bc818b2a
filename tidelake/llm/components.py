"""Connected components of a graph of any size, as DataFrame joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.stages import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Point every neighbour of a node to the least one among the node and its neighbours.

    The least neighbour is aggregated inside each task first, and the table of least neighbours has
    one row per node, so the join can split the edges of a node that has very many.
    """
    least = stored(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "least-neighbours")
    return edges.join(least, "a")


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node points to one other at most, and none of those points on."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("centre")).union(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("centre")))
    nodes = ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("centre").alias("centre"))
    return nodes.where("points + centre > 1 and points > 0").isEmpty()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for each node that a link (a, b) names: the least node that it is connected to.

    Alternates two steps until only stars are left: larger neighbours move to the least neighbour, then
    smaller ones do. The number of rounds grows with the logarithm of the longest path. Null nodes
    and links of a node to itself are left out.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _only_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(larger.distinct(), "links")
        smaller = _towards_least(edges).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
