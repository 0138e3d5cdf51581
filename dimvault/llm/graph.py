"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimvault.llm.store import stored


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every edge (a > b) already leads to the least node of its component."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (a, b: long) can reach.

    Every round hangs each node's neighbours on the least of them, first for
    the larger ones, then for the smaller ones, until all edges lead to the
    least node of their component; the rounds needed grow with the logarithm
    of the size. Minima are taken by partial aggregation, so a node with very
    many edges is no burden. Nodes without an edge to another are left out.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_least(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        large = stored(large)
        least = large.join(_least(large), "a")
        edges = stored(
            least.select("a", F.col("least").alias("b"))
            .union(least.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
