"""Connected components of an undirected graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.where("hi <> lo").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours under its smallest neighbour."""
    both = edges.selectExpr("inline(array(struct(hi as u, lo as v), struct(lo as u, hi as v)))")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("low").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = edges.join(least, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return _distinct_edges(moved.union(least.select("hi", "low")))


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs under one root and no root hangs itself."""
    ends = edges.selectExpr("inline(array(struct(hi as node, 1 as under, 0 as over), struct(lo as node, 0 as under, 1 as over)))")
    return ends.groupBy("node").agg(F.sum("under").alias("under"), F.max("over").alias("over")).where("under > 1 or under + over > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b, whole
    numbers); a root is the smallest node of its component and maps to itself.

    Each step is an aggregation and a join by node, so no component is ever
    gathered in one place; the number of steps grows as the logarithm of the
    longest path.
    """
    now = stored(_distinct_edges(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))), "edges")
    while not _settled(now):
        now = stored(_small_star(_large_star(now)), "edges")
    roots = now.select(F.col("lo").alias("node")).distinct()
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
