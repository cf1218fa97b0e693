"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesentry.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another one.

    ``edges`` has two columns of the same orderable type; the component is the
    smallest node that can be reached. Edges with a null end and edges from a
    node to itself are ignored. Alternating star steps need a number of rounds
    logarithmic in the size of the largest component; each round is a few
    aggregations and joins whose heavy keys adaptive execution can split, so
    neither a large component nor a node with many neighbours meets in one task.
    """
    one, other = (F.col(f"`{c}`") for c in edges.columns)
    both = edges.where(one.isNotNull() & other.isNotNull() & (one != other))
    edges = stored(both.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct())
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = mark
        edges = stored(_small_star(_large_star(edges)))
