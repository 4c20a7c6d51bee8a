"""Connected components of a graph given as edges, by repeated stars in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a long, b long)`` with the smallest node it can reach.

    Returns ``node, component``; nodes without an edge to another node are absent. Each round hangs
    the larger neighbours of every node on its smallest neighbour, then the smaller ones, until
    nothing moves. All steps are joins and minima by node, summed before the shuffle; edges are
    written to the shared checkpoint folder after each round, and only two sums reach the driver.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        before = state
        edges = staged(small_stars(large_stars(edges)), "edges")


def large_stars(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.distinct()


def small_stars(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them. ``a`` is the larger end."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
