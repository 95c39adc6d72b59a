"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcount.session import checkpoint_root, checkpoint_rows


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest one around that node."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``): the smallest node reachable from each linked node.

    ``edges`` has two BIGINT columns ``a`` and ``b``; order, repeats and loops
    don't matter, rows with a null are ignored. Every linked node has one row, the
    smallest of a component included. An empty edge list gives an empty result.

    Star contraction: each step is two joins on pre-aggregated minima, and the
    number of steps grows with the logarithm of the longest chain. The edge list
    is checkpointed after every step, so a lost executor repeats one step only.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        edges = checkpoint_rows(_small_star(_large_star(edges)), 2 * mark[0])  # a step may add a loop for each edge
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
