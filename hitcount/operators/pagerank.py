"""Stationary distribution of a damped random walk on a weighted directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcount.session import checkpoint_root


def page_rank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
              damping: float = 0.85, tol: float = 1e-12, max_iter: int = 200,
              checkpoint_every: int = 5) -> DataFrame:
    """Rank of every node of a weighted graph (node, rank).

    From u the walk follows edge (u, v) with probability damping * w(u,v) /
    sum w(u,*), and otherwise jumps to a uniformly chosen node; a node
    without out-edges always jumps.  Power iteration with DataFrame joins:
    each step joins the rank vector to the normalised edges and aggregates
    by destination.  The rank vector is checkpointed (reliable storage under
    the session's checkpoint folder) every few steps to cut lineage; the
    loop stops when the L1 change is below ``tol``, and it is an error if that
    takes more than ``max_iter`` steps.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.where(F.col(weight) > 0).groupBy(src, dst).agg(F.sum(weight).alias("w"))
    out_w = e.groupBy(src).agg(F.sum("w").alias("out_w"))
    norm = e.join(out_w, src).select(F.col(src).alias("u"), F.col(dst).alias("v"),
                                     (F.col("w") / F.col("out_w")).alias("p"))
    nodes = e.select(F.col(src).alias("node")).union(e.select(F.col(dst).alias("node"))).distinct()
    has_out = out_w.select(F.col(src).alias("node"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out, "node", "left") \
                 .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    norm = norm.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    rank = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    for i in range(1, max_iter + 1):
        dangling = rank.where(~F.col("has_out")).select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = rank.join(norm, rank.node == norm.u).groupBy("v").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        new = rank.select("node", "has_out").join(flow, F.col("node") == F.col("v"), "left").select(
            "node", "has_out",
            ((1 - damping) / n + damping * dangling / n
             + damping * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"))
        new = new.checkpoint() if i % checkpoint_every == 0 else new.cache()
        change = new.alias("a").join(rank.alias("b"), "node") \
            .select(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0]
        rank.unpersist()
        rank = new
        if change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change:g} after {max_iter} steps")
    total = rank.select(F.sum("rank")).scalar()
    return rank.select("node", (F.col("rank") / total).alias("rank"))
