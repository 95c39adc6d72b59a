"""Which pages visitors' moves lead to in the long run, and which they see together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.agents import is_bot_agent
from hitcount.functions.paths import url_path
from hitcount.operators.lookups import join_lookup
from hitcount.operators.pagerank import page_rank
from hitcount.operators.related import most_related
from hitcount.plans import inputs
from hitcount.plans.inputs import PAGE_VISITS_SQL
from hitcount.plans.traffic import BOT_SQL
from hitcount.plans.visits import transitions
from hitcount.sources import tables


def navigation_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Page rank of paths over observed page-to-page moves weighted by their counts."""
    edges = transitions(spark, data_dir).select(
        F.col("from_path").alias("src"), F.col("to_path").alias("dst"),
        F.col("transitions").alias("weight"))
    return page_rank(edges, damping=damping).select(F.col("node").alias("path"), "rank")


def related_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each catalogue page, the ``k`` pages that share the largest part of its visits.

    Columns path, rank, related_path, common_visits and score. Visits with automated
    page views are left out. What is kept of a visit is its set of catalogue pages, so
    a very long visit is no larger than the catalogue.
    """
    v = inputs.visits(spark, data_dir, columns=inputs.VISIT_COLUMNS + ("useragent",))
    listed = tables.read_table(spark, data_dir, "site_pages").select("path", F.lit(True).alias("is_listed")).distinct()
    views = join_lookup(v.select("session", "hit_id", url_path("target").alias("path"),
                                 is_bot_agent("useragent").alias("is_bot")), listed, "path", spread_by="hit_id")
    per_visit = views.groupBy("session").agg(
        F.collect_set(F.when(F.col("is_listed"), F.col("path"))).alias("paths"), F.bool_or("is_bot").alias("is_bot"))
    return most_related(per_visit.where(~F.col("is_bot")), "paths", k).select(
        F.col("item").alias("path"), "rank", F.col("related").alias("related_path"),
        F.col("common").alias("common_visits"), "score")


RELATED_PAGES_SQL = f"""
WITH p AS (SELECT session, path, {BOT_SQL} AS bot FROM ({PAGE_VISITS_SQL})),
v AS (SELECT DISTINCT session, path FROM p WHERE path IN (SELECT path FROM site_pages)
      AND session NOT IN (SELECT session FROM p WHERE bot)),
n AS (SELECT path, count(*) AS visits FROM v GROUP BY path),
c AS (SELECT a.path, b.path AS related_path, count(*) AS common_visits
      FROM v a JOIN v b ON b.session = a.session AND b.path <> a.path GROUP BY ALL),
s AS (SELECT c.*, common_visits / (x.visits + y.visits - common_visits) AS score
      FROM c JOIN n x ON x.path = c.path JOIN n y ON y.path = c.related_path)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, related_path) AS INTEGER) AS rank,
       related_path, common_visits, score
FROM s QUALIFY rank <= 10
"""
