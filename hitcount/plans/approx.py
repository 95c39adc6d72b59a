"""Approximate traffic reports: distinct visitors, heavy pages and stay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.paths import url_path
from hitcount.functions.times import utc_date
from hitcount.operators import daily_sketches
from hitcount.plans import inputs
from hitcount.session import scratch_path


def approximate_visitors_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact hits and a HyperLogLog++ estimate of distinct addresses."""
    h = inputs.hits(spark, data_dir)
    return h.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.approx_count_distinct("remote_addr", rsd).alias("visitors"))


def heavy_pages(spark: SparkSession, data_dir: str, share: float = 0.01,
                tracked: int = 10_000) -> DataFrame:
    """Paths with at least ``share`` of page hits, with estimated counts, in one bounded pass.

    A sketch of ``tracked`` counters is off by well under a thousandth of all page
    hits.  Paths are reported from three quarters of ``share`` on, so none at or
    above ``share`` is missed and none below half of it gets in.
    """
    paths = inputs.page_hit_rows(spark, data_dir).select(url_path("target").alias("path"))
    most = int(2 / share)  # no more paths than that can have half the share
    top = paths.agg(F.expr(f"approx_top_k(path, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.inline("top")).where(F.col("count") >= 0.75 * share * F.col("n"))
            .select(F.col("item").alias("path"), F.col("count").alias("page_views")))


def stay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: views with a known stay and approximate 50th, 90th and 99th percentiles.

    ``percentile_approx`` keeps a bounded sketch per day; its rank error is at
    most timed_views / ``accuracy``.
    """
    v = inputs.visits(spark, data_dir).where(F.col("stay_seconds").isNotNull())
    q = F.percentile_approx("stay_seconds", [0.5, 0.9, 0.99], accuracy)
    agg = v.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("timed_views"), q.alias("q"))
    return agg.select("day", "timed_views", *[F.col("q")[i].cast("bigint").alias(n)
                                              for i, n in enumerate(("p50", "p90", "p99"))])


def visitors_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses of every range of days, from stored daily sketches."""
    folder = scratch_path(spark, "daily-visitors")
    daily_sketches.store_days(inputs.hits(spark, data_dir), folder)
    return daily_sketches.visitors_of_all_ranges(daily_sketches.read_days(spark, folder))
