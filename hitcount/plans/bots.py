"""Automated-traffic detection: reviewed verdicts and a learned bot score."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitcount.functions.agents import is_bot_agent
from hitcount.functions.paths import is_static_path, url_path
from hitcount.plans import inputs
from hitcount.session import checkpoint_root, scratch_path
from hitcount.sources import tables

CURRENT_VISITOR_VERDICTS_SQL = """
SELECT remote_addr,
       CASE WHEN count(*) FILTER (WHERE reviewed_ts = last_ts AND verdict = 'bot') > 0 THEN 'bot'
            ELSE max(verdict) FILTER (WHERE reviewed_ts = last_ts) END AS verdict,
       count(*) AS reviews,
       count(DISTINCT verdict) FILTER (WHERE verdict IN ('bot', 'human')) = 2 AS conflicting,
       max(reviewed_ts) AS last_reviewed
FROM (SELECT *, max(reviewed_ts) OVER (PARTITION BY remote_addr) AS last_ts FROM visitor_reviews)
GROUP BY remote_addr
"""


def current_verdicts(reviews: DataFrame) -> DataFrame:
    """One row per reviewed address: latest verdict ('bot' on a tie), reviews, conflicting, last_reviewed.

    A single partial aggregation: the max of (reviewed_ts, verdict = 'bot',
    verdict) picks the latest review and prefers 'bot' among reviews at the
    same time.
    """
    latest = F.max(F.struct(F.col("reviewed_ts"), (F.col("verdict") == "bot"), F.col("verdict")))
    agg = reviews.groupBy("remote_addr").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("reviews"),
        F.max((F.col("verdict") == "bot").cast("int")).alias("_b"),
        F.max((F.col("verdict") == "human").cast("int")).alias("_h"),
        F.max("reviewed_ts").alias("last_reviewed"))
    return agg.select("remote_addr", F.col("_latest.verdict").alias("verdict"), "reviews",
                      (F.coalesce(F.col("_b"), F.lit(0)) + F.coalesce(F.col("_h"), F.lit(0)) == 2)
                      .alias("conflicting"), "last_reviewed")


def visitor_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current manual verdict per reviewed address."""
    return current_verdicts(tables.read_table(spark, data_dir, "visitor_reviews"))


FEATURES = ("log_hits", "static_share", "bot_agent_share", "agent_count", "log_paths_per_hit",
            "error_share", "redirect_share", "no_referer_share", "head_share", "robots_share",
            "mean_gap_log", "gap_cv", "night_share", "active_hours_log", "hits_per_hour_log",
            "bytes_unknown_share", "max_path_depth")


def visitor_features(hits: DataFrame) -> DataFrame:
    """Behaviour features per client address, from its hits only.

    Rates of static files, bot-like agents, errors, redirects, HEAD requests,
    missing referrers and robots.txt; agent and path variety; timing (mean
    and variation of gaps between hits, activity hours, night share).  All
    are partial aggregates, so a very busy address costs no more than others.
    """
    # Hits are put in order within five minutes of an address, so the window partitions
    # stay small even for an address that owns a large share of all hits. The gaps from
    # one such bucket to the next come from a summary with one row for each.
    w = Window.partitionBy("remote_addr", "_bucket").orderBy("_us", "hit_id")
    buckets = Window.partitionBy("remote_addr").orderBy("_bucket")
    h = hits.select(
        "remote_addr", "hit_id",
        F.unix_micros("ts").alias("_us"),
        F.floor(F.unix_micros("ts") / F.lit(300_000_000)).alias("_bucket"),
        F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).alias("_hour"),
        is_static_path("target").cast("int").alias("_static"),
        is_bot_agent("useragent").cast("int").alias("_bot"),
        "useragent", url_path("target").alias("_path"),
        (F.col("status") >= 400).cast("int").alias("_err"),
        F.col("status").between(300, 399).cast("int").alias("_redir"),
        (F.col("referal") == "-").cast("int").alias("_noref"),
        (F.col("method") == "HEAD").cast("int").alias("_head"),
        (F.lower(url_path("target")) == "/robots.txt").cast("int").alias("_robots"),
        F.col("bytes_send").isNull().cast("int").alias("_nobytes"),
        (F.pmod(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)), F.lit(24)) < 6).cast("int").alias("_night"),
        F.size(F.split(url_path("target"), "/")).alias("_depth"))
    checkpoint_root(hits.sparkSession)
    h = h.withColumns({"_hit": F.lit(1), "_gap": (F.col("_us") - F.lag("_us").over(w)) / F.lit(1e6)}).checkpoint()
    between = (h.groupBy("remote_addr", "_bucket").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
               .select("remote_addr", ((F.col("_first") - F.lag("_last").over(buckets)) / F.lit(1e6)).alias("_gap"))
               .where("_gap is not null"))
    # Rows of ``between`` have nothing but a gap, and the aggregates skip nulls.
    agg = h.unionByName(between, allowMissingColumns=True).groupBy("remote_addr").agg(
        F.count("_hit").alias("hits"),
        F.avg("_static").alias("static_share"),
        F.avg("_bot").alias("bot_agent_share"),
        F.approx_count_distinct("useragent").alias("agent_count"),
        F.approx_count_distinct("_path").alias("paths"),
        F.avg("_err").alias("error_share"),
        F.avg("_redir").alias("redirect_share"),
        F.avg("_noref").alias("no_referer_share"),
        F.avg("_head").alias("head_share"),
        F.avg("_robots").alias("robots_share"),
        F.avg("_gap").alias("mean_gap"),
        F.stddev_pop("_gap").alias("sd_gap"),
        F.avg("_night").alias("night_share"),
        F.approx_count_distinct("_hour").alias("active_hours"),
        F.avg("_nobytes").alias("bytes_unknown_share"),
        F.max("_depth").alias("max_path_depth"))
    return agg.select(
        "remote_addr",
        F.log1p("hits").alias("log_hits"), "static_share", "bot_agent_share",
        F.col("agent_count").cast("double").alias("agent_count"),
        F.log((F.col("paths") + 1) / F.col("hits")).alias("log_paths_per_hit"),
        "error_share", "redirect_share", "no_referer_share", "head_share", "robots_share",
        F.log1p(F.coalesce("mean_gap", F.lit(86400.0))).alias("mean_gap_log"),
        F.coalesce(F.try_divide(F.col("sd_gap"), F.col("mean_gap")), F.lit(0.0)).alias("gap_cv"),
        "night_share",
        F.log1p("active_hours").alias("active_hours_log"),
        F.log1p(F.col("hits") / F.col("active_hours")).alias("hits_per_hour_log"),
        "bytes_unknown_share",
        F.col("max_path_depth").cast("double").alias("max_path_depth"))


def held_out(addr: F.Column) -> F.Column:
    """A fixed fifth of addresses, chosen by a hash of the address, kept out of training."""
    return F.pmod(F.xxhash64(addr), F.lit(5)) == 0


def train_bot_model(features: DataFrame, verdicts: DataFrame, seed: int = 7):
    """Fit a gradient-boosted tree classifier on labelled, non-held-out addresses.

    Returns (model, held-out AUC, scored labelled rows).
    """
    labelled = features.join(verdicts.select("remote_addr", (F.col("verdict") == "bot")
                                             .cast("double").alias("label")), "remote_addr")
    labelled = labelled.fillna(0.0, subset=list(FEATURES))
    train = labelled.where(~held_out(F.col("remote_addr")))
    test = labelled.where(held_out(F.col("remote_addr")))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=3,
                      stepSize=0.1, seed=seed)])
    model = pipe.fit(train)
    scored_test = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored_test) \
        if test.limit(1).count() else float("nan")
    return model, auc, scored_test


def score_visitors(model: PipelineModel, features: DataFrame) -> DataFrame:
    """bot_score (probability of 'bot') and is_bot for every address."""
    scored = model.transform(features.fillna(0.0, subset=list(FEATURES)))
    score = vector_to_array("probability")[1]
    return scored.select("remote_addr", score.alias("bot_score"),
                         (score >= 0.5).alias("is_bot"))


def bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned bot score for every client address in the access log.

    Trains on reviewed addresses (current verdicts) outside the held-out
    fifth, reports the held-out AUC (the log, ``<model_path>/metrics`` and
    the returned frame's ``heldout_auc`` attribute), saves the fitted
    pipeline to ``<model_path>/model`` under the checkpoint folder for
    scoring later months (``PipelineModel.load``), and scores all addresses.
    """
    feats = visitor_features(inputs.hits(spark, data_dir))
    path = scratch_path(spark, "visitor-features")
    feats.write.parquet(path)
    feats = spark.read.parquet(path)
    model, auc, _ = train_bot_model(feats, visitor_verdicts(spark, data_dir))
    model_path = scratch_path(spark, "bot-model")
    model.write().save(f"{model_path}/model")
    spark.createDataFrame([(float(auc),)], "heldout_auc double").write.parquet(f"{model_path}/metrics")
    logging.getLogger(__name__).info("bot model saved to %s; held-out AUC %.4f", model_path, auc)
    out = score_visitors(model, feats)
    out.heldout_auc = auc
    out.model_path = model_path
    return out
