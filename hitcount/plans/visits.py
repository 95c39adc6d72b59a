"""Visit reports: sessions, steps, entry and exit pages, depth, duration, paths.

Most reports read per-hit visit labels rather than grouping whole visits:
a visit's first page view is its ``step = 1`` row, its last is the row
without a next hit (``stay_seconds`` null), and its depth is the step of
that last row.  That keeps them to one aggregation each, with partial
aggregation before the shuffle, even for visits of millions of hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.paths import url_path
from hitcount.functions.times import MICROS_PER_SECOND, utc_date
from hitcount.operators.concurrency import peaks_by_hour
from hitcount.operators.sessions import sessionize
from hitcount.plans import inputs
from hitcount.plans.inputs import ALL_VISITS_SQL, PAGE_VIEWS_SQL, PAGE_VISITS_SQL


def _all_hit_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize(inputs.hits(spark, data_dir).select("hit_id", "remote_addr", "ts"))


def hit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit (static files included) with its visit: hit_id, remote_addr, ts, session."""
    return _all_hit_visits(spark, data_dir).select("hit_id", "remote_addr", "ts", "session")


def hit_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit's position in its visit: hit_id, session, step."""
    return _all_hit_visits(spark, data_dir).select("hit_id", "session", "step")


def hit_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole seconds to the next hit of the same visit: hit_id, session, stay_seconds."""
    return _all_hit_visits(spark, data_dir).select("hit_id", "session", "stay_seconds")


SESSIONIZE_HITS_SQL = f"SELECT hit_id, remote_addr, ts, session FROM ({ALL_VISITS_SQL})"
NUMBER_VISIT_STEPS_SQL = f"SELECT hit_id, session, step FROM ({ALL_VISITS_SQL})"
TIME_ON_PAGE_SQL = f"SELECT hit_id, session, stay_seconds FROM ({ALL_VISITS_SQL})"
BUILD_PAGE_VIEWS_SQL = PAGE_VIEWS_SQL


def _page_visits(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = (),
                 extra: tuple[str, ...] = ()) -> DataFrame:
    v = inputs.visits(spark, data_dir, carry=carry, columns=inputs.VISIT_COLUMNS + extra)
    return v.withColumn("path", url_path("target"))


def stored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the visits job into a new folder and read the table back."""
    from hitcount.jobs import build_visits as job
    from hitcount.session import scratch_path
    from hitcount.sources import tables
    path = scratch_path(spark, "visits")
    job.run(spark, tables.table_path(data_dir, "access_log"), path)
    return spark.read.parquet(path)


BUILD_VISITS_SQL = f"""
SELECT session, any_value(remote_addr) AS remote_addr,
       strftime(arg_min(ts, step), '%Y-%m-%d %H:%M:%S') AS in_time,
       strftime(arg_max(ts, step), '%Y-%m-%d %H:%M:%S') AS out_time,
       arg_min(target, step) AS in_page, arg_max(target, step) AS out_page,
       arg_min_null(referal, step) AS referal, CAST(count(*) AS INTEGER) AS page_visits
FROM ({PAGE_VISITS_SQL}) GROUP BY session
"""


def visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: visits, page views, first and last page-view time, pages per visit."""
    v = _page_visits(spark, data_dir)
    agg = v.groupBy("remote_addr").agg(
        F.count(F.when(F.col("step") == 1, True)).alias("visits"),
        F.count(F.lit(1)).alias("page_views"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"))
    return agg.withColumn("avg_pages_per_visit", F.col("page_views") / F.col("visits"))


VISITOR_VISIT_SUMMARY_SQL = f"""
SELECT remote_addr, count(DISTINCT session) AS visits, count(*) AS page_views,
       min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) / count(DISTINCT session) AS avg_pages_per_visit
FROM ({PAGE_VISITS_SQL}) GROUP BY remote_addr
"""


def entry_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct visitors per entry path (path of step 1)."""
    v = _page_visits(spark, data_dir).where(F.col("step") == 1)
    return v.groupBy("path").agg(F.count(F.lit(1)).alias("visits"),
                                 F.count_distinct("remote_addr").alias("visitors"))


ENTRY_PAGES_SQL = f"""
SELECT path, count(*) AS visits, count(DISTINCT remote_addr) AS visitors
FROM ({PAGE_VISITS_SQL}) WHERE step = 1 GROUP BY path
"""


def exit_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: page views, visits ending there, and the exit rate."""
    v = _page_visits(spark, data_dir)
    agg = v.groupBy("path").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count(F.when(F.col("stay_seconds").isNull(), True)).alias("exits"))
    return agg.withColumn("exit_rate", F.col("exits") / F.col("page_views"))


EXIT_PAGES_SQL = f"""
SELECT path, count(*) AS page_views, count(*) FILTER (WHERE is_last) AS exits,
       count(*) FILTER (WHERE is_last) / count(*) AS exit_rate
FROM ({PAGE_VISITS_SQL}) GROUP BY path
"""


def landing_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing path: visits, one-page visits and the bounce rate."""
    v = _page_visits(spark, data_dir).where(F.col("step") == 1)
    agg = v.groupBy("path").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("stay_seconds").isNull(), True)).alias("bounces"))
    return agg.withColumn("bounce_rate", F.col("bounces") / F.col("visits"))


BOUNCE_RATE_BY_LANDING_PAGE_SQL = f"""
SELECT path, count(*) AS visits, count(*) FILTER (WHERE is_last) AS bounces,
       count(*) FILTER (WHERE is_last) / count(*) AS bounce_rate
FROM ({PAGE_VISITS_SQL}) WHERE step = 1 GROUP BY path
"""


def visit_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of visits per depth (page views in the visit)."""
    last = _page_visits(spark, data_dir).where(F.col("stay_seconds").isNull())
    return last.groupBy(F.col("step").alias("depth")).agg(F.count(F.lit(1)).alias("visits"))


VISIT_DEPTH_DISTRIBUTION_SQL = f"""
SELECT CAST(step AS INTEGER) AS depth, count(*) AS visits
FROM ({PAGE_VISITS_SQL}) WHERE is_last GROUP BY step
"""


def visit_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the visit's first page hit: visits, mean and longest duration in seconds."""
    v = _page_visits(spark, data_dir)
    per_visit = v.groupBy("session").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    dur = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(MICROS_PER_SECOND))
    per_visit = per_visit.select(utc_date("first_ts").alias("day"), dur.cast("bigint").alias("d"))
    return per_visit.groupBy("day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("d").alias("avg_duration_seconds"),
        F.max("d").alias("max_duration_seconds"))


VISIT_DURATION_STATS_SQL = f"""
WITH v AS (SELECT session, min(ts) AS f, max(ts) AS l FROM ({PAGE_VISITS_SQL}) GROUP BY session)
SELECT CAST(f AS DATE) AS day, count(*) AS visits,
       avg((epoch_us(l) - epoch_us(f)) // 1000000) AS avg_duration_seconds,
       CAST(max((epoch_us(l) - epoch_us(f)) // 1000000) AS BIGINT) AS max_duration_seconds
FROM v GROUP BY CAST(f AS DATE)
"""


def time_on_page_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: page views, views with a known stay, and the mean stay in seconds."""
    v = _page_visits(spark, data_dir)
    return v.groupBy("path").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count("stay_seconds").alias("timed_views"),
        F.avg("stay_seconds").alias("avg_stay_seconds"))


AVG_TIME_ON_PAGE_SQL = f"""
SELECT path, count(*) AS page_views, count(stay_seconds) AS timed_views,
       avg(stay_seconds) AS avg_stay_seconds
FROM ({PAGE_VISITS_SQL}) GROUP BY path
"""


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from one page to the next within visits: from_path, to_path, transitions, visits."""
    v = _page_visits(spark, data_dir, carry=("target",))
    moves = v.where(F.col("next_target").isNotNull()).select(
        F.col("path").alias("from_path"), url_path("next_target").alias("to_path"), "session")
    return moves.groupBy("from_path", "to_path").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("session").alias("visits"))


def click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of three pages within visits, with its occurrences, visits and visitors.

    A page knows the next one; joining it to the row of that next step adds the
    third, so no visit is gathered in one task.
    """
    v = _page_visits(spark, data_dir, carry=("target",)).where(F.col("next_target").isNotNull()).select(
        "session", "remote_addr", "step", "path", url_path("next_target").alias("next_path")).checkpoint()
    third = v.select("session", (F.col("step") - 1).alias("step"), F.col("next_path").alias("path_3"))
    return (v.join(third, ["session", "step"])
            .groupBy(F.col("path").alias("path_1"), F.col("next_path").alias("path_2"), "path_3")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("session").alias("visits"),
                 F.count_distinct("remote_addr").alias("visitors")))


CLICK_PATHS_SQL = f"""
SELECT a.path AS path_1, b.path AS path_2, c.path AS path_3, count(*) AS occurrences,
       count(DISTINCT a.session) AS visits, count(DISTINCT a.remote_addr) AS visitors
FROM ({PAGE_VISITS_SQL}) a JOIN ({PAGE_VISITS_SQL}) b ON b.session = a.session AND b.step = a.step + 1
JOIN ({PAGE_VISITS_SQL}) c ON c.session = a.session AND c.step = a.step + 2 GROUP BY ALL
"""


PAGE_TRANSITIONS_SQL = f"""
SELECT path AS from_path, next_path AS to_path, count(*) AS transitions,
       count(DISTINCT session) AS visits
FROM ({PAGE_VISITS_SQL}) WHERE next_path IS NOT NULL GROUP BY path, next_path
"""

# Checkout funnel stages, in order.
FUNNEL_STAGES = ("/cart", "/checkout", "/order/confirm")


def funnel(spark: SparkSession, data_dir: str, stages: tuple[str, ...] = FUNNEL_STAGES) -> DataFrame:
    """Visits reaching each funnel stage in order (stage k after stage k-1 at a later step).

    Each stage keeps, per visit, the earliest step that follows the previous
    stage's step; only rows on funnel paths take part, and every step is an
    aggregation joined on session, so no visit is collected into one row.
    """
    v = _page_visits(spark, data_dir).where(F.col("path").isin(*stages)) \
        .select("session", "path", "step").checkpoint()  # few rows, read by every stage
    reached = None
    counts = []
    for k, stage in enumerate(stages, start=1):
        rows = v.where(F.col("path") == stage)
        if reached is not None:
            rows = rows.join(reached, "session").where(F.col("step") > F.col("prev_step"))
        reached = rows.groupBy("session").agg(F.min("step").alias("prev_step"))
        counts.append(reached.select(F.lit(k).alias("stage"), F.lit(stage).alias("path"))
                      .groupBy("stage", "path").agg(F.count(F.lit(1)).alias("visits")))
    spark_ = v.sparkSession
    base = spark_.createDataFrame([(k, s) for k, s in enumerate(stages, start=1)],
                                  "stage int, path string")
    per_stage = counts[0]
    for c in counts[1:]:
        per_stage = per_stage.unionByName(c)
    out = base.join(per_stage, ["stage", "path"], "left") \
              .withColumn("visits", F.coalesce("visits", F.lit(0)).cast("bigint"))
    first = out.where(F.col("stage") == 1).select(F.max("visits")).scalar()
    return out.select("stage", "path", "visits",
                      F.when(first > 0, F.col("visits") / first).alias("rate"))


FUNNEL_CONVERSION_SQL = f"""
WITH v AS (SELECT session, path, step FROM ({PAGE_VISITS_SQL})),
s1 AS (SELECT session, min(step) AS st FROM v WHERE path = '/cart' GROUP BY session),
s2 AS (SELECT v.session, min(v.step) AS st FROM v JOIN s1 USING (session)
       WHERE v.path = '/checkout' AND v.step > s1.st GROUP BY v.session),
s3 AS (SELECT v.session, min(v.step) AS st FROM v JOIN s2 USING (session)
       WHERE v.path = '/order/confirm' AND v.step > s2.st GROUP BY v.session),
c AS (SELECT 1 AS stage, '/cart' AS path, (SELECT count(*) FROM s1) AS visits
      UNION ALL SELECT 2, '/checkout', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, '/order/confirm', (SELECT count(*) FROM s3))
SELECT CAST(stage AS INTEGER) AS stage, path, CAST(visits AS BIGINT) AS visits,
       CASE WHEN (SELECT count(*) FROM s1) > 0 THEN visits / (SELECT count(*) FROM s1) END AS rate
FROM c
"""


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, their page views and visitors per source of the visit's first page view.

    source = lower-cased host of the first page view's referrer; 'direct' when
    it is '-'; '(internal)' for the site's own host; '(other)' for a referrer
    without a host.  A visit's page views are its depth (the step of its row
    without a next hit), joined on session to its first row.
    """
    from hitcount.functions.paths import SITE_HOST, referrer_host
    v = _page_visits(spark, data_dir, extra=("referal",))
    host = referrer_host("referal")
    source = (F.when(F.col("referal") == "-", F.lit("direct"))
              .when(host == SITE_HOST, F.lit("(internal)"))
              .when(host.isNotNull(), host)
              .otherwise(F.lit("(other)")))
    first = v.where(F.col("step") == 1).select("session", "remote_addr", source.alias("source"))
    last = v.where(F.col("stay_seconds").isNull()).select("session", F.col("step").alias("depth"))
    j = first.join(last, "session")
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("depth").cast("bigint").alias("page_views"),
        F.count_distinct("remote_addr").alias("visitors"))


VISIT_REFERRER_ATTRIBUTION_SQL = f"""
WITH v AS ({PAGE_VISITS_SQL}),
f AS (SELECT session, remote_addr, referal,
             CASE WHEN strpos(referal, '://') > 0
                  THEN lower(regexp_extract(substr(referal, strpos(referal, '://') + 3), '^([^/?#:]*)', 1)) END AS h
      FROM v WHERE step = 1),
d AS (SELECT session, max(step) AS depth FROM v GROUP BY session)
SELECT CASE WHEN referal = '-' THEN 'direct' WHEN h = 'www.shop.example' THEN '(internal)'
            WHEN h IS NOT NULL AND h <> '' THEN h ELSE '(other)' END AS source,
       count(*) AS visits, CAST(sum(depth) AS BIGINT) AS page_views, count(DISTINCT remote_addr) AS visitors
FROM f JOIN d USING (session) GROUP BY 1
"""


def busiest_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the most visits open at one moment, and the first such moment."""
    spans = (inputs.visits(spark, data_dir).groupBy("session")
             .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return peaks_by_hour(spans).withColumnRenamed("peak", "peak_visits")


CONCURRENT_VISITS_SQL = f"""
WITH v AS (SELECT min(ts) AS a, max(ts) AS b FROM ({PAGE_VISITS_SQL}) GROUP BY session),
h AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS hour FROM v),
m AS (SELECT DISTINCT hour, greatest(a, hour) AS t FROM h JOIN v ON a < hour + INTERVAL 1 HOUR AND b >= hour),
n AS (SELECT hour, t, count(*) AS n FROM m JOIN v ON a <= t AND b >= t GROUP BY hour, t),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, t) AS place FROM n)
SELECT hour, n AS peak_visits, t AS peak_ts FROM r WHERE place = 1
"""
