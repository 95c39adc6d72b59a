"""Reports over the stored page-view history and its comparison with new traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.paths import url_path
from hitcount.functions.times import utc_date
from hitcount.operators.page_views import validate_page_views
from hitcount.operators.pseudonyms import pseudonymize_page_views
from hitcount.operators.repair import repair_page_views, usual_addresses
from hitcount.plans import core, inputs
from hitcount.plans.inputs import PAGE_HITS_SQL, PAGE_VIEWS_SQL
from hitcount.schemas import PAGE_VIEW_FIELDS
from hitcount.session import scratch_path
from hitcount.sources import storage, tables

SELECT_PAGE_VIEWS_SQL = "SELECT session, step, request FROM page_view_history"

UPDATE_PAGE_VIEW_REFERAL_SQL = """
SELECT session, remote_addr, timestr, request, step, staylong,
       CASE WHEN referal = '-' THEN 'direct' ELSE referal END AS referal,
       useragent, bytes_send, status
FROM page_view_history
"""

INCOMPLETE_PAGE_VIEWS_SQL = """
SELECT session, missing_fields FROM (
  SELECT session, concat_ws(',',
    CASE WHEN session IS NULL THEN 'session' END, CASE WHEN remote_addr IS NULL THEN 'remote_addr' END,
    CASE WHEN timestr IS NULL THEN 'timestr' END, CASE WHEN request IS NULL THEN 'request' END,
    CASE WHEN step IS NULL THEN 'step' END, CASE WHEN staylong IS NULL THEN 'staylong' END,
    CASE WHEN referal IS NULL THEN 'referal' END, CASE WHEN useragent IS NULL THEN 'useragent' END,
    CASE WHEN bytes_send IS NULL THEN 'bytes_send' END, CASE WHEN status IS NULL THEN 'status' END
  ) AS missing_fields FROM page_view_history)
WHERE missing_fields <> ''
"""

READ_PAGE_VIEWS_SQL = """
SELECT session, remote_addr, request, step FROM page_view_history WHERE status = '404'
"""


def checked_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate the stored history; write passing rows and the quarantine; return both."""
    history = tables.page_view_history(spark, data_dir)
    good, bad = validate_page_views(history)
    base = scratch_path(spark, "history-validation")
    storage.write_atomically(good, f"{base}/validated")
    storage.write_atomically(bad, f"{base}/quarantine")
    return (spark.read.parquet(f"{base}/validated"), spark.read.parquet(f"{base}/quarantine"))


def history_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored page views failing a check, with the failed checks in ``reasons``."""
    return checked_history(spark, data_dir)[1]


VALIDATE_PAGE_VIEW_HISTORY_SQL = """
SELECT * FROM (
  SELECT *, concat_ws(',',
    CASE WHEN session IS NULL THEN 'null:session' END, CASE WHEN remote_addr IS NULL THEN 'null:remote_addr' END,
    CASE WHEN timestr IS NULL THEN 'null:timestr' END, CASE WHEN request IS NULL THEN 'null:request' END,
    CASE WHEN step IS NULL THEN 'null:step' END, CASE WHEN staylong IS NULL THEN 'null:staylong' END,
    CASE WHEN referal IS NULL THEN 'null:referal' END, CASE WHEN useragent IS NULL THEN 'null:useragent' END,
    CASE WHEN bytes_send IS NULL THEN 'null:bytes_send' END, CASE WHEN status IS NULL THEN 'null:status' END,
    CASE WHEN step < 1 THEN 'step' END,
    CASE WHEN timestr IS NOT NULL AND NOT (regexp_full_match(timestr, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(timestr, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'timestr' END,
    CASE WHEN staylong IS NOT NULL AND NOT (staylong = '-' OR regexp_full_match(staylong, '[0-9]+'))
         THEN 'staylong' END
  ) AS reasons FROM page_view_history)
WHERE reasons <> ''
"""


def history_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored visit, from distinct rows with step >= 1.

    Steps, entry/exit page and time (smallest value among distinct rows on
    that step, nulls last), number of distinct steps, and the visitor's most
    frequent non-null address (ties to the smallest).
    """
    h = tables.page_view_history(spark, data_dir).distinct().where(F.col("step") >= 1)
    per_step = h.groupBy("session", "step").agg(
        F.min("request").alias("request"), F.min("timestr").alias("timestr"))
    steps = per_step.groupBy("session").agg(
        F.min("step").alias("first_step"), F.max("step").alias("last_step"),
        F.min_by("timestr", "step").alias("in_time"), F.max_by("timestr", "step").alias("out_time"),
        F.min_by("request", "step").alias("in_page"), F.max_by("request", "step").alias("out_page"),
        F.count(F.lit(1)).alias("page_visits"))
    return steps.join(usual_addresses(h), "session", "left").select(
        "session", "remote_addr", "first_step", "last_step", "in_time", "out_time",
        "in_page", "out_page", "page_visits")


VISITS_FROM_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM page_view_history WHERE step >= 1),
s AS (SELECT session, step, min(request) AS request, min(timestr) AS timestr FROM d GROUP BY ALL),
v AS (SELECT session, min(step) AS first_step, max(step) AS last_step,
             arg_min_null(timestr, step) AS in_time, arg_max_null(timestr, step) AS out_time,
             arg_min_null(request, step) AS in_page, arg_max_null(request, step) AS out_page,
             count(*) AS page_visits FROM s GROUP BY session),
a AS (SELECT session, remote_addr, row_number() OVER (PARTITION BY session ORDER BY count(*) DESC, remote_addr) AS r
      FROM d WHERE remote_addr IS NOT NULL GROUP BY session, remote_addr)
SELECT v.session, a.remote_addr, first_step, last_step, in_time, out_time, in_page, out_page, page_visits
FROM v LEFT JOIN a ON a.session = v.session AND a.r = 1
"""


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history with every visit present in the new page views replaced whole.

    Old rows whose session has no new page view are kept exactly as stored;
    every new page view is added.  The merged table is written atomically
    (staging folder, then rename) and read back; merging again is a no-op.
    """
    new = core.page_views(spark, data_dir)
    old = tables.page_view_history(spark, data_dir)
    merged = merge_page_views(old, new)
    path = scratch_path(spark, "merged-history")
    storage.write_atomically(merged, path)
    return spark.read.parquet(path)


def merge_page_views(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert by session: old rows of sessions absent from ``new``, plus all of ``new``."""
    new_sessions = new.select("session").distinct()
    kept = old.join(new_sessions, "session", "left_anti").select(*PAGE_VIEW_FIELDS)
    return kept.unionByName(new.select(*PAGE_VIEW_FIELDS))


MERGE_PAGE_VIEW_HISTORY_SQL = f"""
WITH n AS ({PAGE_VIEWS_SQL})
SELECT * FROM page_view_history o WHERE o.session IS NULL OR o.session NOT IN (SELECT session FROM n)
UNION ALL SELECT * FROM n
"""


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: February views (stored history), March views (access log) and the change."""
    feb = tables.page_view_history(spark, data_dir).distinct() \
        .where(F.col("request").isNotNull() & (F.col("step") >= 1)) \
        .groupBy(url_path("request").alias("path")).agg(F.count(F.lit(1)).alias("feb_views"))
    mar = inputs.page_hit_rows(spark, data_dir) \
        .groupBy(url_path("target").alias("path")).agg(F.count(F.lit(1)).alias("mar_views"))
    j = feb.join(mar, "path", "full")
    return j.select("path", F.coalesce("feb_views", F.lit(0)).alias("feb_views"),
                    F.coalesce("mar_views", F.lit(0)).alias("mar_views")) \
            .withColumn("change", F.col("mar_views") - F.col("feb_views"))


PAGE_VIEWS_MONTH_OVER_MONTH_SQL = f"""
WITH f AS (SELECT split_part(request, '?', 1) AS path, count(*) AS n
           FROM (SELECT DISTINCT * FROM page_view_history) WHERE request IS NOT NULL AND step >= 1 GROUP BY 1),
m AS (SELECT split_part(target, '?', 1) AS path, count(*) AS n FROM ({PAGE_HITS_SQL}) GROUP BY 1)
SELECT coalesce(f.path, m.path) AS path, coalesce(f.n, 0) AS feb_views, coalesce(m.n, 0) AS mar_views,
       coalesce(m.n, 0) - coalesce(f.n, 0) AS change
FROM f FULL JOIN m ON f.path = m.path
"""


def _february_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.page_view_history(spark, data_dir).where(F.col("remote_addr").isNotNull()) \
        .select("remote_addr").distinct()


def new_and_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per March day: visitors, new visitors and returning visitors."""
    days = inputs.page_hit_rows(spark, data_dir) \
        .select(utc_date("ts").alias("day"), "remote_addr").distinct()
    first_day = days.groupBy("remote_addr").agg(F.min("day").alias("first_day"))
    feb = _february_visitors(spark, data_dir).withColumn("known", F.lit(True))
    d = days.join(first_day, "remote_addr").join(feb, "remote_addr", "left")
    is_new = (F.col("day") == F.col("first_day")) & F.col("known").isNull()
    agg = d.groupBy("day").agg(F.count(F.lit(1)).alias("visitors"),
                               F.count(F.when(is_new, True)).alias("new_visitors"))
    return agg.withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors"))


NEW_VS_RETURNING_VISITORS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(ts AS DATE) AS day, remote_addr FROM ({PAGE_HITS_SQL})),
fd AS (SELECT remote_addr, min(day) AS first_day FROM d GROUP BY 1),
feb AS (SELECT DISTINCT remote_addr FROM page_view_history WHERE remote_addr IS NOT NULL)
SELECT day, count(*) AS visitors,
       count(*) FILTER (WHERE day = first_day AND feb.remote_addr IS NULL) AS new_visitors,
       count(*) - count(*) FILTER (WHERE day = first_day AND feb.remote_addr IS NULL) AS returning_visitors
FROM d JOIN fd USING (remote_addr) LEFT JOIN feb USING (remote_addr) GROUP BY day
"""


def retention_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address seen in February or March, with a flag for each month."""
    feb = _february_visitors(spark, data_dir).withColumn("in_february", F.lit(True))
    mar = inputs.page_hit_rows(spark, data_dir).select("remote_addr").distinct() \
        .withColumn("in_march", F.lit(True))
    j = feb.join(mar, "remote_addr", "full")
    return j.select("remote_addr", F.coalesce("in_february", F.lit(False)).alias("in_february"),
                    F.coalesce("in_march", F.lit(False)).alias("in_march"))


VISITOR_RETENTION_SETS_SQL = f"""
WITH f AS (SELECT DISTINCT remote_addr FROM page_view_history WHERE remote_addr IS NOT NULL),
m AS (SELECT DISTINCT remote_addr FROM ({PAGE_HITS_SQL}))
SELECT coalesce(f.remote_addr, m.remote_addr) AS remote_addr, f.remote_addr IS NOT NULL AS in_february,
       m.remote_addr IS NOT NULL AS in_march
FROM f FULL JOIN m ON f.remote_addr = m.remote_addr
"""


#: Stands in for a secret key, to see what a copy looks like. Give copies that leave the house a key of their own.
EXAMPLE_KEY = b"example-key"


def pseudonymized_history(spark: SparkSession, data_dir: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """Old and new page views without addresses and query strings, written as a table of their own."""
    merged = merge_page_views(tables.page_view_history(spark, data_dir), core.page_views(spark, data_dir))
    path = scratch_path(spark, "pseudonymized-page-views")
    storage.write_atomically(pseudonymize_page_views(merged, key), path)
    return spark.read.parquet(path)


def repaired_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored history; write repaired rows and those without a valid time; return the repaired ones."""
    repaired, unusable = repair_page_views(tables.page_view_history(spark, data_dir))
    base = scratch_path(spark, "history-repair")
    storage.write_page_views(repaired, f"{base}/repaired")
    storage.write_atomically(unusable, f"{base}/quarantine")
    return storage.read_page_views(spark, f"{base}/repaired")


REPAIRED_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM page_view_history
           WHERE regexp_full_match(timestr, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(timestr, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
a AS (SELECT session, remote_addr, row_number() OVER (PARTITION BY session ORDER BY count(*) DESC, remote_addr) AS r
      FROM d WHERE remote_addr IS NOT NULL GROUP BY session, remote_addr),
o AS (SELECT *, row_number() OVER w AS place, lead(timestr) OVER w AS next_time FROM d
      WINDOW w AS (PARTITION BY session ORDER BY timestr, step < 1, step, remote_addr NULLS LAST, request NULLS LAST,
                   staylong NULLS LAST, referal NULLS LAST, useragent NULLS LAST, bytes_send NULLS LAST, status NULLS LAST))
SELECT o.session, coalesce(o.remote_addr, a.remote_addr, '-') AS remote_addr, timestr, coalesce(request, '-') AS request,
       CAST(place AS INTEGER) AS step,
       coalesce(CAST(date_diff('second', CAST(timestr AS TIMESTAMP), CAST(next_time AS TIMESTAMP)) AS VARCHAR), '-') AS staylong,
       coalesce(referal, '-') AS referal, coalesce(useragent, '-') AS useragent,
       coalesce(bytes_send, '-') AS bytes_send, coalesce(status, '-') AS status
FROM o LEFT JOIN a ON a.session = o.session AND a.r = 1
"""
