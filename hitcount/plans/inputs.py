"""Shared inputs of the reports: hits, page hits, visits and page views.

Each is a lazy DataFrame built from the raw tables; reports compose them and
Catalyst prunes what a report does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.paths import url_path
from hitcount.operators.ingest import hits_from_log
from hitcount.operators.page_views import page_hits, sessionized_page_hits
from hitcount.plans.ingest import PARSED_HITS_SQL
from hitcount.session import checkpoint_root
from hitcount.sources import tables

# DuckDB SQL stating the shared inputs, used to check the reports.  Page hits
# are hits whose path (target before '?') does not end, ignoring case, in a
# static-file extension.  Visits follow the plain one-window definition.
PAGE_HITS_SQL = f"""
SELECT * FROM ({PARSED_HITS_SQL})
WHERE NOT regexp_matches(lower(split_part(target, '?', 1)),
                         '\\.(css|js|png|jpg|jpeg|gif|svg|ico|woff|woff2)$')
"""


def visits_sql(hits_sql: str) -> str:
    """SQL adding path, session, step, stay_seconds, next_path and is_last to hits."""
    return f"""
WITH h AS ({hits_sql}),
a AS (SELECT *, split_part(target, '?', 1) AS path, epoch_us(ts) AS us,
             lag(epoch_us(ts)) OVER (PARTITION BY remote_addr ORDER BY ts, hit_id) AS prev_us
      FROM h WHERE remote_addr IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, sum(CASE WHEN prev_us IS NULL OR us - prev_us > 1800000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY remote_addr ORDER BY ts, hit_id ROWS UNBOUNDED PRECEDING) AS visit_no
      FROM a),
c AS (SELECT *,
             first_value(hit_id) OVER w AS first_id,
             row_number() OVER w AS rn,
             lead(us) OVER w AS next_us,
             lead(path) OVER w AS next_path
      FROM b WINDOW w AS (PARTITION BY remote_addr, visit_no ORDER BY ts, hit_id))
SELECT * EXCLUDE (us, prev_us, visit_no, first_id, rn, next_us),
       remote_addr || '#' || CAST(first_id AS VARCHAR) AS session,
       CAST(rn AS INTEGER) AS step,
       CAST((next_us - us) // 1000000 AS BIGINT) AS stay_seconds,
       next_us IS NULL AS is_last
FROM c
"""


ALL_VISITS_SQL = visits_sql(PARSED_HITS_SQL)
PAGE_VISITS_SQL = visits_sql(PAGE_HITS_SQL)

PAGE_VIEWS_SQL = f"""
SELECT session, remote_addr, strftime(ts, '%Y-%m-%d %H:%M:%S') AS timestr, target AS request,
       step, coalesce(CAST(stay_seconds AS VARCHAR), '-') AS staylong, referal, useragent,
       coalesce(CAST(bytes_send AS VARCHAR), '-') AS bytes_send,
       lpad(CAST(status AS VARCHAR), 3, '0') AS status
FROM ({PAGE_VISITS_SQL})
"""


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed hits: one row per counted well-formed access-log line."""
    return hits_from_log(tables.access_log(spark, data_dir))


# The columns sessionizing needs, and those most visit reports add to them.
VISIT_COLUMNS = ("hit_id", "remote_addr", "ts", "target")


def materialized_hits(spark: SparkSession, data_dir: str,
                      columns: tuple[str, ...] | None = None) -> DataFrame:
    """Parsed hits (only ``columns`` if given) written once to the checkpoint folder.

    For reports that read the hits more than once: the parse and the
    copy-removal shuffle run once, and a lost executor recomputes from the
    stored hits.
    Keeping only the columns a report uses keeps that write small.
    """
    checkpoint_root(spark)
    h = hits(spark, data_dir)
    if columns is not None:
        h = h.select(*columns)
    return h.checkpoint(eager=True)


def page_hit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of pages (not static files)."""
    return page_hits(hits(spark, data_dir))


def visits(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = (),
           hit_rows: DataFrame | None = None,
           columns: tuple[str, ...] | None = VISIT_COLUMNS) -> DataFrame:
    """Page hits labelled with session, step and stay_seconds (plus ``next_<c>``).

    ``columns`` are the hit columns kept (all when None).
    """
    source = hits(spark, data_dir) if hit_rows is None else hit_rows
    return sessionized_page_hits(source if columns is None else source.select(*columns), carry=carry)


def with_path(df: DataFrame, target: str = "target") -> DataFrame:
    return df.withColumn("path", url_path(target))


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit: remote_addr, first/last ts, entry/exit path, depth.

    ``min_by``/``max_by`` on step are partial aggregates, so a visit of
    millions of hits is reduced on the map side before its shuffle.
    """
    v = with_path(visits(spark, data_dir))
    return v.groupBy("session").agg(
        F.any_value("remote_addr").alias("remote_addr"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("path", "step").alias("entry_path"),
        F.max_by("path", "step").alias("exit_path"),
        F.count(F.lit(1)).alias("depth"),
    )
