"""Keyed sums, word counts and the page-view record, over the shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.times import epoch_micros
from hitcount.operators.ingest import hits_as_logged
from hitcount.operators.keyed_sum import sum_by_key
from hitcount.operators.page_views import (build_page_views, hits_as_page_views,
                                           incomplete_page_views, select_page_views,
                                           update_page_views)
from hitcount.operators.words import word_count
from hitcount.plans import inputs
from hitcount.session import scratch_path
from hitcount.sources import storage, tables


def line_numbers_by_return_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact BIGINT total of l_linenumber per l_returnflag (key, total)."""
    li = tables.read_table(spark, data_dir, "lineitem")
    return sum_by_key(li, key="l_returnflag", value="l_linenumber")


def line_numbers_by_return_flag_int32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of l_linenumber * 1,000,000 per l_returnflag, wrapped to a 32-bit INT."""
    li = tables.read_table(spark, data_dir, "lineitem")
    scaled = li.select("l_returnflag",
                       (F.col("l_linenumber").cast("bigint") * 1_000_000).alias("value"))
    return sum_by_key(scaled, key="l_returnflag", value="value", wrap_int32_total=True)


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word in documents.text (word, total)."""
    docs = tables.read_table(spark, data_dir, "documents")
    return word_count(docs, text="text")


def events_as_hits(events: DataFrame) -> DataFrame:
    """Read the events table as web hits.

    hit_id = event_id; remote_addr = 10.0.<user_id div 256>.<user_id mod 256>;
    request = /<event_type>/<k> with k the integer props.k; referal '-' when
    k mod 4 = 0, else https://ref<k mod 4>.example.com/; useragent
    agent-<user_id mod 3>; bytes_send = value*100 rounded half away from
    zero; status 500 for errors, else 200.
    """
    k = F.get_json_object("props", "$.k").cast("int")
    uid = F.col("user_id")
    return events.select(
        F.col("event_id").alias("hit_id"),
        F.concat(F.lit("10.0."), F.floor(uid / 256).cast("string"), F.lit("."),
                 F.pmod(uid, F.lit(256)).cast("string")).alias("remote_addr"),
        F.timestamp_micros(epoch_micros("ts", events.schema["ts"].dataType)).alias("ts"),
        F.concat(F.lit("/"), F.col("event_type"), F.lit("/"), k.cast("string")).alias("target"),
        F.when(F.pmod(k, F.lit(4)) == 0, F.lit("-"))
         .otherwise(F.concat(F.lit("https://ref"), F.pmod(k, F.lit(4)).cast("string"),
                             F.lit(".example.com/"))).alias("referal"),
        F.concat(F.lit("agent-"), F.pmod(uid, F.lit(3)).cast("string")).alias("useragent"),
        F.round(F.col("value") * 100).cast("bigint").alias("bytes_send"),
        F.when(F.col("event_type") == "error", F.lit(500)).otherwise(F.lit(200)).alias("status"),
    )


def page_views_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-field page-view table from the events table seen as web hits."""
    hits = events_as_hits(tables.read_table(spark, data_dir, "events"))
    return build_page_views(hits)


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-field page-view table from the access log."""
    return build_page_views(hits_as_logged(tables.access_log(spark, data_dir)))


def stored_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page-view job into a new folder and read the table back."""
    from hitcount.jobs import build_page_views as job
    path = scratch_path(spark, "page-views")
    job.run(spark, tables.table_path(data_dir, "access_log"), path)
    return storage.read_page_views(spark, path)


def hits_mapped_to_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit mapped onto the page-view record by name, without sessionizing."""
    return hits_as_page_views(inputs.hits(spark, data_dir))


def session_step_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """session, step and request of every stored page view."""
    return select_page_views(tables.page_view_history(spark, data_dir), "session", "step", "request")


def direct_referal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored page views with a referal of exactly '-' replaced by 'direct'."""
    pv = tables.page_view_history(spark, data_dir)
    return update_page_views(pv, referal=F.when(F.col("referal") == "-", F.lit("direct"))
                                          .otherwise(F.col("referal")))


def stored_incomplete_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored page views that have a null field, with the names of those fields."""
    return incomplete_page_views(tables.page_view_history(spark, data_dir))


def page_views_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the access-log page views in a new folder and read them back."""
    path = scratch_path(spark, "page-views")
    storage.write_page_views(page_views(spark, data_dir), path)
    return storage.read_page_views(spark, path)


def not_found_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-checked read of stored page views with status '404': session, remote_addr, request, step."""
    pv = storage.read_page_views(spark, tables.table_path(data_dir, "page_view_history"))
    return pv.where(F.col("status") == "404").select("session", "remote_addr", "request", "step")


# DuckDB statements of the queries above, used to check them.
SUM_BY_KEY_SQL = """
SELECT l_returnflag AS key, CAST(sum(l_linenumber) AS BIGINT) AS total FROM lineitem
WHERE l_returnflag IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY l_returnflag
"""

SUM_BY_KEY_INT32_WRAP_SQL = """
SELECT key, CAST(CASE WHEN m >= 2147483648 THEN m - 4294967296 ELSE m END AS INTEGER) AS total
FROM (SELECT l_returnflag AS key,
             ((sum(CAST(l_linenumber AS HUGEINT) * 1000000) % 4294967296) + 4294967296) % 4294967296 AS m
      FROM lineitem WHERE l_returnflag IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY l_returnflag)
"""

EVENTS_AS_HITS_SQL = """
SELECT event_id AS hit_id,
       '10.0.' || CAST(user_id // 256 AS VARCHAR) || '.' || CAST(user_id % 256 AS VARCHAR) AS remote_addr,
       CAST(ts AS TIMESTAMPTZ) AS ts, '/' || event_type || '/' || CAST(k AS VARCHAR) AS target,
       CASE WHEN k % 4 = 0 THEN '-' ELSE 'https://ref' || CAST(k % 4 AS VARCHAR) || '.example.com/' END AS referal,
       'agent-' || CAST(user_id % 3 AS VARCHAR) AS useragent,
       CAST(round(value * 100) AS BIGINT) AS bytes_send,
       CASE WHEN event_type = 'error' THEN 500 ELSE 200 END AS status
FROM (SELECT *, CAST(json_extract_string(props, '$.k') AS INTEGER) AS k FROM events)
"""


def _page_views_sql(hits_sql: str) -> str:
    from hitcount.plans.inputs import visits_sql
    return f"""
SELECT session, remote_addr, strftime(ts, '%Y-%m-%d %H:%M:%S') AS timestr, target AS request,
       step, coalesce(CAST(stay_seconds AS VARCHAR), '-') AS staylong, referal, useragent,
       coalesce(CAST(bytes_send AS VARCHAR), '-') AS bytes_send,
       lpad(CAST(status AS VARCHAR), 3, '0') AS status
FROM ({visits_sql(hits_sql)})
"""


PAGE_VIEWS_FROM_EVENTS_SQL = _page_views_sql(EVENTS_AS_HITS_SQL)


def _to_page_views_sql() -> str:
    from hitcount.plans.ingest import PARSED_HITS_SQL
    return f"""
SELECT CAST(NULL AS VARCHAR) AS session, remote_addr, strftime(ts, '%Y-%m-%d %H:%M:%S') AS timestr,
       target AS request, CAST(0 AS INTEGER) AS step, CAST(NULL AS VARCHAR) AS staylong, referal, useragent,
       coalesce(CAST(bytes_send AS VARCHAR), '-') AS bytes_send, lpad(CAST(status AS VARCHAR), 3, '0') AS status
FROM ({PARSED_HITS_SQL})
"""


TO_PAGE_VIEWS_SQL = _to_page_views_sql()
