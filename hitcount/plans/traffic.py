"""Traffic reports over hits and page hits: per day, hour, path, status, agent, referrer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitcount.functions.agents import browser_family, is_bot_agent, os_family
from hitcount.functions.paths import (SITE_ORIGIN, form_decode, is_static_path, outside_host, query_param,
                                      url_path)
from hitcount.functions.times import utc_date, utc_hour_of_day, utc_hour_start
from hitcount.plans import inputs
from hitcount.plans.ingest import PARSED_HITS_SQL
from hitcount.plans.inputs import PAGE_HITS_SQL, PAGE_VISITS_SQL

_STATIC_SQL = ("regexp_matches(lower(split_part(target, '?', 1)), "
               "'\\.(css|js|png|jpg|jpeg|gif|svg|ico|woff|woff2)$')")
BOT_SQL = ("(useragent = '-' OR lower(useragent) LIKE '%bot%' OR lower(useragent) LIKE '%spider%' "
            "OR lower(useragent) LIKE '%crawl%' OR lower(useragent) LIKE '%curl/%' "
            "OR lower(useragent) LIKE '%python-requests%' OR lower(useragent) LIKE '%go-http-client%' "
            "OR lower(useragent) LIKE '%feedfetcher%')")
# Host of the site that a hit was referred from; null for the site itself and where there is none.
OUTSIDE_HOST_SQL = r"""nullif(nullif(CASE WHEN strpos(referal, '://') > 0 THEN
  lower(regexp_extract(substr(referal, strpos(referal, '://') + 3), '^([^/?#:]*)', 1)) END, ''), 'www.shop.example')"""


def _bytes0() -> F.Column:
    return F.coalesce(F.col("bytes_send"), F.lit(0))


def ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Ranks 1..k of ``df`` by ``order`` (a top-k report; the limit is the feature).

    ``orderBy().limit()`` is planned as a per-partition top-k followed by one
    merge of k rows per partition, so no full sort is needed.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: hits, page views, distinct page visitors, visits started, bytes."""
    h = inputs.materialized_hits(spark, data_dir, inputs.VISIT_COLUMNS + ("bytes_send",))
    all_hits = h.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"), F.sum(_bytes0()).alias("bytes"))
    v = inputs.visits(spark, data_dir, hit_rows=h)
    pages = v.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("remote_addr").alias("visitors"),
        F.count(F.when(F.col("step") == 1, True)).alias("visits"))
    j = all_hits.join(pages, "day", "left")
    return j.select("day", "hits",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("page_views", "visitors", "visits")],
                    F.col("bytes").cast("bigint").alias("bytes"))


DAILY_TRAFFIC_SUMMARY_SQL = f"""
WITH h AS (SELECT CAST(ts AS DATE) AS day, count(*) AS hits, sum(coalesce(bytes_send, 0)) AS bytes
           FROM ({PARSED_HITS_SQL}) GROUP BY 1),
p AS (SELECT CAST(ts AS DATE) AS day, count(*) AS page_views, count(DISTINCT remote_addr) AS visitors,
             count(*) FILTER (WHERE step = 1) AS visits
      FROM ({PAGE_VISITS_SQL}) GROUP BY 1)
SELECT h.day, h.hits, coalesce(p.page_views, 0) AS page_views, coalesce(p.visitors, 0) AS visitors,
       coalesce(p.visits, 0) AS visits, CAST(h.bytes AS BIGINT) AS bytes
FROM h LEFT JOIN p USING (day)
"""


def page_views_visitors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC clock hour with page hits: page views and distinct visitors."""
    p = inputs.page_hit_rows(spark, data_dir)
    return p.groupBy(utc_hour_start("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("remote_addr").alias("visitors"))


PV_UV_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, count(*) AS page_views, count(DISTINCT remote_addr) AS visitors
FROM ({PAGE_HITS_SQL}) GROUP BY 1
"""


def most_viewed_pages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Ranks 1..k of paths by page views (then path), with distinct visitors."""
    p = inputs.page_hit_rows(spark, data_dir)
    agg = p.groupBy(url_path("target").alias("path")).agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("remote_addr").alias("visitors"))
    return ranked(agg, [F.col("page_views").desc(), F.col("path").asc()], k)


TOP_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY page_views DESC, path) AS INTEGER) AS rank, *
FROM (SELECT split_part(target, '?', 1) AS path, count(*) AS page_views,
             count(DISTINCT remote_addr) AS visitors
      FROM ({PAGE_HITS_SQL}) GROUP BY 1)
ORDER BY page_views DESC, path LIMIT 20
"""


def referrer_hosts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Ranks 1..k of outside referrer hosts by page views sent, with distinct visitors."""
    p = inputs.page_hit_rows(spark, data_dir).where(F.col("referal") != "-")
    p = p.select(outside_host("referal").alias("host"), "remote_addr").where(F.col("host").isNotNull())
    agg = p.groupBy("host").agg(F.count(F.lit(1)).alias("page_views"),
                                F.count_distinct("remote_addr").alias("visitors"))
    return ranked(agg, [F.col("page_views").desc(), F.col("host").asc()], k)


TOP_REFERRER_HOSTS_SQL = f"""
WITH r AS (SELECT lower(regexp_extract(substr(referal, strpos(referal, '://') + 3), '^([^/?#:]*)', 1)) AS host,
                  remote_addr
           FROM ({PAGE_HITS_SQL}) WHERE referal <> '-' AND strpos(referal, '://') > 0)
SELECT CAST(row_number() OVER (ORDER BY page_views DESC, host) AS INTEGER) AS rank, *
FROM (SELECT host, count(*) AS page_views, count(DISTINCT remote_addr) AS visitors
      FROM r WHERE host <> '' AND host <> 'www.shop.example' GROUP BY host)
ORDER BY page_views DESC, host LIMIT 20
"""


def status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per HTTP status: hits, bytes and share of all hits."""
    h = inputs.hits(spark, data_dir)
    agg = h.groupBy("status").agg(F.count(F.lit(1)).alias("hits"),
                                  F.sum(_bytes0()).cast("bigint").alias("bytes"))
    # One row per status code: a global window over this small result is cheap.
    return agg.withColumn("share", F.col("hits") / F.sum("hits").over(Window.partitionBy()))


STATUS_CODE_SUMMARY_SQL = f"""
SELECT status, count(*) AS hits, CAST(sum(coalesce(bytes_send, 0)) AS BIGINT) AS bytes,
       count(*) / sum(count(*)) OVER () AS share
FROM ({PARSED_HITS_SQL}) GROUP BY status
"""


def errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: hits, 4xx and 5xx hits, and the 5xx rate."""
    h = inputs.hits(spark, data_dir)
    agg = h.groupBy(utc_hour_start("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("status").between(400, 499), True)).alias("client_errors"),
        F.count(F.when(F.col("status").between(500, 599), True)).alias("server_errors"))
    return agg.withColumn("server_error_rate", F.col("server_errors") / F.col("hits"))


ERROR_RATE_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, count(*) AS hits,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS server_error_rate
FROM ({PARSED_HITS_SQL}) GROUP BY 1
"""


def bandwidth_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path (static files included): hits, bytes and mean known response size."""
    h = inputs.hits(spark, data_dir)
    return h.groupBy(url_path("target").alias("path")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(_bytes0()).cast("bigint").alias("bytes"),
        F.avg("bytes_send").alias("avg_bytes"))


BYTES_BY_PATH_SQL = f"""
SELECT split_part(target, '?', 1) AS path, count(*) AS hits,
       CAST(sum(coalesce(bytes_send, 0)) AS BIGINT) AS bytes, avg(bytes_send) AS avg_bytes
FROM ({PARSED_HITS_SQL}) GROUP BY 1
"""


def agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user-agent string as logged: hits, distinct addresses and page hits."""
    h = inputs.hits(spark, data_dir)
    return h.groupBy("useragent").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("remote_addr").alias("visitors"),
        F.count(F.when(~is_static_path("target"), True)).alias("page_hits"))


USERAGENT_TRAFFIC_SQL = f"""
SELECT useragent, count(*) AS hits, count(DISTINCT remote_addr) AS visitors,
       count(*) FILTER (WHERE NOT {_STATIC_SQL}) AS page_hits
FROM ({PARSED_HITS_SQL}) GROUP BY useragent
"""


def page_views_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and visitors per (day, hour), per day (hour null) and overall (both null)."""
    p = inputs.page_hit_rows(spark, data_dir) \
        .select(utc_date("ts").alias("day"), utc_hour_of_day("ts").alias("hour"), "remote_addr")
    return p.rollup("day", "hour").agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("remote_addr").alias("visitors"))


TRAFFIC_ROLLUP_DAY_HOUR_SQL = f"""
SELECT CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS page_views,
       count(DISTINCT remote_addr) AS visitors
FROM ({PAGE_HITS_SQL}) GROUP BY ROLLUP (CAST(ts AS DATE), CAST(hour(ts) AS INTEGER))
"""


def busiest_visitors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Ranks 1..k of client addresses by hits (then address), with bytes and page hits."""
    h = inputs.hits(spark, data_dir)
    agg = h.groupBy("remote_addr").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(_bytes0()).cast("bigint").alias("bytes"),
        F.count(F.when(~is_static_path("target"), True)).alias("page_hits"))
    return ranked(agg, [F.col("hits").desc(), F.col("remote_addr").asc()], k)


TOP_VISITORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, remote_addr) AS INTEGER) AS rank, *
FROM (SELECT remote_addr, count(*) AS hits, CAST(sum(coalesce(bytes_send, 0)) AS BIGINT) AS bytes,
             count(*) FILTER (WHERE NOT {_STATIC_SQL}) AS page_hits
      FROM ({PARSED_HITS_SQL}) GROUP BY remote_addr)
ORDER BY hits DESC, remote_addr LIMIT 20
"""


def hit_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit flagged as static file or page, and as automated agent or browser."""
    h = inputs.hits(spark, data_dir)
    return h.select("hit_id", is_static_path("target").alias("is_static"),
                    is_bot_agent("useragent").alias("is_bot"))


CLASSIFY_HITS_SQL = f"""
SELECT hit_id, {_STATIC_SQL} AS is_static, {BOT_SQL} AS is_bot FROM ({PARSED_HITS_SQL})
"""


def bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: hits, bot hits, page hits, bot page hits and the bot share of hits."""
    h = inputs.hits(spark, data_dir)
    c = h.select(utc_date("ts").alias("day"), is_bot_agent("useragent").alias("bot"),
                 (~is_static_path("target")).alias("page"))
    agg = c.groupBy("day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("bot"), True)).alias("bot_hits"),
        F.count(F.when(F.col("page"), True)).alias("page_hits"),
        F.count(F.when(F.col("bot") & F.col("page"), True)).alias("bot_page_hits"))
    return agg.withColumn("bot_share", F.col("bot_hits") / F.col("hits"))


BOT_SHARE_BY_DAY_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(*) AS hits, count(*) FILTER (WHERE {BOT_SQL}) AS bot_hits,
       count(*) FILTER (WHERE NOT {_STATIC_SQL}) AS page_hits,
       count(*) FILTER (WHERE {BOT_SQL} AND NOT {_STATIC_SQL}) AS bot_page_hits,
       count(*) FILTER (WHERE {BOT_SQL}) / count(*) AS bot_share
FROM ({PARSED_HITS_SQL}) GROUP BY 1
"""


def broken_internal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """404s reached from the site's own pages: from_page, to_path, hits, visitors, last_seen."""
    h = inputs.hits(spark, data_dir)
    prefix = SITE_ORIGIN + "/"
    b = h.where((F.col("status") == 404) & F.col("referal").startswith(prefix))
    b = b.select(url_path(F.substring(F.col("referal"), len(SITE_ORIGIN) + 1, 1 << 30)).alias("from_page"),
                 url_path("target").alias("to_path"), "remote_addr", "ts")
    return b.groupBy("from_page", "to_path").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("remote_addr").alias("visitors"),
        F.max("ts").alias("last_seen"))


BROKEN_LINKS_SQL = f"""
SELECT split_part(substr(referal, 25), '?', 1) AS from_page, split_part(target, '?', 1) AS to_path,
       count(*) AS hits, count(DISTINCT remote_addr) AS visitors, max(ts) AS last_seen
FROM ({PARSED_HITS_SQL})
WHERE status = 404 AND starts_with(referal, 'https://www.shop.example/') GROUP BY 1, 2
"""


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words typed into the site search: term, total occurrences, distinct searches."""
    p = inputs.page_hit_rows(spark, data_dir).where(url_path("target") == "/search")
    q = p.select("hit_id", form_decode(query_param("target", "q")).alias("q")) \
         .where(F.col("q").isNotNull())
    terms = q.select("hit_id", F.explode(F.split(F.lower("q"), r"(?U)\s+")).alias("term")) \
             .where(F.col("term") != "")
    per_hit = terms.groupBy("term", "hit_id").agg(F.count(F.lit(1)).alias("n"))
    return per_hit.groupBy("term").agg(F.sum("n").alias("total"),
                                       F.count(F.lit(1)).alias("searches"))


def browsers_and_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct visitors per browser family and operating-system family."""
    p = inputs.page_hit_rows(spark, data_dir)
    return p.groupBy(browser_family("useragent").alias("browser"),
                     os_family("useragent").alias("os")).agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("remote_addr").alias("visitors"))
