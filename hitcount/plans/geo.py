"""Where traffic comes from and which catalogue pages it reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.agents import is_bot_agent
from hitcount.functions.net import ipv4_number
from hitcount.functions.paths import url_path
from hitcount.functions.times import utc_date
from hitcount.operators.ranges import lookup_ranges
from hitcount.plans import inputs
from hitcount.plans.ingest import PARSED_HITS_SQL
from hitcount.plans.inputs import PAGE_HITS_SQL
from hitcount.plans.traffic import BOT_SQL
from hitcount.sources import tables

IP_NUMBER_SQL = """CASE WHEN regexp_full_match(remote_addr, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
  AND list_bool_and(list_transform(string_split(remote_addr, '.'), lambda x: CAST(x AS INTEGER) <= 255))
  THEN CAST(string_split(remote_addr, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(remote_addr, '.')[2] AS BIGINT) * 65536
     + CAST(string_split(remote_addr, '.')[3] AS BIGINT) * 256 + CAST(string_split(remote_addr, '.')[4] AS BIGINT) END"""


def locate_addresses(per_address: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add range_id, country_code, region and city to rows keyed by remote_addr.

    IPv6, host names and malformed addresses get nulls, as do addresses in
    no range.  ``per_address`` should already be one row per address.
    """
    keyed = per_address.withColumn("_ip", ipv4_number("remote_addr"))
    located = lookup_ranges(keyed, "_ip", ranges, "ip_from", "ip_to", "range_id",
                            ("country_code", "region", "city"))
    return located.drop("_ip")


def located_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct client address with its range, country, region, city and hits."""
    per = inputs.hits(spark, data_dir).groupBy("remote_addr").agg(F.count(F.lit(1)).alias("hits"))
    loc = locate_addresses(per, tables.read_table(spark, data_dir, "ip_ranges"))
    return loc.select("remote_addr", "range_id", "country_code", "region", "city", "hits")


GEOLOCATE_VISITORS_SQL = f"""
WITH a AS (SELECT remote_addr, count(*) AS hits, {IP_NUMBER_SQL} AS ip
           FROM ({PARSED_HITS_SQL}) GROUP BY remote_addr),
m AS (SELECT remote_addr, min(range_id) AS range_id FROM a JOIN ip_ranges r ON a.ip BETWEEN r.ip_from AND r.ip_to
      GROUP BY remote_addr)
SELECT a.remote_addr, m.range_id, r.country_code, r.region, r.city, a.hits
FROM a LEFT JOIN m USING (remote_addr) LEFT JOIN ip_ranges r ON r.range_id = m.range_id
"""


def traffic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct visitors per country ('unknown' when not placed)."""
    per = inputs.page_hit_rows(spark, data_dir).groupBy("remote_addr") \
        .agg(F.count(F.lit(1)).alias("page_views"))
    loc = locate_addresses(per, tables.read_table(spark, data_dir, "ip_ranges"))
    return loc.groupBy(F.coalesce("country_code", F.lit("unknown")).alias("country")).agg(
        F.sum("page_views").alias("page_views"), F.count(F.lit(1)).alias("visitors"))


TRAFFIC_BY_COUNTRY_SQL = f"""
WITH a AS (SELECT remote_addr, count(*) AS pv, {IP_NUMBER_SQL} AS ip FROM ({PAGE_HITS_SQL}) GROUP BY remote_addr),
m AS (SELECT remote_addr, min(range_id) AS range_id FROM a JOIN ip_ranges r ON a.ip BETWEEN r.ip_from AND r.ip_to
      GROUP BY remote_addr)
SELECT coalesce(r.country_code, 'unknown') AS country, CAST(sum(a.pv) AS BIGINT) AS page_views,
       count(*) AS visitors
FROM a LEFT JOIN m USING (remote_addr) LEFT JOIN ip_ranges r ON r.range_id = m.range_id GROUP BY 1
"""


def bot_traffic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automated and human page views per country ('unknown' when not placed) and UTC day."""
    bot = is_bot_agent("useragent")
    per = inputs.page_hit_rows(spark, data_dir).groupBy("remote_addr", utc_date("ts").alias("day")).agg(
        F.count(F.when(bot, True)).alias("bot"), F.count(F.when(~bot, True)).alias("human"))
    located = locate_addresses(per, tables.read_table(spark, data_dir, "ip_ranges"))
    return located.groupBy("day", F.coalesce("country_code", F.lit("unknown")).alias("country")).agg(
        F.sum("bot").alias("bot_page_views"), F.sum("human").alias("human_page_views"))


BOT_TRAFFIC_BY_COUNTRY_SQL = f"""
WITH p AS (SELECT remote_addr, CAST(ts AS DATE) AS day, {BOT_SQL} AS bot FROM ({PAGE_HITS_SQL})),
a AS (SELECT DISTINCT remote_addr, {IP_NUMBER_SQL} AS ip FROM p),
m AS (SELECT remote_addr, min(country_code) AS country FROM a JOIN ip_ranges r ON a.ip BETWEEN r.ip_from AND r.ip_to
      GROUP BY remote_addr)
SELECT day, coalesce(country, 'unknown') AS country, count(*) FILTER (WHERE bot) AS bot_page_views,
       count(*) FILTER (WHERE NOT bot) AS human_page_views
FROM p LEFT JOIN m USING (remote_addr) GROUP BY 1, 2
"""


def traffic_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, visitors and matched catalogue pages per site section.

    '(none)' for catalogue pages without a section, '(unlisted)' for paths
    not in the catalogue.  The catalogue is joined on the exact path; the
    planner broadcasts it when its measured size is under the broadcast limit.
    """
    # Counted by path and visitor first, so a busy page joins the catalogue as few rows.
    p = inputs.page_hit_rows(spark, data_dir).groupBy(url_path("target").alias("path"), "remote_addr") \
              .agg(F.count(F.lit(1)).alias("n"))
    pages = tables.read_table(spark, data_dir, "site_pages").select("path", "page_id", "section")
    j = p.join(pages, "path", "left")
    section = F.when(F.col("page_id").isNull(), F.lit("(unlisted)")) \
               .otherwise(F.coalesce("section", F.lit("(none)")))
    return j.groupBy(section.alias("section")).agg(
        F.sum("n").alias("page_views"), F.count_distinct("remote_addr").alias("visitors"),
        F.count_distinct("page_id").alias("pages"))


TRAFFIC_BY_SECTION_SQL = f"""
SELECT CASE WHEN s.page_id IS NULL THEN '(unlisted)' ELSE coalesce(s.section, '(none)') END AS section,
       count(*) AS page_views, count(DISTINCT p.remote_addr) AS visitors, count(DISTINCT s.page_id) AS pages
FROM ({PAGE_HITS_SQL}) p LEFT JOIN site_pages s ON s.path = split_part(p.target, '?', 1) GROUP BY 1
"""


def unvisited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue pages that received no page view: page_id, path, section, published_ts.

    Visited paths are reduced to distinct values first (partial aggregation),
    so a path holding most page hits costs one row per task in the shuffle.
    """
    visited = inputs.page_hit_rows(spark, data_dir).select(url_path("target").alias("path")).distinct()
    pages = tables.read_table(spark, data_dir, "site_pages")
    return pages.join(visited, "path", "left_anti").select("page_id", "path", "section", "published_ts")


PAGES_NEVER_VISITED_SQL = f"""
SELECT page_id, path, section, published_ts FROM site_pages
WHERE path NOT IN (SELECT split_part(target, '?', 1) FROM ({PAGE_HITS_SQL}))
"""
