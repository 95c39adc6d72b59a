"""The wide page-view table that further reports can start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.agents import is_bot_agent
from hitcount.functions.paths import outside_host, url_path
from hitcount.operators.lookups import join_lookup
from hitcount.plans import inputs
from hitcount.plans.geo import IP_NUMBER_SQL, locate_addresses
from hitcount.plans.inputs import PAGE_VISITS_SQL
from hitcount.plans.traffic import BOT_SQL, OUTSIDE_HOST_SQL
from hitcount.session import checkpoint_root, scratch_path
from hitcount.sources import storage, tables

#: Page views of a visit that meet its one summary row in the same task, at most.
VISIT_PART = 10_000


def enriched_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page view with its catalogue page, place, agent kind and what its visit is like.

    Places are looked up once per address and reach the page views with the other
    facts of their visit. Very long visits are joined in parts.
    """
    checkpoint_root(spark)
    v = inputs.visits(spark, data_dir, columns=inputs.VISIT_COLUMNS + ("status", "referal", "useragent"))
    views = v.select(
        "session", "step", "ts", "remote_addr", url_path("target").alias("path"),
        F.lpad(F.col("status").cast("string"), 3, "0").alias("status"), is_bot_agent("useragent").alias("is_bot"),
        F.when(F.col("step") == 1, outside_host("referal")).alias("entry_host"),
        F.col("stay_seconds").isNull().alias("is_last"), "hit_id").checkpoint()

    first = views.where(F.col("step") == 1).select("session", "remote_addr", "entry_host")
    last = views.where("is_last").select("session", F.col("step").cast("long").alias("visit_page_views"))
    places = locate_addresses(first.select("remote_addr").distinct(), tables.read_table(spark, data_dir, "ip_ranges"))
    last_part = F.floor((F.col("visit_page_views") - 1) / VISIT_PART)
    visits = (first.join(last, "session").join(places, "remote_addr").drop("remote_addr", "range_id")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), last_part))))

    pages = (tables.read_table(spark, data_dir, "site_pages").groupBy("path")
             .agg(F.min(F.struct("page_id", "section")).alias("page")))
    known = join_lookup(views.drop("entry_host", "is_last"), pages, "path", spread_by="hit_id")
    return (known.withColumn("part", F.floor((F.col("step") - 1) / VISIT_PART)).join(visits, ["session", "part"])
            .select("session", "step", "ts", "remote_addr", "path", "status", "page.page_id", "page.section",
                    "country_code", "region", "city", "is_bot", "visit_page_views", "entry_host"))


def stored_enriched_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table to a new folder and read it back."""
    path = scratch_path(spark, "enriched-page-views")
    storage.write_atomically(enriched_page_views(spark, data_dir), path)
    return spark.read.parquet(path)


ENRICHED_PAGE_VIEWS_SQL = f"""
WITH v AS (SELECT *, {OUTSIDE_HOST_SQL} AS host FROM ({PAGE_VISITS_SQL})),
e AS (SELECT session, count(*) AS visit_page_views, max(host) FILTER (WHERE step = 1) AS entry_host
      FROM v GROUP BY session),
a AS (SELECT DISTINCT remote_addr, {IP_NUMBER_SQL} AS ip FROM v),
m AS (SELECT remote_addr, min(range_id) AS range_id FROM a JOIN ip_ranges r ON a.ip BETWEEN r.ip_from AND r.ip_to
      GROUP BY remote_addr),
p AS (SELECT path, min(page_id) AS page_id, arg_min_null(section, page_id) AS section FROM site_pages GROUP BY path)
SELECT v.session, v.step, v.ts, v.remote_addr, v.path, lpad(CAST(v.status AS VARCHAR), 3, '0') AS status,
       p.page_id, p.section, r.country_code, r.region, r.city, {BOT_SQL} AS is_bot, e.visit_page_views, e.entry_host
FROM v JOIN e USING (session) LEFT JOIN p ON p.path = v.path LEFT JOIN m ON m.remote_addr = v.remote_addr
LEFT JOIN ip_ranges r ON r.range_id = m.range_id
"""
