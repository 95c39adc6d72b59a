"""Which outside sites bring the visitors that order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitcount.functions.agents import is_bot_agent
from hitcount.functions.paths import outside_host, url_path
from hitcount.plans import inputs
from hitcount.plans.inputs import PAGE_VISITS_SQL
from hitcount.plans.traffic import BOT_SQL, OUTSIDE_HOST_SQL

ORDER_PATH = "/order/confirm"


def credited_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the outside site that last brought its visitor: session, remote_addr, ordered_ts,
    credited_session and source.

    An order is a visit that reaches the order confirmation. Its credit goes to the
    visitor's latest visit, up to the order's own, that came from another site; without
    one the source is 'direct'. Visits with automated page views are left out.

    Visits shrink to one row each before they are ordered per visitor. As they lie over
    half an hour apart, even the busiest address has at most 48 of them a day.
    """
    v = inputs.visits(spark, data_dir, columns=inputs.VISIT_COLUMNS + ("referal", "useragent"))
    per_visit = v.groupBy("session").agg(
        F.any_value("remote_addr").alias("remote_addr"),
        F.min("ts").alias("started"),
        F.min(F.when(url_path("target") == ORDER_PATH, F.col("ts"))).alias("ordered_ts"),
        F.max(F.when(F.col("step") == 1, outside_host("referal"))).alias("origin"),
        F.bool_or(is_bot_agent("useragent")).alias("is_bot"))
    told = per_visit.where(~F.col("is_bot") & (F.col("ordered_ts").isNotNull() | F.col("origin").isNotNull()))
    so_far = (Window.partitionBy("remote_addr").orderBy("started")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    brought = F.when(F.col("origin").isNotNull(), F.struct("session", "origin"))
    return (told.withColumn("credit", F.last(brought, ignorenulls=True).over(so_far))
            .where(F.col("ordered_ts").isNotNull())
            .select("session", "remote_addr", "ordered_ts", F.col("credit.session").alias("credited_session"),
                    F.coalesce("credit.origin", F.lit("direct")).alias("source")))


CREDITED_ORDERS_SQL = f"""
WITH p AS (SELECT *, {OUTSIDE_HOST_SQL} AS host, {BOT_SQL} AS bot FROM ({PAGE_VISITS_SQL})),
v AS (SELECT session, any_value(remote_addr) AS remote_addr, min(ts) AS started,
             min(ts) FILTER (WHERE path = '{ORDER_PATH}') AS ordered_ts, max(host) FILTER (WHERE step = 1) AS origin
      FROM p GROUP BY session HAVING NOT bool_or(bot))
SELECT o.session, o.remote_addr, o.ordered_ts, arg_max(b.session, b.started) AS credited_session,
       coalesce(arg_max(b.origin, b.started), 'direct') AS source
FROM v o LEFT JOIN v b ON b.remote_addr = o.remote_addr AND b.started <= o.started AND b.origin IS NOT NULL
WHERE o.ordered_ts IS NOT NULL GROUP BY ALL
"""
