"""How many intervals, such as visits, are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peaks_by_hour(intervals: DataFrame, start: str = "first_ts", end: str = "last_ts") -> DataFrame:
    """Per UTC clock hour with an open interval: ``hour``, ``peak`` and ``peak_ts``, the first moment of the peak.

    Both ends belong to an interval. Rows without a start or end, or that end before
    they start, are left out. Every interval is cut at full hours, so that each hour can be
    swept alone. Starts and ends at the same moment are added up first. Log times have
    whole seconds, hence an hour has at most 3600 rows to sweep, however busy it is.
    """
    hour_us = 3600 * 1_000_000
    begin, finish = F.unix_micros(start), F.unix_micros(end)
    cut = (intervals.where(begin <= finish).select(begin.alias("begin"), finish.alias("finish"))
           .withColumn("hour", F.explode(F.sequence(F.floor(F.col("begin") / hour_us), F.floor(F.col("finish") / hour_us)))))
    opens = F.struct(F.greatest("begin", F.col("hour") * hour_us).alias("us"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closes = F.struct(F.col("finish").alias("us"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    ends_here = F.col("finish") < (F.col("hour") + 1) * hour_us
    changes = (cut.select("hour", F.inline(F.when(ends_here, F.array(opens, closes)).otherwise(F.array(opens))))
               .groupBy("hour", "us").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    so_far = Window.partitionBy("hour").orderBy("us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now_open = F.sum(F.col("opened") - F.col("closed")).over(so_far) + F.col("closed")
    return (changes.select("hour", "us", now_open.alias("open"))
            .groupBy("hour").agg(F.max("open").alias("peak"), F.min(F.struct(-F.col("open"), "us"))["us"].alias("us"))
            .select(F.timestamp_micros(F.col("hour") * hour_us).alias("hour"), "peak", F.timestamp_micros("us").alias("peak_ts")))
