"""Distinct visitors of any range of days, from one stored sketch per day.

Distinct counts of single days can't be added, but their HyperLogLog sketches can be
merged. A sketch takes at most some 16 kB, and its estimates have a standard error
of about 1%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitcount.functions.times import utc_date

#: Binary logarithm of the number of counters in a sketch.
PRECISION = 14


def _estimate(sketch: Column) -> Column:
    """Estimated distinct values. Merging a sketch with itself makes the estimate forget in which order values came."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def store_days(hits: DataFrame, output: str, visitor: str = "remote_addr", ts: str = "ts") -> None:
    """Write the sketch of every day that ``hits`` has; days stored before are replaced, others stay.

    ``hits`` must hold all hits of its days. Hits without a time are left out.
    """
    days = (hits.where(F.col(ts).isNotNull()).groupBy(utc_date(ts).alias("day"))
            .agg(F.hll_sketch_agg(visitor, PRECISION).alias("visitors")))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(output)


def read_days(spark: SparkSession, output: str) -> DataFrame:
    """Stored sketches: ``day``, ``visitors``."""
    return spark.read.schema("visitors binary, day date").parquet(output).select("day", "visitors")


def visitors_between(days: DataFrame, first: dt.date, last: dt.date) -> int:
    """Estimated distinct visitors from ``first`` to ``last``, both included."""
    found = days.where(F.col("day").between(first, last)).agg(F.hll_union_agg("visitors").alias("v")).select(_estimate(F.col("v")))
    return found.first()[0] or 0


def visitors_of_all_ranges(days: DataFrame) -> DataFrame:
    """``first_day``, ``last_day`` and estimated ``visitors`` for every two stored days in order.

    Each first day's sketch is merged with one further day at a time. The list of days
    alone is sorted in one task.
    """
    up_to = F.collect_list("day").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranges = days.select("day", up_to.alias("firsts")).select("day", F.explode("firsts").alias("first_day"))
    growing = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = ranges.join(days, "day").select("first_day", "day", F.hll_union_agg("visitors").over(growing).alias("merged"))
    return merged.select("first_day", F.col("day").alias("last_day"), _estimate(F.col("merged")).alias("visitors"))
