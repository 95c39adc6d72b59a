"""Sum of an integer value per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcount.functions.ints import wrap_int32


def sum_by_key(df: DataFrame, key: str = "key", value: str = "value",
               wrap_int32_total: bool = False) -> DataFrame:
    """One row per distinct key with the sum of its values.

    Rows with a null key or value are ignored.  Keys pass through verbatim (no
    trimming or case folding; '' is a key of its own).  Values are added, not
    counted, so zero and negative totals appear.  The total is an exact BIGINT,
    or with ``wrap_int32_total`` the exact sum wrapped into a signed 32-bit INT
    as a 32-bit accumulator would hold it; that variant sums in DECIMAL so it
    never fails on overflow.

    Plan: partial sums before the shuffle on ``key`` and final sums after it,
    so a key holding most rows costs one row per map task in the shuffle.
    """
    rows = df.select(F.col(key).alias("key"), F.col(value).alias("value")) \
             .where(F.col("key").isNotNull() & F.col("value").isNotNull())
    if wrap_int32_total:
        total = wrap_int32(F.sum(F.col("value").cast("decimal(28,0)")))
    else:
        total = F.sum(F.col("value").cast("bigint"))
    return rows.groupBy("key").agg(total.alias("total"))
