"""Cutting each visitor's hits into visits, numbering steps, time to next hit.

A visit starts at a visitor's first hit and at every hit more than
``gap_seconds`` after the previous one (compared in microseconds; a gap of
exactly ``gap_seconds`` continues the visit).  Hits are ordered by time, then
by the id column, so ties are deterministic.  The visit is named
``<visitor>#<id of its first hit>`` so reruns give the same names.

Skew: one visitor (a crawler, a shared proxy) may own a large share of all
hits.  A window partitioned by visitor alone would put all of them in one
task, and adaptive execution cannot split window partitions.  So time is cut
into buckets no longer than the gap.  All hits of a visitor in one bucket then
belong to the same visit.  An aggregate gives one row per visitor and active
bucket, and a window over these rows finds the visit of each bucket, its hits
before the bucket and the next hit after it.  Joined back on (visitor, bucket),
they leave only the order within a bucket to find, for which the hits already
lie together: they are shuffled once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitcount.functions.times import MICROS_PER_SECOND, epoch_micros
from hitcount.session import checkpoint_root

DEFAULT_GAP_SECONDS = 1800
DEFAULT_BUCKET_SECONDS = 1800
#: More than there are 64-bit numbers.
_IDS = Decimal(2 * 10**19)


def sessionize(hits: DataFrame, visitor: str = "remote_addr", ts: str = "ts",
               hit_id: str = "hit_id", gap_seconds: int = DEFAULT_GAP_SECONDS,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Label hits with their visit.

    Hits with a null visitor or time are dropped.  ``hit_id`` is a whole number.  Adds:

    * ``session``      - ``<visitor>#<hit_id of the visit's first hit>``
    * ``step``         - INT position in the visit, from 1, without gaps
    * ``stay_seconds`` - whole seconds (rounded down) to the next hit of the
      same visit; null on the visit's last hit
    * ``next_<c>``     - for every column ``c`` in ``carry``, its value on the
      next hit of the same visit (null on the last hit)

    Buckets are ``bucket_seconds`` long, or as long as the gap if that is less. The
    hits are stored once in the checkpoint folder, as both the buckets and the final
    join read them; select the columns you need beforehand.
    """
    gap_us = int(gap_seconds) * MICROS_PER_SECOND
    if gap_us < 0 or int(bucket_seconds) <= 0:
        raise ValueError("gap_seconds must be >= 0 and bucket_seconds > 0")
    bucket_us = min(int(bucket_seconds) * MICROS_PER_SECOND, gap_us + 1)

    checkpoint_root(hits.sparkSession)
    us = epoch_micros(ts, hits.schema[ts].dataType)
    h = (hits.where(F.col(visitor).isNotNull() & F.col(ts).isNotNull()).withColumn("_us", us)
         .withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_us))).checkpoint())

    # One number orders hits by time and then id, so that finding the first stays a hash aggregation.
    moment = F.col("_us").cast("decimal(18,0)") * F.lit(_IDS)
    place = moment + F.col(hit_id).cast("decimal(19,0)")
    buckets = h.groupBy(visitor, "_b").agg(
        F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us"), F.min(place).alias("_first"),
        F.count(F.lit(1)).alias("_n"), *(F.min_by(c, place).alias(f"next_{c}") for c in carry))
    in_order = Window.partitionBy(visitor).orderBy("_b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.lead(F.struct(F.col("_first_us").alias("_us"), *(f"next_{c}" for c in carry))).over(in_order)
    pause = F.col("_first_us") - F.lag("_last_us").over(in_order)
    first_id = (F.col("_first") - F.col("_first_us").cast("decimal(18,0)") * F.lit(_IDS)).cast("bigint")
    buckets = buckets.withColumns({
        "_before": F.sum("_n").over(so_far) - F.col("_n"),
        "_starts": pause.isNull() | (pause > gap_us),
        "_after": F.when(after["_us"] - F.col("_last_us") <= gap_us, after)})
    visit = F.struct(first_id.alias("id"), F.col("_before").alias("before"))
    buckets = (buckets.withColumn("_visit", F.last(F.when(F.col("_starts"), visit), ignorenulls=True).over(so_far))
               .select(visitor, "_b", F.col("_visit.id").alias("_visit_id"),
                       (F.col("_before") - F.col("_visit.before")).alias("_offset"), "_after"))

    hit = F.struct("_us", *(F.col(c).alias(f"next_{c}") for c in carry))
    in_bucket = Window.partitionBy(visitor, "_b").orderBy("_us", hit_id)
    out = (h.join(buckets, [visitor, "_b"])
           .withColumns({"_rn": F.row_number().over(in_bucket),
                         "_next": F.coalesce(F.lead(hit).over(in_bucket), F.col("_after"))}))
    return out.select(
        *hits.columns,
        F.concat(F.col(visitor), F.lit("#"), F.col("_visit_id").cast("string")).alias("session"),
        (F.col("_offset") + F.col("_rn")).cast("int").alias("step"),
        F.floor((F.col("_next._us") - F.col("_us")) / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("stay_seconds"),
        *(F.col("_next")[f"next_{c}"].alias(f"next_{c}") for c in carry))


def number_steps(hits: DataFrame, visitor: str = "remote_addr", ts: str = "ts",
                 hit_id: str = "hit_id", gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Hits with their visit (``session``) and INT position in it (``step``, from 1)."""
    v = sessionize(hits, visitor, ts, hit_id, gap_seconds)
    return v.drop("stay_seconds")


def time_on_page(hits: DataFrame, visitor: str = "remote_addr", ts: str = "ts",
                 hit_id: str = "hit_id", gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Hits with their visit and whole seconds to the visit's next hit (null on the last)."""
    v = sessionize(hits, visitor, ts, hit_id, gap_seconds)
    return v.drop("step")
