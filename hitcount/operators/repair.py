"""Repairing stored page views so that every row can be stored again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitcount.operators.page_views import is_time_text
from hitcount.schemas import PAGE_VIEW_FIELDS
from hitcount.session import checkpoint_root


def usual_addresses(page_views: DataFrame) -> DataFrame:
    """Each session's most frequent address (ties: the smallest); none if all are null."""
    counts = (page_views.where(F.col("remote_addr").isNotNull())
              .groupBy("session", "remote_addr").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("session").agg(
        F.min_by("remote_addr", F.struct(-F.col("n"), F.col("remote_addr"))).alias("remote_addr"))


def repair_page_views(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct page views into (repaired rows, rows without a session or a valid time).

    A session's rows are put in order of time, then stored step (unset ones last), then
    the other fields. ``step`` becomes the position from 1 and ``staylong`` the seconds to
    the next row, '-' on the last. A missing address becomes the session's usual one;
    any other missing text becomes '-'. Repairing the result changes nothing.

    Rows are ordered within ten-minute slots of a session. Only one summary row per
    slot is ordered over the whole session, so a very long session is never in one task.
    """
    checkpoint_root(stored.sparkSession)
    rows = stored.select(*PAGE_VIEW_FIELDS).distinct()
    usable = F.col("session").isNotNull() & is_time_text("timestr")
    others = [F.col(f).asc_nulls_last() for f in PAGE_VIEW_FIELDS if f not in ("session", "timestr", "step")]
    in_slot = Window.partitionBy("session", "_slot").orderBy(
        "timestr", F.coalesce(F.col("step") < 1, F.lit(True)), F.col("step").asc_nulls_last(), *others)
    placed = (rows.where(usable).withColumn("_slot", F.substring("timestr", 1, len("2024-01-01 10:0")))
              .withColumns({"_at": F.row_number().over(in_slot), "_next": F.lead("timestr").over(in_slot)})
              .checkpoint())

    slots = placed.groupBy("session", "_slot").agg(F.count(F.lit(1)).alias("_n"), F.min("timestr").alias("_first"))
    by_time = Window.partitionBy("session").orderBy("_slot")
    before = F.sum("_n").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    slots = (slots.select("session", "_slot", F.coalesce(before, F.lit(0)).alias("_before"),
                          F.lead("_first").over(by_time).alias("_next_first"))
             .join(usual_addresses(placed).withColumnRenamed("remote_addr", "_usual"), "session", "left"))

    def seconds(timestr):
        return F.unix_seconds(F.concat(timestr, F.lit("Z")).try_cast("timestamp"))

    stay = seconds(F.coalesce("_next", "_next_first")) - seconds(F.col("timestr"))
    repaired = {"remote_addr": F.coalesce("remote_addr", "_usual", F.lit("-")),
                "step": (F.col("_before") + F.col("_at")).cast("int"),
                "staylong": F.coalesce(stay.cast("string"), F.lit("-"))}
    whole = placed.join(slots, ["session", "_slot"]).select(
        *(repaired.get(f, F.coalesce(f, F.lit("-"))).alias(f) for f in PAGE_VIEW_FIELDS))
    return whole, rows.where(~usable)
