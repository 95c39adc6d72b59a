"""Visits counted continuously from a hit stream by event-time session windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitcount.session import state_on_disk
from hitcount.streaming.logs import clock_of

VISIT_SCHEMA = "remote_addr string, visit_start timestamp, visit_end timestamp, hits long"


def start_visit_counts(hits: DataFrame, output: str, checkpoint: str, gap_seconds: int = 1800,
                       trigger: dict | None = None) -> StreamingQuery:
    """Count visits (maximal runs of one address's hits at most ``gap_seconds`` apart).

    ``hits`` is a watermarked hit stream.  A visit is appended to ``output`` once,
    when the watermark passes its last hit by more than the gap and no hit can
    extend it any more.  Until then it is state in ``checkpoint``, where a late hit
    may still lengthen it or join it to another (``read_open_visits``).  A hit dated
    after its arrival is a row of its own; ``read_all_visits`` joins it to its visit.
    """
    # A session window excludes its end, so the extra microsecond lets a gap of
    # exactly ``gap_seconds`` continue the visit.
    clock = clock_of(hits)
    visit = F.session_window(clock, f"{int(gap_seconds)} seconds 1 microsecond").alias("visit")
    ahead = F.when(F.col("ts") > F.col(clock), F.col("ts")).alias("ahead_ts")
    counts = hits.groupBy("remote_addr", ahead, visit).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count("*").alias("hits"))
    writer = (counts.select("remote_addr", "visit_start", "visit_end", "hits")
              .writeStream.outputMode("append").format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    with state_on_disk(hits.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_visits(spark: SparkSession, output: str) -> DataFrame:
    """One row per closed visit: remote_addr, visit_start, visit_end, hits."""
    return spark.read.schema(VISIT_SCHEMA).parquet(output)


def read_open_visits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The visits that had not closed when the stream stopped, with the columns of ``read_visits``.

    At the end of the input these are the last visits; nothing is written, so the
    stream can also go on afterwards.
    """
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    return state.select("value.remote_addr", F.col("value.min").alias("visit_start"),
                        F.col("value.max").alias("visit_end"), F.col("value.count").alias("hits"))


def read_all_visits(spark: SparkSession, output: str, checkpoint: str, gap_seconds: int = 1800) -> DataFrame:
    """Closed and open visits, together with the hits that were dated after their arrival."""
    rows = read_visits(spark, output).unionByName(read_open_visits(spark, checkpoint))
    earlier = Window.partitionBy("remote_addr").orderBy("visit_start", "visit_end")
    last_end = F.max("visit_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("visit_start") - F.unix_micros(last_end) > int(gap_seconds) * 1_000_000, F.lit(True))
    return (rows.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(earlier))
            .groupBy("remote_addr", "visit")
            .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("hits").alias("hits"))
            .drop("visit"))
