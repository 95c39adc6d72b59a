"""Streaming ingest of access-log lines and event-time traffic counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitcount.functions.paths import is_page
from hitcount.jobs.incremental_load import load_lines, _paths
from hitcount.operators.ingest import HIT_COLUMNS, parse_lines
from hitcount.session import state_on_disk

# Lines arrive up to 72 hours after their logged time; the watermark waits a
# little longer so no such line is ever treated as too late.
DEFAULT_LATENESS = "73 hours"
#: When a hit happened as far as the stream's clock goes: its logged time, but never later than its arrival.
#: A server whose clock is ahead can therefore not make the hits of all others too late.
CLOCK = "clock_ts"
_PANE_COUNTS = "pane struct<start:timestamp,window_us:long,step_us:long>, remote_addr string, hits long"


def start_log_parse(lines: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Parse a stream of access-log lines into ``output``/hits, quarantine and ledger.

    Each micro-batch is loaded exactly like a batch of the incremental loader:
    copies within the batch count once (smallest line_id), copies of lines
    counted in earlier micro-batches are skipped through the ledger whatever
    their delay, and outputs are written with dynamic partition overwrite on
    partitions carrying the micro-batch id, so a replayed micro-batch
    replaces its own output.  Source progress lives in ``checkpoint``.
    """
    def each(batch_df: DataFrame, batch_id: int) -> None:
        load_lines(batch_df.sparkSession, batch_df, output, int(batch_id))

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_stream_hits(spark: SparkSession, output: str) -> DataFrame:
    """The hits written by ``start_log_parse``, in the hit schema."""
    return spark.read.parquet(_paths(output)["hits"]).select(*HIT_COLUMNS)


def _first_arrivals(lines: DataFrame, lateness: str, kept: Column | None = None) -> DataFrame:
    """Well-formed hits of a line stream, watermarked by ``CLOCK``, without the copies of a line that came before.

    ``kept`` chooses hits by what their line says, before any state is kept for them. The state
    holds a SHA-256 digest of each line, which is far shorter than the line.
    """
    parsed = parse_lines(lines).where(F.col("reason").isNull())
    hits = parsed.withColumn(CLOCK, F.least("ts", "ingest_ts")).withWatermark(CLOCK, lateness)
    if kept is not None:
        hits = hits.where(kept)
    return (hits.withColumn("line_digest", F.unhex(F.sha2("line", 256)))
            .dropDuplicatesWithinWatermark(["server", "file_name", "line_digest"]).drop("line_digest"))


def clock_of(hits: DataFrame) -> str:
    """The column that a hit stream's watermark follows."""
    return CLOCK if CLOCK in hits.columns else "ts"


def parsed_page_hit_stream(lines: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Well-formed page hits of a line stream, copies dropped, with a watermark.

    Copies share their line and hence every field used by the counts below,
    so keeping whichever copy arrives first is exact for them.
    """
    return _first_arrivals(lines, lateness, is_page("target"))


def start_windowed_visitor_counts(page_hits: DataFrame, output: str, checkpoint: str,
                                  window: str, slide: str | None = None,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Hits per event-time window and address, kept as watermark-bounded state.

    Sliding windows are cut into panes of one ``slide``, which must divide ``window``. A
    pane's counts are appended to ``output`` once, when the watermark passes its end.
    Until then they are state in ``checkpoint``; ``read_window_counts`` reads both. Hits
    dated after their arrival are counted in the pane of their date, however far ahead.
    """
    window_us, step_us = (pd.Timedelta(d).value // 1000 for d in (window, slide or window))
    if window_us % step_us:
        raise ValueError("slide must divide window")
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / step_us) * step_us)
    pane = F.struct(start.alias("start"), F.lit(window_us).cast("long").alias("window_us"),
                    F.lit(step_us).cast("long").alias("step_us"))
    counts = (page_hits.withColumn("pane", pane).groupBy(F.window(clock_of(page_hits), slide or window), "pane", "remote_addr")
              .agg(F.count("*").alias("hits")))
    writer = (counts.select("pane", "remote_addr", "hits")
              .writeStream.outputMode("append").format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    with state_on_disk(page_hits.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_window_counts(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Per window, closed or still open: hits and distinct addresses.

    Read it while the stream is stopped or between micro-batches, when ``output``
    and ``checkpoint`` stand at the same one.
    """
    closed = spark.read.schema(_PANE_COUNTS).parquet(output)
    still_open = (spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
                  .select("key.pane", "key.remote_addr", F.col("value.count").alias("hits")))
    back = F.explode(F.sequence(F.lit(0).cast("long"), F.expr("pane.window_us - pane.step_us"), F.col("pane.step_us")))
    start = F.unix_micros("pane.start") - F.col("back")
    return (closed.union(still_open).withColumn("back", back)
            .groupBy(F.timestamp_micros(start).alias("window_start"),
                     F.timestamp_micros(start + F.col("pane.window_us")).alias("window_end"), "remote_addr")
            .agg(F.sum("hits").alias("hits"))
            .groupBy("window_start", "window_end").agg(F.sum("hits").alias("hits"), F.count("*").alias("visitors")))


def all_hit_stream(lines: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Well-formed hits (static files included) of a line stream, copies dropped, watermarked."""
    return _first_arrivals(lines, lateness)
