"""Page views built continuously from an access-log stream, one closed visit at a time.

Each micro-batch first loads its lines into exact hits (copies counted once,
as in the incremental loader).  It then closes visits: the watermark W is
the latest arrival loaded so far minus the lateness bound, and a visit
whose last hit lies more than a gap before W can no longer grow, since no
later line may carry an earlier time than W.  Arrivals are told by the collector's
clock, so a line with a date ahead of its time closes nothing.  Per visitor, only hits after
the visitor's last emitted visit are sessionized; the first of them always
starts a visit, so session ids, steps and stays equal the batch build.
Closed visits are written once, tagged with the micro-batch id (a replayed
micro-batch rewrites the same rows), and the per-visitor frontier moves on.

Layout under ``output``: ``loaded/`` (hits, quarantine, ledger), ``views/``
(page views by batch), ``frontier/`` (by batch: emitted-until times of visitors
seen within the lateness bound, the oldest pending time and the latest arrival) and ``ended/`` once the input has ended.  A micro-batch reads only the
frontier that the one before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitcount.jobs.incremental_load import _paths, load_lines
from hitcount.operators.page_views import page_hits, page_views_from_visits
from hitcount.operators.sessions import sessionize
from hitcount.schemas import PAGE_VIEW_FIELDS
from hitcount.sources.storage import path_exists

LATENESS_SECONDS = 73 * 3600
FLUSH_BATCH = 1 << 30


def _dirs(output: str) -> dict[str, str]:
    root = output.rstrip("/")
    return {"loaded": f"{root}/loaded", "views": f"{root}/views", "frontier": f"{root}/frontier",
            "ended": f"{root}/ended"}


def _overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def _last_frontier(spark: SparkSession, path: str, batch: int) -> DataFrame | None:
    """The frontier that the newest micro-batch before ``batch`` left."""
    if not path_exists(spark, path):
        return None
    frontier = spark.read.parquet(path)
    last = frontier.where(F.col("batch") < batch).agg(F.max("batch")).first()[0]
    return None if last is None else frontier.where(F.col("batch") == last)


def close_visits(spark: SparkSession, output: str, batch: int, flush: bool = False,
                 gap_seconds: int = 1800, lateness_seconds: int = LATENESS_SECONDS) -> None:
    """Emit every visit closed as of ``batch`` (all remaining visits with ``flush``)."""
    d = _dirs(output)
    gap_us = gap_seconds * 1_000_000
    hits_path = _paths(d["loaded"])["hits"]
    if not path_exists(spark, hits_path):
        return
    hits = page_hits(spark.read.parquet(hits_path).where(F.col("batch") <= batch))
    prior, max_seen = _last_frontier(spark, d["frontier"], batch), None
    emitted = spark.createDataFrame([], "remote_addr string, until_us long")
    if prior is not None:
        meta = prior.where(F.col("remote_addr").isNull()).first()
        max_seen = meta.max_us
        emitted = prior.where(F.col("remote_addr").isNotNull()).select("remote_addr", "until_us")
        # The date bound prunes whole partitions; the time bound is exact.
        first_day = F.date_from_unix_date(F.lit(meta.pending_from_us // 86_400_000_000).cast("int"))
        hits = (hits.where((F.col("date") >= first_day) & (F.unix_micros("ts") >= meta.pending_from_us))
                .join(emitted, "remote_addr", "left")
                .where(F.col("until_us").isNull() | (F.unix_micros("ts") > F.col("until_us"))).drop("until_us"))
    # Stored once, as the views, the oldest open hit and the frontier are all told from the labelled hits.
    visits = sessionize(hits.drop("batch", "date")).withColumn("_us", F.unix_micros("ts")).checkpoint()
    batch_max = visits.select(F.max(F.unix_micros("ingest_ts"))).first()[0]
    seen = [v for v in (max_seen, batch_max) if v is not None]
    if not seen:
        return
    max_us = max(seen)
    watermark = (1 << 62) if flush else max_us - lateness_seconds * 1_000_000
    ends = visits.groupBy("session").agg(F.max("_us").alias("_end"))
    closed = ends.where(F.col("_end") + gap_us < watermark)
    done = visits.join(closed, "session", "left_semi")
    _overwrite(page_views_from_visits(done).withColumn("batch", F.lit(batch)), d["views"], "batch")
    if flush:
        return
    open_min = visits.join(closed, "session", "left_anti").select(F.min("_us")).first()[0]
    pending = min(open_min, watermark) if open_min is not None else watermark
    # Hits before ``pending`` are never read again, so neither are visitors emitted up to there.
    until = (done.select("remote_addr", F.col("_us").alias("until_us")).union(emitted)
             .groupBy("remote_addr").agg(F.max("until_us").alias("until_us")).where(F.col("until_us") >= pending))
    meta_row = spark.createDataFrame([(None, None, pending, max_us)],
                                     "remote_addr string, until_us long, pending_from_us long, max_us long")
    frontier = until.unionByName(meta_row, allowMissingColumns=True)
    _overwrite(frontier.withColumn("batch", F.lit(batch)), d["frontier"], "batch")


def start_page_views(lines: DataFrame, output: str, checkpoint: str, gap_seconds: int = 1800,
                     lateness_seconds: int = LATENESS_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream: load each micro-batch, then emit the visits it closes.

    After ``flush`` the stream can't go on, because its last visits are emitted and a
    later hit might have to change them.
    """
    d = _dirs(output)
    if path_exists(lines.sparkSession, d["ended"]):
        raise RuntimeError(f"the input of {output} has ended; start a new output for further lines")

    def each(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        load_lines(spark, batch_df, d["loaded"], int(batch_id))
        close_visits(spark, output, int(batch_id), False, gap_seconds, lateness_seconds)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def flush(spark: SparkSession, output: str, gap_seconds: int = 1800) -> None:
    """At the end of the input, emit every visit still open. A flush that failed can be repeated."""
    spark.range(1).write.mode("ignore").parquet(_dirs(output)["ended"])
    close_visits(spark, output, FLUSH_BATCH, True, gap_seconds)


def read_page_views(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(_dirs(output)["views"]).select(*PAGE_VIEW_FIELDS)
