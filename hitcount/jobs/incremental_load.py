"""Load newly arrived access-log lines into the hits table, batch by batch.

Usage::

    python -m hitcount.jobs.incremental_load --input ACCESS_LOG_PARQUET --output FOLDER \\
        [--batch-hours 6] [--max-batches N]

Lines are taken in ingest order, in batches of ``--batch-hours`` of ingest
time.  Every batch is processed exactly once, even across stops:

* ``FOLDER/hits``        hit schema, partitioned by ``date`` (UTC date of ts) and ``batch``
* ``FOLDER/quarantine``  malformed lines with a reason, partitioned by ``batch``
* ``FOLDER/ledger``      (server, file_name, line, line_id) of every counted line,
  partitioned by ``file_name`` and ``batch``, so a copy shipped again in a later
  batch is recognised and skipped
* ``FOLDER/_commits``    one row per committed batch with its ingest-time bounds

A batch writes its partitions with dynamic partition overwrite and commits
last.  A run resumes after the last committed batch; a batch that was
written but not committed is written again (same input, same bounds, same
partitions), replacing the partial output instead of duplicating it.
Readers see committed batches only (``read_loaded_hits``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.times import utc_date
from hitcount.operators.ingest import COPY_KEY, HIT_COLUMNS, first_copies, parse_lines
from hitcount.schemas import ACCESS_LOG
from hitcount.session import build_session
from hitcount.sources.storage import path_exists
from hitcount.sources.tables import read_checked

QUARANTINE_COLUMNS = ("line_id", "server", "file_name", "ingest_ts", "line", "reason")


def _paths(output: str) -> dict[str, str]:
    root = output.rstrip("/")
    return {k: f"{root}/{k}" for k in ("hits", "quarantine", "ledger", "_commits")}


def committed(spark: SparkSession, output: str) -> tuple[int, dt.datetime | None]:
    """(last committed batch number or -1, its exclusive upper ingest time)."""
    p = _paths(output)["_commits"]
    if not path_exists(spark, p):
        return -1, None
    row = spark.read.parquet(p).orderBy(F.col("batch").desc()).select("batch", "upper").first()
    return (-1, None) if row is None else (row.batch, row.upper)


def _write_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def process_batch(spark: SparkSession, lines: DataFrame, output: str, batch: int,
                  lower: dt.datetime | None, upper: dt.datetime) -> None:
    """Write the outputs of one batch (lines with lower <= ingest_ts < upper); does not commit."""
    rows = lines.where(F.col("ingest_ts") < F.lit(upper))
    if lower is not None:
        rows = rows.where(F.col("ingest_ts") >= F.lit(lower))
    load_lines(spark, rows, output, batch)


def load_lines(spark: SparkSession, rows: DataFrame, output: str, batch: int) -> None:
    """Parse one batch of lines into the output tables, skipping lines counted in earlier batches.

    Idempotent for a given ``batch``: every table is written with dynamic
    partition overwrite on partitions that include the batch number, and
    only earlier batches' ledger entries are consulted.
    """
    p = _paths(output)
    firsts = first_copies(rows)
    if path_exists(spark, p["ledger"]):
        # Only the ledger's folders of this batch's files are read.
        files = [r[0] for r in firsts.select("file_name").distinct().collect()]
        seen = (spark.read.parquet(p["ledger"]).where(F.col("batch") < batch)
                .where(F.col("file_name").isin(files)).select(*COPY_KEY))
        firsts = firsts.join(seen, list(COPY_KEY), "left_anti")
    parsed = parse_lines(firsts).checkpoint(eager=True)
    b = F.lit(batch)
    _write_partitions(parsed.select(*COPY_KEY, "line_id", b.alias("batch")), p["ledger"],
                      ("file_name", "batch"))
    _write_partitions(parsed.where(F.col("reason").isNull()).select(*HIT_COLUMNS, "bytes_logged")
                      .withColumn("date", utc_date("ts")).withColumn("batch", b),
                      p["hits"], ("date", "batch"))
    _write_partitions(parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
                      .withColumn("batch", b), p["quarantine"], ("batch",))


def commit_batch(spark: SparkSession, output: str, batch: int,
                 lower: dt.datetime | None, upper: dt.datetime) -> None:
    row = spark.createDataFrame([(batch, lower, upper)], "batch int, lower timestamp, upper timestamp")
    row.write.mode("append").parquet(_paths(output)["_commits"])


def run(spark: SparkSession, input_path: str, output: str, batch_hours: float = 6.0,
        max_batches: int | None = None) -> int:
    """Process batches after the last committed one; return the number processed."""
    lines = read_checked(spark, input_path, ACCESS_LOG)
    last, position = committed(spark, output)
    done = 0
    while max_batches is None or done < max_batches:
        pending = lines if position is None else lines.where(F.col("ingest_ts") >= F.lit(position))
        start = pending.select(F.min("ingest_ts")).first()[0]
        if start is None:
            break
        upper = start + dt.timedelta(hours=batch_hours)
        last += 1
        process_batch(spark, lines, output, last, position, upper)
        commit_batch(spark, output, last, position, upper)
        position = upper
        done += 1
    return done


def read_loaded_hits(spark: SparkSession, output: str) -> DataFrame:
    """The hits of committed batches, in the hit schema."""
    last, _ = committed(spark, output)
    hits = spark.read.parquet(_paths(output)["hits"])
    return hits.where(F.col("batch") <= last).select(*HIT_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--batch-hours", type=float, default=6.0)
    ap.add_argument("--max-batches", type=int, default=None)
    args = ap.parse_args(argv)
    run(build_session("incremental-load"), args.input, args.output, args.batch_hours, args.max_batches)


if __name__ == "__main__":
    main()
