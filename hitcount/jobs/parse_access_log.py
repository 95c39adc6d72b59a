"""Parse raw access-log lines into the hits table and a quarantine of bad lines.

Usage::

    python -m hitcount.jobs.parse_access_log --input ACCESS_LOG_PARQUET --output FOLDER

Writes ``FOLDER/hits`` (hit schema, partitioned by ``date``, the UTC date of
``ts``) and ``FOLDER/quarantine`` (line_id, server, file_name, ingest_ts,
line, reason).  Copies of a line (same server, file_name and line) count
once, as the smallest line_id.  A rerun replaces both tables whole.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.times import utc_date
from hitcount.operators.ingest import HIT_COLUMNS, first_copies, parse_lines
from hitcount.schemas import ACCESS_LOG
from hitcount.session import build_session, checkpoint_root
from hitcount.sources.storage import write_atomically
from hitcount.sources.tables import read_checked

QUARANTINE_COLUMNS = ("line_id", "server", "file_name", "ingest_ts", "line", "reason")


def run(spark: SparkSession, input_path: str, output: str) -> str:
    """Parse ``input_path`` and (re)write ``output``/hits and ``output``/quarantine."""
    lines = read_checked(spark, input_path, ACCESS_LOG)
    checkpoint_root(spark)
    parsed = parse_lines(first_copies(lines)) \
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    # One parse and one copy-removal shuffle feed both tables.
    parsed = parsed.checkpoint(eager=True)
    hits = parsed.where(F.col("reason").isNull()).select(*HIT_COLUMNS) \
                 .withColumn("date", utc_date("ts"))
    bad = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    write_atomically(hits.hint("rebalance", "date"), f"{output.rstrip('/')}/hits", mode="overwrite",
                     partition_by=("date",))
    write_atomically(bad, f"{output.rstrip('/')}/quarantine", mode="overwrite")
    return output


def read_hits(spark: SparkSession, output: str) -> DataFrame:
    """The hits written by ``run``, in the hit schema (partition column dropped)."""
    return spark.read.parquet(f"{output.rstrip('/')}/hits").select(*HIT_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True, help="access_log Parquet table")
    ap.add_argument("--output", required=True, help="folder for hits/ and quarantine/")
    args = ap.parse_args(argv)
    run(build_session("parse-access-log"), args.input, args.output)


if __name__ == "__main__":
    main()
