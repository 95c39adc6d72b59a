"""Build the visits table (one row per visit) from raw access-log lines.

Usage::

    python -m hitcount.jobs.build_visits --input ACCESS_LOG_PARQUET --output FOLDER [--overwrite]

Columns: session, remote_addr, in_time, out_time, in_page, out_page,
referal (of the first page) and page_visits, for visits of page hits cut at
idle gaps over ``--gap-seconds`` (default 1,800).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hitcount.operators.ingest import hits_from_log
from hitcount.operators.page_views import sessionized_page_hits, visit_table
from hitcount.schemas import ACCESS_LOG
from hitcount.session import build_session
from hitcount.sources.storage import write_atomically
from hitcount.sources.tables import read_checked


def run(spark: SparkSession, input_path: str, output: str, overwrite: bool = False,
        gap_seconds: int = 1800) -> str:
    lines = read_checked(spark, input_path, ACCESS_LOG)
    hits = hits_from_log(lines).select("hit_id", "remote_addr", "ts", "target", "referal")
    table = visit_table(sessionized_page_hits(hits, gap_seconds=gap_seconds))
    return write_atomically(table, output, "overwrite" if overwrite else "error")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True, help="access_log Parquet table")
    ap.add_argument("--output", required=True, help="folder for the visits table")
    ap.add_argument("--overwrite", action="store_true")
    ap.add_argument("--gap-seconds", type=int, default=1800)
    args = ap.parse_args(argv)
    run(build_session("build-visits"), args.input, args.output, args.overwrite, args.gap_seconds)


if __name__ == "__main__":
    main()
