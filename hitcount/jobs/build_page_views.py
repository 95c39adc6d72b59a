"""Build the ten-field page-view table from raw access-log lines.

Usage::

    python -m hitcount.jobs.build_page_views --input ACCESS_LOG_PARQUET --output FOLDER [--overwrite]

Page hits (targets that are not static files) are cut into visits at idle
gaps over ``--gap-seconds`` (default 1,800), numbered and timed, and stored
as Parquet in the stored page-view order.  A null field fails the write
before anything is committed; session ids are the same on every rerun.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hitcount.operators.ingest import hits_as_logged
from hitcount.operators.page_views import build_page_views
from hitcount.operators.sessions import DEFAULT_BUCKET_SECONDS
from hitcount.schemas import ACCESS_LOG
from hitcount.session import build_session
from hitcount.sources.storage import write_page_views
from hitcount.sources.tables import read_checked


def run(spark: SparkSession, input_path: str, output: str, overwrite: bool = False,
        gap_seconds: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> str:
    lines = read_checked(spark, input_path, ACCESS_LOG)
    pv = build_page_views(hits_as_logged(lines), gap_seconds=gap_seconds, bucket_seconds=bucket_seconds)
    return write_page_views(pv, output, mode="overwrite" if overwrite else "error")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True, help="access_log Parquet table")
    ap.add_argument("--output", required=True, help="folder for the page-view table")
    ap.add_argument("--overwrite", action="store_true", help="replace an existing table")
    ap.add_argument("--gap-seconds", type=int, default=1800)
    ap.add_argument("--bucket-seconds", type=int, default=DEFAULT_BUCKET_SECONDS,
                    help="time slice for splitting very busy visitors across tasks")
    args = ap.parse_args(argv)
    run(build_session("build-page-views"), args.input, args.output, args.overwrite,
        args.gap_seconds, args.bucket_seconds)


if __name__ == "__main__":
    main()
