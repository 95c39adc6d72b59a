"""Count every word across text lines and store the word totals.

Usage::

    python -m hitcount.jobs.word_count --input PATH --output FOLDER [--overwrite]

``PATH`` is either a Parquet table of text lines (column ``line``) or a
folder of plain-text files, read one line per row.  Words are the non-empty
pieces between runs of space, tab, LF, CR and FF; the output holds one row
per distinct word with its total.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.plans.text import write_word_totals
from hitcount.session import build_session


def read_lines(spark: SparkSession, path: str, fmt: str = "auto") -> DataFrame:
    """Lines from a Parquet table (``line`` column) or from plain-text files."""
    if fmt == "parquet" or (fmt == "auto" and path.rstrip("/").endswith(".parquet")):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def run(spark: SparkSession, input_path: str, output: str, overwrite: bool = False,
        fmt: str = "auto") -> str:
    return write_word_totals(read_lines(spark, input_path, fmt), output,
                             "overwrite" if overwrite else "error")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--format", default="auto", choices=("auto", "parquet", "text"))
    ap.add_argument("--overwrite", action="store_true")
    args = ap.parse_args(argv)
    run(build_session("word-count"), args.input, args.output, args.overwrite, args.format)


if __name__ == "__main__":
    main()
