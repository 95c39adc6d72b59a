"""Lines of log files, plain or gzipped, with their place in the file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Where a path tells the server and the file's name: ``<server>/<name>`` with or without ``.gz``.
LAYOUT = r"([^/]+)/([^/]+?)(?:\.gz)?$"


def read_log_files(spark: SparkSession, folder: str, layout: str = LAYOUT) -> DataFrame:
    """One row per line of every file under ``folder``: server, file_name, line_number, byte_offset, line.

    Lines count from 1; offsets are those of the line's first byte in the unpacked file.
    Only a newline ends a line, so carriage returns stay in it. A last line needs no
    newline. ``layout`` is a pattern whose two groups take the server and the file name
    from a path. Names ending in ``.gz`` are unpacked.

    Plain files are read in splits. Lines are numbered within their split, and the totals
    of earlier splits, one row for each, are added. A gzipped file is one split.
    """
    path = F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
             .select(path.alias("path"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))
             .withColumns({"place": F.monotonically_increasing_id(), "bytes": F.octet_length("line").cast("long") + 1}))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("path", "split").agg(F.count("*").alias("lines"), F.sum("bytes").alias("bytes"))
              .select("path", "split", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
                      F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before")))
    in_split = Window.partitionBy("path", "split").orderBy("place")
    return (lines.join(splits, ["path", "split"])
            .withColumns({"number": F.row_number().over(in_split),
                          "end": F.sum("bytes").over(in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
            .select(F.regexp_extract("path", layout, 1).alias("server"), F.regexp_extract("path", layout, 2).alias("file_name"),
                    (F.col("lines_before") + F.col("number")).alias("line_number"),
                    (F.col("bytes_before") + F.col("end") - F.col("bytes")).alias("byte_offset"), "line"))
