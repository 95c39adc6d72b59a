"""From raw access-log lines to the typed hits table.

``parse_lines`` types every line and says why a bad one is bad;
``first_copies`` keeps, of each group of lines shipped more than once, the
copy with the smallest line_id; ``parse_access_log`` combines both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcount.functions.logline import log_time, malformed_reason, with_log_fields

COPY_KEY = ("server", "file_name", "line")

HIT_COLUMNS = ("hit_id", "server", "remote_addr", "remote_user", "ts", "method", "target",
               "protocol", "status", "bytes_send", "referal", "useragent", "ingest_ts")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Type every access-log row; bad rows keep their line and get a ``reason``.

    Output: the access_log columns plus the hit columns (null for bad rows) and
    ``reason`` ('empty', 'format', 'time', or null for a well-formed line).
    """
    parsed = with_log_fields(lines, "line", "_f")
    ts = log_time(F.col("_f.time"), F.col("_f.offset"))
    parsed = parsed.withColumn("ts", ts)
    return parsed.select(
        "line_id", "server", "file_name", "ingest_ts", "line",
        F.col("line_id").alias("hit_id"),
        F.col("_f.addr").alias("remote_addr"),
        F.nullif(F.col("_f.user"), F.lit("-")).alias("remote_user"),
        "ts",
        F.col("_f.method").alias("method"),
        F.col("_f.target").alias("target"),
        F.col("_f.protocol").alias("protocol"),
        F.col("_f.status").cast("int").alias("status"),
        F.nullif(F.col("_f.bytes"), F.lit("-")).try_cast("bigint").alias("bytes_send"),
        F.col("_f.bytes").alias("bytes_logged"),
        F.col("_f.referer").alias("referal"),
        F.col("_f.agent").alias("useragent"),
        malformed_reason(F.col("line"), F.col("_f"), F.col("ts")).alias("reason"),
    )


def first_copies(lines: DataFrame) -> DataFrame:
    """Keep one row per (server, file_name, line): the one with the smallest line_id.

    A grouped ``min`` rather than a window, so partial aggregation collapses
    copies before the shuffle and a group of copies holding a large share of
    the table never lands whole in one task.  Both aggregates have
    fixed-width buffers, so Spark plans a hash aggregation (no sort of the
    long line keys).
    """
    return (lines.groupBy(*COPY_KEY)
            .agg(F.min("line_id").alias("line_id"),
                 F.min_by("ingest_ts", "line_id").alias("ingest_ts"))
            .select("line_id", "server", "file_name", "ingest_ts", "line"))


def parse_access_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hits and quarantine from raw access-log lines.

    Hits: one row per counted (smallest line_id among copies) well-formed line,
    in the hit schema.  Quarantine: each counted malformed line once, with
    line_id, server, file_name, ingest_ts, line and reason.
    """
    parsed = parse_lines(first_copies(lines))
    hits = parsed.where(F.col("reason").isNull()).select(*HIT_COLUMNS)
    quarantine = parsed.where(F.col("reason").isNotNull()) \
                       .select("line_id", "server", "file_name", "ingest_ts", "line", "reason")
    return hits, quarantine


def hits_from_log(lines: DataFrame) -> DataFrame:
    """Just the hits of ``parse_access_log``."""
    return parse_access_log(lines)[0]


def hits_as_logged(lines: DataFrame) -> DataFrame:
    """Hits with ``bytes_logged``, the text of the size field, as page views store it."""
    parsed = parse_lines(first_copies(lines))
    return parsed.where(F.col("reason").isNull()).select(*HIT_COLUMNS, "bytes_logged")


def copy_groups(lines: DataFrame) -> DataFrame:
    """One row per group of two or more identical shipped lines.

    Columns: server, file_name, line, kept_line_id (smallest line_id), copies,
    first_ingest_ts, last_ingest_ts.  Well-formed and malformed lines alike.
    """
    return (lines.groupBy(*COPY_KEY)
            .agg(F.min("line_id").alias("kept_line_id"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("ingest_ts").alias("first_ingest_ts"),
                 F.max("ingest_ts").alias("last_ingest_ts"))
            .where(F.col("copies") >= 2))
