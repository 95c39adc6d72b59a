"""Ingest reports: typed hits, shipped-twice lines, lateness and collection health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.functions.logline import log_time, with_log_fields
from hitcount.functions.times import MICROS_PER_SECOND, utc_date, utc_hour_start
from hitcount.operators.ingest import COPY_KEY, copy_groups, hits_from_log
from hitcount.session import scratch_path
from hitcount.sources import tables

# DuckDB SQL used to check the Spark jobs.  LOG_LINE_FIELDS_SQL types every
# access_log row (ts is null unless the line is well-formed);
# PARSED_HITS_SQL keeps the smallest line_id of each group of copies and
# returns the well-formed ones in the hit schema.
LOG_LINE_FIELDS_SQL = r"""
SELECT *, CASE WHEN ok THEN try_strptime(f['tm'] || ' ' || f['off'], '%d/%b/%Y:%H:%M:%S %z') END AS ts
FROM (
  SELECT line_id, server, file_name, ingest_ts, line,
         regexp_extract(line,
           '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\] "([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"$',
           ['addr', 'ident', 'usr', 'tm', 'off', 'method', 'target', 'protocol', 'status',
            'bytes', 'referer', 'agent']) AS f,
         regexp_full_match(line,
           '([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\] "([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"',
           's') AS ok
  FROM access_log)
"""

PARSED_HITS_SQL = f"""
WITH first_copies AS (
  SELECT min(line_id) AS line_id, server, file_name, line,
         arg_min(ingest_ts, line_id) AS ingest_ts
  FROM access_log GROUP BY server, file_name, line),
fields AS ({LOG_LINE_FIELDS_SQL.replace('FROM access_log)', 'FROM first_copies)')})
SELECT line_id AS hit_id, server, f['addr'] AS remote_addr, nullif(f['usr'], '-') AS remote_user, ts,
       f['method'] AS method, f['target'] AS target, f['protocol'] AS protocol,
       CAST(f['status'] AS INTEGER) AS status,
       TRY_CAST(nullif(f['bytes'], '-') AS BIGINT) AS bytes_send,
       f['referer'] AS referal, f['agent'] AS useragent, ingest_ts
FROM fields WHERE ts IS NOT NULL
"""

PARSE_ACCESS_LOG_SQL = PARSED_HITS_SQL

DEDUPE_LOG_LINES_SQL = """
SELECT server, file_name, line, min(line_id) AS kept_line_id, count(*) AS copies,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM access_log GROUP BY server, file_name, line HAVING count(*) >= 2
"""


def parsed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed hits table: one row per counted well-formed access-log line."""
    return hits_from_log(tables.access_log(spark, data_dir))


def stored_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the parse job into a new folder and read the hits table back."""
    from hitcount.jobs import parse_access_log as job
    out = scratch_path(spark, "hits")
    job.run(spark, tables.table_path(data_dir, "access_log"), out)
    return job.read_hits(spark, out)


def incrementally_loaded_hits(spark: SparkSession, data_dir: str, batch_hours: float = 96.0) -> DataFrame:
    """Load the access log batch by batch with a stop and restart, then read the hits table.

    The first run stops after three batches; the second resumes after the
    last committed batch and loads the rest.  The result equals the hits of
    a single parse of the whole log.
    """
    from hitcount.jobs import incremental_load as job
    out = scratch_path(spark, "incremental")
    src = tables.table_path(data_dir, "access_log")
    job.run(spark, src, out, batch_hours=batch_hours, max_batches=3)
    job.run(spark, src, out, batch_hours=batch_hours)
    return job.read_loaded_hits(spark, out)


def shipped_twice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of access-log lines shipped more than once."""
    return copy_groups(tables.access_log(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and UTC event day: lines, lines over an hour late, largest delay.

    Every well-formed row counts, copies included, each with its own ingest_ts.
    """
    log = with_log_fields(tables.access_log(spark, data_dir).select("server", "ingest_ts", "line"))
    rows = log.select("server", "ingest_ts", log_time(F.col("_f.time"), F.col("_f.offset")).alias("ts")) \
              .where(F.col("ts").isNotNull())
    delay_us = F.unix_micros("ingest_ts") - F.unix_micros("ts")
    rows = rows.select("server", utc_date("ts").alias("day"), delay_us.alias("delay_us"))
    return rows.groupBy("server", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay_us") > 3600 * MICROS_PER_SECOND, True)).alias("late_lines"),
        F.floor(F.max("delay_us") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds"),
    )


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and ingest hour: lines received, malformed lines, shipped-twice copies."""
    log = tables.access_log(spark, data_dir)
    # Equal lines are counted per hour first; each group's smallest line_id is then no copy.
    per_hour = log.groupBy(*COPY_KEY, utc_hour_start("ingest_ts").alias("hour")) \
                  .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("line_id"))
    hour = F.struct("line_id", "hour", "n")
    groups = per_hour.groupBy(*COPY_KEY).agg(F.min(hour).alias("first"), F.collect_list(hour).alias("hours"))
    parsed = with_log_fields(groups)
    good = F.col("_f").isNotNull() & log_time(F.col("_f.time"), F.col("_f.offset")).isNotNull()
    rows = parsed.select("server", (~good).alias("bad"), F.col("first.line_id").alias("kept"), F.inline("hours"))
    return rows.groupBy("server", "hour").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("malformed"),
        F.sum(F.col("n") - (F.col("line_id") == F.col("kept")).cast("int")).alias("copies"),
    )


LATE_LINES_REPORT_SQL = f"""
WITH g AS ({LOG_LINE_FIELDS_SQL})
SELECT server, CAST(ts AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 3600000000) AS late_lines,
       CAST(floor(max(epoch_us(ingest_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM g WHERE ts IS NOT NULL GROUP BY server, CAST(ts AS DATE)
"""

LINES_PER_SERVER_HOUR_SQL = f"""
WITH g AS ({LOG_LINE_FIELDS_SQL}),
k AS (SELECT server, file_name, line, min(line_id) AS kept FROM access_log GROUP BY ALL)
SELECT g.server, date_trunc('hour', g.ingest_ts) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE g.ts IS NULL) AS malformed,
       count(*) FILTER (WHERE g.line_id <> k.kept) AS copies
FROM g JOIN k USING (server, file_name, line)
GROUP BY g.server, date_trunc('hour', g.ingest_ts)
"""
