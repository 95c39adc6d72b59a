"""Parsing of combined-log-format access-log lines into typed columns.

A well-formed line is::

    ADDR IDENT USER [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD TARGET PROTOCOL" STATUS BYTES "REFERER" "AGENT"

with single spaces between fields.  The whole line is matched once by one
regular expression; the captured groups are rewritten into a space-separated
string (none of the first ten groups can hold a space and the two quoted
groups cannot hold a double quote) and split, so a row costs one regex match
instead of one per field.  Everything stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations, matched with exactly this case.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

COMBINED_LOG_PATTERN = (
    r"^(?<addr>[^ ]+) (?<ident>[^ ]+) (?<user>[^ ]+) "
    r"\[(?<time>\d{2}/(?:" + "|".join(MONTHS) + r")/\d{4}:\d{2}:\d{2}:\d{2}) (?<offset>[+-]\d{4})\] "
    r"\"(?<method>[^ \"]+) (?<target>[^ \"]+) (?<protocol>[^ \"]+)\" "
    r"(?<status>\d{3}) (?<bytes>\d+|-) \"(?<referer>[^\"]*)\" \"(?<agent>[^\"]*)\"\z"
)

# Ten space-free groups, then the two quoted groups joined by a double quote.
_REWRITE = ("${addr} ${ident} ${user} ${time} ${offset} ${method} ${target} "
            "${protocol} ${status} ${bytes} ${referer}\"${agent}")

LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def with_log_fields(df: DataFrame, line: str = "line", out: str = "_f") -> DataFrame:
    """Add struct column ``out`` with the raw text fields of ``line``; null when it does not match.

    Fields: addr, ident, user, time, offset, method, target, protocol, status,
    bytes, referer, agent (all strings, verbatim).  The regular expression runs
    once per row: the rewrite is produced by a one-row generator, so later
    filters on the parsed fields are not pushed below it (which would
    inline and repeat the expression); a line matched iff the rewrite
    changed it (a rewrite is always shorter, as it drops the brackets and
    quotes), and the fields are split out of the rewrite.
    """
    src = F.col(line)
    rewrite = F.regexp_replace(src, F.lit(COMBINED_LOG_PATTERN), F.lit(_REWRITE)).alias("_rw")
    df = df.select("*", F.inline(F.array(F.struct(rewrite))))
    df = df.withColumn("_parts", F.when(F.col("_rw") != src, F.split(F.col("_rw"), " ", 11)))
    parts = F.col("_parts")
    quoted = F.split(parts.getItem(10), '"', 2)
    names = ["addr", "ident", "user", "time", "offset", "method", "target",
             "protocol", "status", "bytes"]
    fields = [parts.getItem(i).alias(n) for i, n in enumerate(names)]
    fields += [quoted.getItem(0).alias("referer"), quoted.getItem(1).alias("agent")]
    return df.withColumn(out, F.when(parts.isNotNull(), F.struct(*fields))).drop("_rw", "_parts")


def log_time(time_text: Column, offset_text: Column) -> Column:
    """UTC instant of ``dd/Mon/yyyy:HH:mm:ss`` at ``+hhmm``; null if not a real calendar time."""
    return F.try_to_timestamp(F.concat_ws(" ", time_text, offset_text), F.lit(LOG_TIME_FORMAT))


def malformed_reason(line: Column | str, fields: Column, ts: Column) -> Column:
    """Why a line is not a hit: 'empty', 'format' or 'time'; null for a good line."""
    line = F.col(line) if isinstance(line, str) else line
    return (F.when(F.trim(line, F.lit(" \t\r\n\f")) == "", F.lit("empty"))
             .when(fields.isNull(), F.lit("format"))
             .when(ts.isNull(), F.lit("time")))
