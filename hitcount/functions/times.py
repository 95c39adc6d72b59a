"""Time expressions that do not depend on the session time zone.

Day and hour boundaries are computed from epoch microseconds, so a report
gives the same rows whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str, dtype: T.DataType | None = None) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC.

    A TIMESTAMP_NTZ value is read as a UTC wall-clock time.
    """
    c = _col(ts)
    if isinstance(dtype, T.TimestampNTZType):
        c = F.convert_timezone(F.lit("UTC"), F.current_timezone(), c).cast("timestamp")
    return F.unix_micros(c)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC clock hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(us / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of day 0..23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_text(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """The timestamp written in UTC with a datetime pattern."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), _col(ts)), fmt)
