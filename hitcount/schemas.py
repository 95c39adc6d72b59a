"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# Raw access-log lines as collected from the web nodes.
ACCESS_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("server", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Parsed, de-duplicated hits: one row per counted well-formed log line.
HITS = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("server", T.StringType()),
    T.StructField("remote_addr", T.StringType()),
    T.StructField("remote_user", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes_send", T.LongType()),
    T.StructField("referal", T.StringType()),
    T.StructField("useragent", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# The stored page-view record: ten fields in this order, names as spelled.
PAGE_VIEW_FIELDS = ("session", "remote_addr", "timestr", "request", "step",
                    "staylong", "referal", "useragent", "bytes_send", "status")
PAGE_VIEW = T.StructType([
    T.StructField(name, T.IntegerType() if name == "step" else T.StringType())
    for name in PAGE_VIEW_FIELDS
])

# Lines of plain-text files as a text reader returns them.
TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

SITE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("published_ts", T.TimestampType()),
])

IP_RANGES = T.StructType([
    T.StructField("range_id", T.LongType()),
    T.StructField("ip_from", T.LongType()),
    T.StructField("ip_to", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
])

VISITOR_REVIEWS = T.StructType([
    T.StructField("remote_addr", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_ts", T.TimestampType()),
    T.StructField("note", T.StringType()),
])


def same_fields(actual: T.StructType, expected: T.StructType) -> bool:
    """True when names, order and types agree; nullability is ignored."""
    return [(f.name, f.dataType) for f in actual.fields] == \
           [(f.name, f.dataType) for f in expected.fields]
