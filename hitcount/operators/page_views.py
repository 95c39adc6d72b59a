"""The ten-field page-view record: build, map, project, update and check it.

Stored field order (names as spelled): session, remote_addr, timestr,
request, step, staylong, referal, useragent, bytes_send, status.  ``step``
is INT, all other fields are strings, and any string is accepted ('-',
'007' and '' survive unchanged).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitcount.functions.paths import is_page
from hitcount.functions.times import utc_text
from hitcount.operators.sessions import DEFAULT_BUCKET_SECONDS, DEFAULT_GAP_SECONDS, sessionize
from hitcount.schemas import PAGE_VIEW, PAGE_VIEW_FIELDS

_TYPES = {f.name: f.dataType for f in PAGE_VIEW.fields}


def to_page_views(df: DataFrame, **fields: Column | str) -> DataFrame:
    """Map columns onto the page-view record by field name, never by position.

    ``fields`` maps a page-view field to a column or column name.  Unmapped
    strings are null and an unmapped ``step`` is 0.  Values are cast to the
    field's type (strings with ``try_cast`` semantics are never needed: every
    value casts to STRING).  Columns come out in stored order.
    """
    unknown = set(fields) - set(PAGE_VIEW_FIELDS)
    if unknown:
        raise ValueError(f"not page-view fields: {sorted(unknown)}")
    cols = []
    for name in PAGE_VIEW_FIELDS:
        if name in fields:
            v = fields[name]
            v = F.col(v) if isinstance(v, str) else v
        else:
            v = F.lit(0) if name == "step" else F.lit(None)
        cols.append(v.cast(_TYPES[name]).alias(name))
    return df.select(*cols)


def _bytes_text(hits: DataFrame) -> Column:
    """The response size as logged; from the number where the log's text was not kept."""
    logged = "bytes_logged" if "bytes_logged" in hits.columns else "bytes_send"
    return F.coalesce(F.col(logged).cast("string"), F.lit("-"))


def hits_as_page_views(hits: DataFrame) -> DataFrame:
    """Hits mapped onto the record without sessionizing (session, staylong null; step 0)."""
    return to_page_views(
        hits,
        remote_addr="remote_addr",
        timestr=utc_text("ts"),
        request="target",
        referal="referal",
        useragent="useragent",
        bytes_send=_bytes_text(hits),
        status=F.lpad(F.col("status").cast("string"), 3, "0"),
    )


def page_hits(hits: DataFrame) -> DataFrame:
    """Hits whose path does not end in a static-file extension."""
    return hits.where(is_page("target"))


def sessionized_page_hits(hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                          bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Page hits with session, step, stay_seconds (and ``next_<c>`` for ``carry``)."""
    return sessionize(page_hits(hits), gap_seconds=gap_seconds, bucket_seconds=bucket_seconds,
                      carry=carry)


def page_views_from_visits(visits: DataFrame, last_stay: str = "-") -> DataFrame:
    """The record from sessionized hits: staylong is whole seconds or ``last_stay``."""
    return to_page_views(
        visits,
        session="session",
        remote_addr="remote_addr",
        timestr=utc_text("ts"),
        request="target",
        step="step",
        staylong=F.coalesce(F.col("stay_seconds").cast("string"), F.lit(last_stay)),
        referal="referal",
        useragent="useragent",
        bytes_send=_bytes_text(visits),
        status=F.lpad(F.col("status").cast("string"), 3, "0"),
    )


def build_page_views(hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS, last_stay: str = "-") -> DataFrame:
    """Page hits to page views: visits cut at idle gaps, steps and time on page."""
    return page_views_from_visits(sessionized_page_hits(hits, gap_seconds, bucket_seconds), last_stay)


def select_page_views(df: DataFrame, *fields: str) -> DataFrame:
    """Project page-view fields in the order given; unknown names fail."""
    unknown = [f for f in fields if f not in PAGE_VIEW_FIELDS]
    if unknown:
        raise ValueError(f"not page-view fields: {unknown}")
    return df.select(*fields)


def update_page_views(df: DataFrame, **fields: Column) -> DataFrame:
    """Replace page-view fields and keep the rest; order and types are kept."""
    unknown = set(fields) - set(PAGE_VIEW_FIELDS)
    if unknown:
        raise ValueError(f"not page-view fields: {sorted(unknown)}")
    return df.withColumns({k: v.cast(_TYPES[k]) for k, v in fields.items()}) \
             .select(*PAGE_VIEW_FIELDS)


def missing_fields(fields: tuple[str, ...] = PAGE_VIEW_FIELDS) -> Column:
    """Names of the null fields joined by ',' in stored order; '' when none."""
    return F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])


def incomplete_page_views(df: DataFrame) -> DataFrame:
    """Rows that cannot be stored because a field is null: session and missing_fields."""
    return (df.select("session", missing_fields().alias("missing_fields"))
              .where(F.col("missing_fields") != ""))


def is_time_text(name: str) -> Column:
    """Whether a text is a real calendar time written exactly yyyy-MM-dd HH:mm:ss; false for null."""
    well_written = F.col(name).rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    real = F.try_to_timestamp(F.col(name), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.coalesce(well_written & real, F.lit(False))


def page_view_problems(df: DataFrame) -> Column:
    """Failed checks of a stored page view, joined by ',' ('' when it passes).

    'null:<field>' for every null field in stored order; 'step' for a step
    below 1; 'timestr' for a time not written exactly yyyy-MM-dd HH:mm:ss or
    not on the calendar; 'staylong' for a value other than '-' or ASCII digits.
    """
    checks = [F.when(F.col(f).isNull(), F.lit(f"null:{f}")) for f in PAGE_VIEW_FIELDS]
    checks.append(F.when(F.col("step") < 1, F.lit("step")))
    checks.append(F.when(F.col("timestr").isNotNull() & ~is_time_text("timestr"), F.lit("timestr")))
    checks.append(F.when(F.col("staylong").isNotNull()
                         & ~((F.col("staylong") == "-") | F.col("staylong").rlike(r"^[0-9]+\z")),
                         F.lit("staylong")))
    return F.concat_ws(",", *checks)


def validate_page_views(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored page views into (passing rows, failing rows with ``reasons``)."""
    checked = df.withColumn("reasons", page_view_problems(df))
    good = checked.where(F.col("reasons") == "").select(*PAGE_VIEW_FIELDS)
    bad = checked.where(F.col("reasons") != "")
    return good, bad


def visit_table(visits: DataFrame) -> DataFrame:
    """One row per visit from sessionized page hits.

    session, remote_addr, in_time/out_time (timestr of the first and last
    step), in_page/out_page (their requests), referal of step 1 and
    page_visits.  The first row of a visit is its step 1 and the last is the
    row without a next hit, so the table is a join of those two row sets on
    session: no visit is grouped whole, however long it is.
    """
    first = visits.where(F.col("step") == 1).select(
        "session", "remote_addr", utc_text("ts").alias("in_time"),
        F.col("target").alias("in_page"), "referal")
    last = visits.where(F.col("stay_seconds").isNull()).select(
        "session", utc_text("ts").alias("out_time"), F.col("target").alias("out_page"),
        F.col("step").alias("page_visits"))
    return first.join(last, "session").select(
        "session", "remote_addr", "in_time", "out_time", "in_page", "out_page", "referal",
        F.col("page_visits").cast("int").alias("page_visits"))
