import datetime as dt
import os
import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitcount.functions.times import MICROS_PER_SECOND, epoch_micros
from hitcount.operators.page_views import build_page_views
from hitcount.operators.sessions import DEFAULT_GAP_SECONDS, sessionize
from hitcount.plans import inputs
from tests.conftest import rows_of


def sessionize_simple(hits: DataFrame, visitor: str = "remote_addr", ts: str = "ts",
                      hit_id: str = "hit_id", gap_seconds: int = DEFAULT_GAP_SECONDS,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """The same labels from one window per visitor: the brute-force statement of the rules."""
    gap_us = int(gap_seconds) * MICROS_PER_SECOND
    us = epoch_micros(ts, hits.schema[ts].dataType)
    h = hits.where(F.col(visitor).isNotNull() & F.col(ts).isNotNull()).withColumn("_us", us)
    w = Window.partitionBy(visitor).orderBy("_us", hit_id)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("_us").over(w)
    h = h.withColumn("_new", F.when(prev.isNull() | (F.col("_us") - prev > gap_us), F.col(hit_id)))
    h = h.withColumn("_sid", F.last("_new", ignorenulls=True).over(upto))
    ws = Window.partitionBy(visitor, "_sid").orderBy("_us", hit_id)
    nxt = F.lead("_us").over(ws)
    out = h.withColumns({
        "session": F.concat(F.col(visitor), F.lit("#"), F.col("_sid").cast("string")),
        "step": F.row_number().over(ws).cast("int"),
        "stay_seconds": F.floor((nxt - F.col("_us")) / F.lit(MICROS_PER_SECOND)).cast("bigint"),
    })
    for c in carry:
        out = out.withColumn(f"next_{c}", F.lead(c).over(ws))
    keep = [c for c in hits.columns] + ["session", "step", "stay_seconds"] + [f"next_{c}" for c in carry]
    return out.select(*keep)


HIT_SCHEMA = ("hit_id long, remote_addr string, ts timestamp_ntz, target string, referal string, "
              "useragent string, bytes_send long, status int")


def _hits(spark):
    # Made-up hits covering unsorted input, sub-second stays, tied times, a gap of
    # exactly 30 minutes, one a microsecond longer, midnight, and dropped rows.
    t = dt.datetime
    rows = [
        (3, "10.0.0.1", t(2024, 1, 1, 10, 0, 1, 100000), "/c", "-", "ua", 10, 200),
        (1, "10.0.0.1", t(2024, 1, 1, 10, 0, 0, 900000), "/a", "-", "ua", 10, 200),
        (2, "10.0.0.1", t(2024, 1, 1, 10, 0, 1, 100000), "/b", "-", "ua", 10, 200),
        (4, "10.0.0.1", t(2024, 1, 1, 10, 30, 1, 100000), "/d", "-", "ua", 10, 200),
        (5, "10.0.0.1", t(2024, 1, 1, 11, 0, 1, 100001), "/e", "-", "ua", 10, 200),
        (6, "10.0.0.2", t(2024, 1, 1, 23, 59, 30), "/f", "-", "ua", 10, 200),
        (7, "10.0.0.2", t(2024, 1, 2, 0, 0, 15), "/g", "-", "ua", None, 500),
        (8, None, t(2024, 1, 1, 10, 0, 0), "/h", "-", "ua", 10, 200),
        (9, "10.0.0.2", None, "/i", "-", "ua", 10, 200),
    ]
    return spark.createDataFrame(rows, HIT_SCHEMA)


def test_page_views_of_made_up_hits(spark):
    pv = build_page_views(_hits(spark))
    got = sorted((r.session, r.timestr, r.request, r.step, r.staylong) for r in pv.collect())
    assert got == sorted([
        ("10.0.0.1#1", "2024-01-01 10:00:00", "/a", 1, "0"),
        ("10.0.0.1#1", "2024-01-01 10:00:01", "/b", 2, "0"),
        ("10.0.0.1#1", "2024-01-01 10:00:01", "/c", 3, "1800"),
        ("10.0.0.1#1", "2024-01-01 10:30:01", "/d", 4, "-"),
        ("10.0.0.1#5", "2024-01-01 11:00:01", "/e", 1, "-"),
        ("10.0.0.2#6", "2024-01-01 23:59:30", "/f", 1, "45"),
        ("10.0.0.2#6", "2024-01-02 00:00:15", "/g", 2, "-"),
    ])
    assert [f.name for f in pv.schema.fields] == ["session", "remote_addr", "timestr", "request", "step",
                                                  "staylong", "referal", "useragent", "bytes_send", "status"]
    assert pv.where("session = '10.0.0.2#6' and step = 2").first().bytes_send == "-"


@pytest.mark.parametrize("bucket", [1, 7, 600, 3600, 86400 * 40])
def test_bucketed_matches_one_window(spark, bucket):
    hits = _hits(spark)
    cols = ["hit_id", "session", "step", "stay_seconds", "next_target"]
    a = sessionize(hits, bucket_seconds=bucket, carry=("target",)).select(*cols)
    b = sessionize_simple(hits, carry=("target",)).select(*cols)
    assert rows_of(a) == rows_of(b)


@pytest.mark.parametrize("folder,bucket", [("sf0.001", 3600), ("sf0.001", 300), ("odd", 900)])
def test_bucketed_matches_one_window_on_log(spark, data_root, folder, bucket):
    hits = inputs.hits(spark, os.path.join(data_root, folder))
    cols = ["hit_id", "session", "step", "stay_seconds", "next_target"]
    a = sessionize(hits, bucket_seconds=bucket, carry=("target",)).select(*cols)
    b = sessionize_simple(hits, carry=("target",)).select(*cols)
    assert rows_of(a) == rows_of(b)


def test_bytes_stay_as_logged(spark):
    """The log lines are made up for the test."""
    from hitcount.operators.ingest import hits_as_logged
    sizes = ["007", "12345678901234567890", "-", "15"]
    rows = [(i, "web-01", "f", dt.datetime(2024, 3, 1), f'10.0.0.{i} - - [01/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 {n} "-" "x"')
            for i, n in enumerate(sizes)]
    lines = spark.createDataFrame(rows, "line_id long, server string, file_name string, ingest_ts timestamp, line string")
    found = build_page_views(hits_as_logged(lines)).select("remote_addr", "bytes_send").collect()
    assert dict(map(tuple, found)) == {f"10.0.0.{i}": n for i, n in enumerate(sizes)}


def test_steps_are_one_to_n(spark, small_dir):
    v = sessionize(inputs.hits(spark, small_dir), bucket_seconds=600)
    per = v.groupBy("session").agg(F.count("*").alias("n"), F.min("step").alias("lo"),
                                   F.max("step").alias("hi"), F.countDistinct("step").alias("d"))
    assert per.where("lo != 1 or hi != n or d != n").count() == 0
    assert v.where("stay_seconds < 0 or stay_seconds > 1800").count() == 0


def test_step_and_stay_wrappers(spark):
    from hitcount.operators.sessions import number_steps, time_on_page
    hits = _hits(spark)
    full = sessionize(hits)
    assert rows_of(number_steps(hits).select("hit_id", "session", "step")) == \
        rows_of(full.select("hit_id", "session", "step"))
    assert rows_of(time_on_page(hits).select("hit_id", "stay_seconds")) == \
        rows_of(full.select("hit_id", "stay_seconds"))


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_hits_are_shuffled_once(spark, small_dir, threshold):
    """Whether the buckets are broadcast or not, only one exchange carries whole hits."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": threshold, "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    labelled = sessionize(inputs.hits(spark, small_dir))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = labelled._jdf.queryExecution().explainString(mode)
    for key, value in before.items():
        spark.conf.set(key, value)
    shuffled = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert sum("useragent#" in columns for columns in shuffled) == 1
