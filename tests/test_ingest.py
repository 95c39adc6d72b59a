import os

import pytest
from pyspark.sql import functions as F

from hitcount.operators.ingest import parse_access_log, parse_lines
from hitcount.plans import ingest
from tests.conftest import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parsed_hits_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = rows_of(ingest.parsed_hits(spark, d))
    want = sql_rows(duck(d), ingest.PARSED_HITS_SQL)
    assert len(got) == len(want)
    assert got == want


def test_parse_rules_on_odd_lines(spark):
    # Made-up log lines, each testing one rule of the format.
    good = ('10.0.0.1 - alice [03/Mar/2024:12:27:02 +0800] "GET /a?q=1 HTTP/1.1" 200 - '
            '"https://x.example/" "Mozilla/5.0 (X11)"')
    rows = [
        (1, "web-01", "f", good),
        (2, "web-01", "f", good),                                  # shipped twice
        (3, "web-01", "f", good.replace("Mar", "mar")),            # month case
        (4, "web-01", "f", good.replace("03/Mar", "31/Feb")),      # not on the calendar
        (5, "web-01", "f", good.replace(" 200 ", "  200 ")),       # double space
        (6, "web-01", "f", ""),
        (7, "web-01", "f", "   \t"),
        (8, "web-02", "f", good),                                  # other server: not a copy
        (9, "web-01", "f", good.replace('"GET /a?q=1 HTTP/1.1"', '"\\x16\\x03"')),
        (10, "web-01", "f", good.replace(" - alice", " - -").replace(" - \"", " 512 \"")),
    ]
    df = spark.createDataFrame(rows, "line_id long, server string, file_name string, line string") \
              .withColumn("ingest_ts", F.lit("2024-03-05 00:00:00").cast("timestamp")) \
              .select("line_id", "server", "file_name", "ingest_ts", "line")
    hits, bad = parse_access_log(df)
    got = {r.hit_id: r for r in hits.collect()}
    assert sorted(got) == [1, 8, 10]
    h = got[1]
    assert h.remote_addr == "10.0.0.1" and h.remote_user == "alice"
    assert str(h.ts) == "2024-03-03 04:27:02"
    assert (h.method, h.target, h.protocol, h.status, h.bytes_send) == ("GET", "/a?q=1", "HTTP/1.1", 200, None)
    assert h.referal == "https://x.example/" and h.useragent == "Mozilla/5.0 (X11)"
    assert got[10].remote_user is None and got[10].bytes_send == 512
    reasons = {r.line_id: r.reason for r in bad.collect()}
    assert reasons == {3: "format", 4: "time", 5: "format", 6: "empty", 7: "empty", 9: "format"}
    assert parse_lines(df).where("reason is null").count() == 4


def test_late_lines_match_sql(spark, small_dir):
    got = rows_of(ingest.late_lines(spark, small_dir))
    assert got == sql_rows(duck(small_dir), ingest.LATE_LINES_REPORT_SQL)


def test_collection_health_matches_sql(spark, small_dir):
    got = rows_of(ingest.collection_health(spark, small_dir))
    assert got == sql_rows(duck(small_dir), ingest.LINES_PER_SERVER_HOUR_SQL)


def test_shipped_twice_matches_sql(spark, odd_dir):
    got = rows_of(ingest.shipped_twice_lines(spark, odd_dir))
    assert got == sql_rows(duck(odd_dir), ingest.DEDUPE_LOG_LINES_SQL)
