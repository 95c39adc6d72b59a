import datetime as dt
import os

import pytest

from hitcount.streaming import visits, words


def _write(spark, folder, name, rows, mtime):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, "remote_addr string, ts timestamp").coalesce(1).write.parquet("file:" + path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (mtime, mtime))


@pytest.mark.parametrize("merge_early", ["true", "false"])
def test_visits_are_emitted_once_when_closed(spark, tmp_path, merge_early):
    src = str(tmp_path / "src")
    os.makedirs(src)
    t0 = dt.datetime(2024, 3, 1, 10, 0, 0)
    s = dt.timedelta(seconds=1)
    later = t0 + dt.timedelta(days=5)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    setting = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    spark.conf.set(setting, merge_early)

    def run():
        stream = (spark.readStream.schema("remote_addr string, ts timestamp").option("maxFilesPerTrigger", 1)
                  .parquet(f"file:{src}/*").withWatermark("ts", "73 hours"))
        visits.start_visit_counts(stream, out, ck).awaitTermination()

    def rows(df):
        return sorted((r.remote_addr, r.visit_start, r.visit_end, r.hits) for r in df.collect())

    # Made-up hits: two visits 3,000 s apart, then a late hit between them that joins
    # both; gaps of exactly 1,800 s, which continue a visit, and of 1,801 s, which don't.
    _write(spark, src, "a", [("10.0.0.1", t0), ("10.0.0.1", t0 + 3000 * s), ("10.0.0.2", t0), ("10.0.0.3", t0)], 1_000_000)
    run()
    assert rows(visits.read_visits(spark, out)) == []
    _write(spark, src, "b", [("10.0.0.1", t0 + 1500 * s), ("10.0.0.2", t0 + 1800 * s), ("10.0.0.3", t0 + 1801 * s)],
           2_000_000)
    run()
    first = [("10.0.0.1", t0, t0 + 3000 * s, 3), ("10.0.0.2", t0, t0 + 1800 * s, 2), ("10.0.0.3", t0, t0, 1),
             ("10.0.0.3", t0 + 1801 * s, t0 + 1801 * s, 1)]
    assert rows(visits.read_open_visits(spark, ck)) == first
    _write(spark, src, "c", [("10.0.0.1", later)], 3_000_000)
    run()
    run()
    spark.conf.unset(setting)
    assert rows(visits.read_visits(spark, out)) == first
    assert rows(visits.read_open_visits(spark, ck)) == [("10.0.0.1", later, later, 1)]


def test_word_totals_resume_from_checkpoint(spark, tmp_path):
    src = str(tmp_path / "lines")
    os.makedirs(src)
    schema = "line_id long, line string"

    def put(name, rows, mtime):
        p = os.path.join(src, name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet("file:" + p)
        for f in os.listdir(p):
            os.utime(os.path.join(p, f), (mtime, mtime))

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"file:{src}/*")
        words.start_word_totals(stream, out, ck).awaitTermination()

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    put("a", [(1, "red fish"), (2, "blue  fish")], 1_000_000)
    run()
    put("b", [(3, "red\tred"), (4, "")], 2_000_000)
    run()
    run()
    os.makedirs(os.path.join(out, "totals-999999999999-stopped"))  # as a write that was cut off leaves it
    got = {r.word: r.total for r in words.read_word_totals(spark, out).collect()}
    assert got == {"red": 3, "fish": 2, "blue": 1}


def test_page_views_emitted_once_closed(spark, tmp_path):
    from hitcount.operators.ingest import hits_from_log
    from hitcount.operators.page_views import build_page_views
    from hitcount.streaming import page_views
    from tests.conftest import rows_of

    src = str(tmp_path / "src")
    os.makedirs(src)
    schema = "line_id long, server string, file_name string, ingest_ts timestamp, line string"

    def line(addr, day, hms, path):
        # Made-up access-log line.
        return (f'{addr} - - [{day:02d}/Mar/2024:{hms} +0000] "GET {path} HTTP/1.1" 200 10 '
                f'"-" "Mozilla/5.0"')

    first = [(1, "web-01", "f1", dt.datetime(2024, 3, 1, 10, 5), line("10.0.0.1", 1, "10:00:00", "/a")),
             (2, "web-01", "f1", dt.datetime(2024, 3, 1, 10, 6), line("10.0.0.1", 1, "10:10:00", "/b")),
             (3, "web-01", "f1", dt.datetime(2024, 3, 1, 10, 7), line("10.0.0.2", 1, "10:00:00", "/c"))]
    second = [(4, "web-01", "f2", dt.datetime(2024, 3, 5, 12, 0), line("10.0.0.1", 5, "11:00:00", "/d")),
              (5, "web-01", "f1", dt.datetime(2024, 3, 5, 12, 1), line("10.0.0.1", 1, "10:10:00", "/b"))]
    for name, rows, mtime in (("a", first, 1_000_000), ("b", second, 2_000_000)):
        p = os.path.join(src, name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet("file:" + p)
        for f in os.listdir(p):
            os.utime(os.path.join(p, f), (mtime, mtime))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"file:{src}/*")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    page_views.start_page_views(stream, out, ck).awaitTermination()
    before = {(r.session, r.step) for r in page_views.read_page_views(spark, out).collect()}
    # The March 1 visits closed once the March 5 hit moved the watermark; the March 5 one is open.
    assert before == {("10.0.0.1#1", 1), ("10.0.0.1#1", 2), ("10.0.0.2#3", 1)}
    page_views.flush(spark, out)
    page_views.flush(spark, out)
    with pytest.raises(RuntimeError, match="has ended"):
        page_views.start_page_views(stream, out, ck)
    all_lines = spark.createDataFrame(first + second, schema)
    assert rows_of(page_views.read_page_views(spark, out)) == rows_of(build_page_views(hits_from_log(all_lines)))


def test_window_counts_and_stream_parse(spark, tmp_path):
    from hitcount.streaming import logs

    src = str(tmp_path / "src")
    os.makedirs(src)
    schema = "line_id long, server string, file_name string, ingest_ts timestamp, line string"

    def line(addr, hms, path):
        # Made-up access-log line.
        return f'{addr} - - [01/Mar/2024:{hms} +0000] "GET {path} HTTP/1.1" 200 10 "-" "Mozilla/5.0"'

    first = [(1, "w", "f", dt.datetime(2024, 3, 1, 10, 1), line("10.0.0.1", "10:00:10", "/a")),
             (2, "w", "f", dt.datetime(2024, 3, 1, 10, 1), line("10.0.0.2", "10:00:50", "/b")),
             (3, "w", "f", dt.datetime(2024, 3, 1, 10, 2), line("10.0.0.1", "10:01:00", "/s.css")),
             (4, "w", "f", dt.datetime(2024, 3, 1, 10, 3), "garbage")]
    # Shipped again later, plus a hit arriving two days late.
    second = [(5, "w", "f", dt.datetime(2024, 3, 1, 12, 0), line("10.0.0.1", "10:00:10", "/a")),
              (6, "w", "f", dt.datetime(2024, 3, 3, 9, 0), line("10.0.0.3", "10:00:30", "/c"))]
    for name, rows, mtime in (("a", first, 1_000_000), ("b", second, 2_000_000)):
        p = os.path.join(src, name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet("file:" + p)
        for f in os.listdir(p):
            os.utime(os.path.join(p, f), (mtime, mtime))

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"file:{src}/*")

    out, ck = str(tmp_path / "pv"), str(tmp_path / "pvck")
    logs.start_windowed_visitor_counts(logs.parsed_page_hit_stream(stream()), out, ck, "1 minute") \
        .awaitTermination()
    got = sorted((r.window_start.strftime("%H:%M"), r.hits, r.visitors)
                 for r in logs.read_window_counts(spark, out, ck).collect())
    assert got == [("10:00", 3, 3)]

    out2, ck2 = str(tmp_path / "hits"), str(tmp_path / "hitsck")
    logs.start_log_parse(stream(), out2, ck2).awaitTermination()
    assert sorted(r.hit_id for r in logs.read_stream_hits(spark, out2).collect()) == [1, 2, 3, 6]


def test_a_clock_ahead_loses_no_hits(spark, tmp_path):
    """Made-up lines in three files; one in the first is dated twenty days after its arrival."""
    from hitcount.operators.ingest import hits_from_log
    from hitcount.operators.page_views import build_page_views, page_hits
    from hitcount.streaming import logs, page_views
    from pyspark.sql import functions as F
    from tests.conftest import rows_of

    schema = "line_id long, server string, file_name string, ingest_ts timestamp, line string"
    told = [(1, 1, 10), (1, 1, 20), (1, 21, 20), (2, 1, 30), (2, 2, 5), (3, 2, 10), (3, 4, 1), (3, 21, 30), (3, 3, 50)]
    rows = [(i, "w", "f", dt.datetime(2024, 3, {1: 1, 2: 3, 3: 5}[part], 12, i),
             f'10.0.0.{minute % 3} - - [{day:02d}/Mar/2024:11:{minute:02d}:00 +0000] "GET /p{i} HTTP/1.1" 200 10 "-" "Mozilla/5.0"')
            for i, (part, day, minute) in enumerate(told)]
    # Each file repeats an earlier line, as a second shipment would.
    rows += [(100, "w", "f", dt.datetime(2024, 3, 3, 13), rows[2][4]), (101, "w", "f", dt.datetime(2024, 3, 5, 13), rows[4][4])]
    src = str(tmp_path / "src")
    for part, day in ((1, 1), (2, 3), (3, 5)):
        path = os.path.join(src, str(part))
        own = [r for r in rows if r[3].day == day]
        spark.createDataFrame(own, schema).coalesce(1).write.parquet("file:" + path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (part * 1_000_000, part * 1_000_000))

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"file:{src}/*")

    hits = hits_from_log(spark.createDataFrame(rows, schema))
    out = [str(tmp_path / f"out{i}") for i in range(8)]
    logs.start_windowed_visitor_counts(logs.parsed_page_hit_stream(stream(), "72 hours"), out[0], out[1], "10 minutes", "5 minutes").awaitTermination()
    expected = page_hits(hits).groupBy(F.window("ts", "10 minutes", "5 minutes").alias("w")).agg(
        F.count("*").alias("hits"), F.countDistinct("remote_addr").alias("visitors"))
    assert rows_of(logs.read_window_counts(spark, out[0], out[1])) == rows_of(expected.select("w.start", "w.end", "hits", "visitors"))

    visits.start_visit_counts(logs.all_hit_stream(stream(), "72 hours"), out[2], out[3]).awaitTermination()
    expected = hits.groupBy("remote_addr", F.session_window("ts", "1800 seconds 1 microsecond")).agg(
        F.min("ts").alias("a"), F.max("ts").alias("b"), F.count("*").alias("n"))
    assert rows_of(visits.read_all_visits(spark, out[2], out[3])) == rows_of(expected.select("remote_addr", "a", "b", "n"))

    page_views.start_page_views(stream(), out[4], out[5], lateness_seconds=72 * 3600).awaitTermination()
    assert 0 < page_views.read_page_views(spark, out[4]).count() < len(told)
    page_views.flush(spark, out[4])
    assert rows_of(page_views.read_page_views(spark, out[4])) == rows_of(build_page_views(hits))


def test_alerts_are_raised_early_and_survive_a_restart(spark, tmp_path):
    """Made-up page hits of a fast address around a full hour, told in three parts that arrive out of order."""
    import random

    from hitcount.streaming import alerts

    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    os.makedirs(src)
    t0, s = dt.datetime(2024, 3, 1, 10, 58), dt.timedelta(seconds=1)
    rng = random.Random(5)
    offsets = [rng.choice((rng.randrange(90), rng.randrange(60, 300), rng.randrange(5000))) for _ in range(150)]
    hits = [("10.0.0.1", t0 + o * s) for o in offsets] + [("10.0.0.2", t0 + 15 * i * s) for i in range(40)]
    hits += [("10.0.0.3", t0 + dt.timedelta(days=20))] * 5 + [(None, t0)] * 9
    rng.shuffle(hits)

    def expected(known):
        found = set()
        for address in ("10.0.0.1", "10.0.0.2", "10.0.0.3"):
            times = sorted(t for a, t in known if a == address)
            fast = [(t, pace) for t in times if (pace := sum(t - 60 * s < u <= t for u in times)) >= 5]
            runs = []
            for t, pace in fast:
                if not runs or t - runs[-1][-1][0] > 600 * s:
                    runs.append([])
                runs[-1].append((t, pace))
            found |= {(address, r[0][0], r[-1][0], len(r), max(p for _, p in r)) for r in runs}
        return found

    for part in range(3):
        _write(spark, src, str(part), hits[part::3], (part + 1) * 1_000_000)
        stream = (spark.readStream.schema("remote_addr string, ts timestamp").option("maxFilesPerTrigger", 1)
                  .parquet(f"file:{src}/*").withWatermark("ts", "73 days"))
        alerts.start_alerts(stream, out, ck).awaitTermination()
        known = [h for p in range(part + 1) for h in hits[p::3]]
        assert {tuple(r) for r in alerts.read_alerts(spark, out).collect()} == expected(known)
    assert len(expected(hits)) >= 2


def test_alert_state_has_few_rows_however_many_addresses(spark, tmp_path):
    """Made-up hits of 300 addresses within an hour; every hundredth is fast."""
    from hitcount.streaming import alerts

    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    os.makedirs(src)
    t0 = dt.datetime(2024, 3, 1, 10)
    _write(spark, src, "a", [(f"10.0.0.{a}", t0 + dt.timedelta(seconds=s)) for a in range(300)
                             for s in range(6 if a % 100 == 0 else 2)], 1_000_000)
    stream = spark.readStream.schema("remote_addr string, ts timestamp").parquet(f"file:{src}/*").withWatermark("ts", "73 hours")
    alerts.start_alerts(stream, out, ck).awaitTermination()
    assert spark.read.format("statestore").load(ck).count() <= alerts.ADDRESS_GROUPS
    assert sorted((r.remote_addr, r.fast_hits, r.peak_pace) for r in alerts.read_alerts(spark, out).collect()) == [
        (f"10.0.0.{a}", 2, 6) for a in (0, 100, 200)]


def _put_log(spark, folder, told):
    """Made-up log lines of (address, minute, path), arriving a minute after their time."""
    rows = [(i, "w", "f", dt.datetime(2024, 3, 1, 10, minute + 1),
             f'{address} - - [01/Mar/2024:10:{minute:02d}:00 +0000] "GET {path} HTTP/1.1" 200 10 "-" "Mozilla/5.0"')
            for i, (address, minute, path) in enumerate(told)]
    schema = "line_id long, server string, file_name string, ingest_ts timestamp, line string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"file:{folder}")
    return spark.readStream.schema(schema).parquet(f"file:{folder}")


def test_visit_state_is_kept_on_disk(spark, tmp_path):
    from hitcount.streaming import logs

    lines = _put_log(spark, str(tmp_path / "src"), [("10.0.0.1", 1, "/a"), ("10.0.0.1", 1, "/a"), ("10.0.0.1", 9, "/b.css")])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    visits.start_visit_counts(logs.all_hit_stream(lines), out, ck).awaitTermination()
    with open(os.path.join(ck, "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert [r.hits for r in visits.read_all_visits(spark, out, ck).collect()] == [2]


def test_state_against_copies_is_small_and_on_disk(spark, tmp_path):
    from hitcount.streaming import logs

    told = [("10.0.0.1", 1, "/a"), ("10.0.0.1", 1, "/a"), ("10.0.0.1", 1, "/a.css"), ("10.0.0.2", 2, "/" + "b" * 5000)]
    lines = _put_log(spark, str(tmp_path / "src"), told)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    for name, hits, kept in (("pages", logs.parsed_page_hit_stream(lines), 2), ("all", logs.all_hit_stream(lines), 3)):
        out, ck = str(tmp_path / name), str(tmp_path / f"{name}-ck")
        logs.start_windowed_visitor_counts(hits, out, ck, "1 minute").awaitTermination()
        assert spark.conf.get(provider) == before
        with open(os.path.join(ck, "offsets", "0")) as offsets:
            assert "RocksDBStateStoreProvider" in offsets.read()
        state = spark.read.format("statestore").option("operatorId", 1).load(ck).select("key.*").collect()
        assert [len(r.line_digest) for r in state] == [32] * kept
        assert sum(r.hits for r in logs.read_window_counts(spark, out, ck).collect()) == kept


def test_each_micro_batch_finds_its_visits_once(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from hitcount.streaming import page_views

    labelled, sessionize = spark.sparkContext.accumulator(0), page_views.sessionize

    def count(session):
        labelled.add(1)
        return session

    counted = F.udf(count).asNondeterministic()
    monkeypatch.setattr(page_views, "sessionize", lambda hits: sessionize(hits).withColumn("session", counted("session")))
    lines = _put_log(spark, str(tmp_path / "src"), [(f"10.0.0.{i % 3}", i, "/a") for i in range(12)])
    page_views.start_page_views(lines, str(tmp_path / "out"), str(tmp_path / "ck"), lateness_seconds=0).awaitTermination()
    assert labelled.value == 12
