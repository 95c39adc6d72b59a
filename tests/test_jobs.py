import os

from hitcount.jobs import build_page_views, parse_access_log, word_count
from hitcount.plans import core, ingest, text
from hitcount.plans.inputs import PAGE_VIEWS_SQL
from tests.conftest import duck, rows_of, sql_rows


def test_parse_job_twice_gives_same_table(spark, odd_dir, tmp_path):
    out = str(tmp_path / "parsed")
    src = os.path.join(odd_dir, "access_log.parquet")
    parse_access_log.run(spark, src, out)
    parse_access_log.run(spark, src, out)
    got = parse_access_log.read_hits(spark, out)
    assert rows_of(got) == sql_rows(duck(odd_dir), ingest.PARSED_HITS_SQL)
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.where("reason is null").count() == 0
    assert set(os.listdir(f"{out}/hits")) >= {"_SUCCESS"}


def test_page_view_job(spark, odd_dir, tmp_path):
    out = str(tmp_path / "pv")
    build_page_views.main(["--input", os.path.join(odd_dir, "access_log.parquet"), "--output", out])
    from hitcount.sources.storage import read_page_views
    assert rows_of(read_page_views(spark, out)) == sql_rows(duck(odd_dir), PAGE_VIEWS_SQL)
    assert rows_of(core.stored_page_views(spark, odd_dir)) == sql_rows(duck(odd_dir), PAGE_VIEWS_SQL)


def test_word_count_job_on_text_files(spark, tmp_path):
    src = tmp_path / "texts"
    src.mkdir()
    (src / "a.txt").write_text("red fish\r\nblue  fish\n", encoding="utf-8")
    (src / "b.txt").write_text("\tFish été\n\n", encoding="utf-8")
    out = str(tmp_path / "totals")
    word_count.run(spark, str(src), out)
    got = {r.word: r.total for r in spark.read.parquet(out).collect()}
    assert got == {"red": 1, "fish": 2, "blue": 1, "Fish": 1, "été": 1}


def test_word_count_job_on_table(spark, odd_dir, tmp_path):
    out = str(tmp_path / "totals")
    word_count.run(spark, os.path.join(odd_dir, "text_lines.parquet"), out)
    assert rows_of(spark.read.parquet(out)) == sql_rows(duck(odd_dir), text.WORD_COUNT_TEXT_FILES_SQL)


def test_incremental_load_survives_stops(spark, odd_dir, tmp_path):
    from hitcount.jobs import incremental_load as job
    src = os.path.join(odd_dir, "access_log.parquet")
    out = str(tmp_path / "wh")
    assert job.run(spark, src, out, batch_hours=48, max_batches=2) == 2
    # A batch written but never committed, as after a crash, is written again on restart.
    last, pos = job.committed(spark, out)
    import datetime as dt
    lines = spark.read.parquet(src)
    job.process_batch(spark, lines, out, last + 1, pos, pos + dt.timedelta(hours=48))
    job.run(spark, src, out, batch_hours=48)
    assert job.run(spark, src, out, batch_hours=48) == 0
    got = rows_of(job.read_loaded_hits(spark, out))
    assert got == sql_rows(duck(odd_dir), ingest.PARSED_HITS_SQL)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() == bad.select("server", "file_name", "line").distinct().count()


def test_report_runner(spark, odd_dir, tmp_path):
    from hitcount.jobs import report
    from hitcount.plans import traffic
    out = str(tmp_path / "top")
    report.main(["top-pages", "--data", odd_dir, "--output", out])
    assert rows_of(spark.read.parquet(out)) == sql_rows(duck(odd_dir), traffic.TOP_PAGES_SQL)
    import pytest
    with pytest.raises(KeyError):
        report.run(spark, "nope", odd_dir, str(tmp_path / "x"))
