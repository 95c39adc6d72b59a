import re

import pytest
from pyspark.sql import functions as F

from hitcount.operators.words import word_count, word_index
from hitcount.plans import approx, core, text
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (text.text_word_totals, text.WORD_COUNT_TEXT_FILES_SQL),
    (text.stored_text_word_totals, text.WORD_COUNT_TEXT_FILES_SQL),
    (text.word_totals_per_file, text.WORD_COUNT_BY_FILE_SQL),
    (text.frequent_words, text.TOP_WORDS_SQL),
    (text.word_file_frequency, text.WORD_DOCUMENT_FREQUENCY_SQL),
    (core.document_word_count, text.WORD_COUNT_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_word_reports_match_sql(spark, odd_dir, query, sql):
    assert rows_of(query(spark, odd_dir)) == sql_rows(duck(odd_dir), sql)


def test_word_rule(spark):
    # Made-up lines: separators, punctuation, accents, CJK, no-break space, null.
    rows = [(1, "red fish blue fish"), (2, "  Red\tfish,\r\nfish  "), (3, "été été 数据"),
            (4, ""), (5, " \n "), (6, None), (7, "a b\x0bc\fd")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.word: r.total for r in word_count(df).collect()}
    assert got == {"red": 1, "Red": 1, "blue": 1, "fish": 3, "fish,": 1, "été": 2, "数据": 1,
                   "a b\x0bc": 1, "d": 1}


def test_distinct_words_estimate(spark, small_dir):
    exact = text.text_word_totals(spark, small_dir)
    est = text.approximate_distinct_words(spark, small_dir).first()
    n = exact.count()
    assert abs(est.distinct_words - n) <= 0.05 * n
    assert est.words == exact.agg(F.sum("total")).first()[0]


def test_heavy_pages_bounds(spark, small_dir):
    from hitcount.functions.paths import url_path
    from hitcount.plans import inputs
    p = inputs.page_hit_rows(spark, small_dir).select(url_path("target").alias("path"))
    total = p.count()
    exact = {r.path: r.n for r in p.groupBy("path").agg(F.count("*").alias("n")).collect()}
    got = {r.path: r.page_views for r in approx.heavy_pages(spark, small_dir).collect()}
    for path, n in exact.items():
        if n >= 0.01 * total:
            assert path in got
        if n < 0.005 * total:
            assert path not in got
    for path, est in got.items():
        assert abs(est - exact[path]) <= 0.005 * total


def test_stay_quantiles_ranks(spark, small_dir):
    from hitcount.functions.times import utc_date
    from hitcount.plans import inputs
    v = inputs.visits(spark, small_dir).where("stay_seconds is not null") \
        .select(utc_date("ts").alias("day"), "stay_seconds")
    by_day = {}
    for r in v.collect():
        by_day.setdefault(r.day, []).append(r.stay_seconds)
    for r in approx.stay_quantiles(spark, small_dir).collect():
        s = sorted(by_day[r.day])
        assert r.timed_views == len(s)
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in s if x < val)
            hi = sum(1 for x in s if x <= val)
            target = q * len(s)
            assert lo - 0.01 * len(s) - 1 <= target <= hi + 0.01 * len(s)


def test_approximate_visitors(spark, small_dir):
    from hitcount.functions.times import utc_date
    from hitcount.plans import inputs
    exact = {r.day: r.n for r in inputs.hits(spark, small_dir).groupBy(utc_date("ts").alias("day"))
             .agg(F.count_distinct("remote_addr").alias("n")).collect()}
    for r in approx.approximate_visitors_per_day(spark, small_dir).collect():
        assert abs(r.visitors - exact[r.day]) <= 0.05 * exact[r.day]


def test_word_index(spark):
    rows = [("f", 0, " été  a\r"), ("f", 12, "a\ta"), ("f", 12, "a\ta"), ("g", 5, "a"), ("g", 7, ""), ("g", 8, None)]
    got = word_index(spark.createDataFrame(rows, "path string, byte_offset long, line string"))
    assert rows_of(got) == [("a", "f", [8, 12, 12, 14, 14]), ("a", "g", [5]), ("été", "f", [1])]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_word_index_finds_every_word_where_it_stands(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    index = text.stored_word_index(spark, d)
    assert rows_of(index.selectExpr("path", "word", "cast(size(offsets) as long)")) == rows_of(text.word_totals_per_file(spark, d))
    found = {(r.path, at, r.word) for r in index.collect() for at in r.offsets}
    for r in spark.read.parquet(f"{d}/text_lines.parquet").collect():
        line = r.line.encode()
        at = 0
        for word in re.split(rb"[ \t\n\r\f]", line):
            assert not word or (r.path, r.byte_offset + at, word.decode()) in found
            at += len(word) + 1
