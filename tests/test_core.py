import pytest
from pyspark.sql import functions as F

from hitcount.operators.keyed_sum import sum_by_key
from hitcount.plans import core
from hitcount.sources import storage
from hitcount.schemas import PAGE_VIEW
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (core.line_numbers_by_return_flag, core.SUM_BY_KEY_SQL),
    (core.line_numbers_by_return_flag_int32, core.SUM_BY_KEY_INT32_WRAP_SQL),
    (core.page_views_from_events, core.PAGE_VIEWS_FROM_EVENTS_SQL),
    (core.hits_mapped_to_page_views, core.TO_PAGE_VIEWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_core_queries_match_sql(spark, data_root, folder, query, sql):
    d = f"{data_root}/{folder}"
    assert rows_of(query(spark, d)) == sql_rows(duck(d), sql)


def test_events_counts(spark, small_dir):
    pv = core.page_views_from_events(spark, small_dir)
    assert pv.count() == 1000
    assert pv.select("session").distinct().count() == 946


def test_sum_by_key_rules(spark):
    rows = [("a", 1), ("a", 1), ("a", 3), ("A", 7), ("a ", 2), ("", 4), ("zero", 5), ("zero", -5),
            ("high", 2147483647), ("high", 1), ("low", -2147483648), ("low", -1),
            (None, 9), ("a", None), ("only-null", None)]
    df = spark.createDataFrame(rows, "key string, value int")
    exact = {r.key: r.total for r in sum_by_key(df).collect()}
    wrapped = {r.key: r.total for r in sum_by_key(df, wrap_int32_total=True).collect()}
    assert exact == {"a": 5, "A": 7, "a ": 2, "": 4, "zero": 0, "high": 2147483648, "low": -2147483649}
    assert wrapped == {"a": 5, "A": 7, "a ": 2, "": 4, "zero": 0, "high": -2147483648, "low": 2147483647}
    assert sum_by_key(df.limit(0)).count() == 0
    assert sum(exact.values()) == df.where("key is not null and value is not null") \
        .agg(F.sum("value")).first()[0]
    again = {r.key: r.total for r in sum_by_key(df.repartition(5)).collect()}
    assert again == exact


def test_round_trip_and_refusals(spark, tmp_path):
    # Made-up page views with tabs, newlines, padding, accents and a 70,000-character request.
    rows = [
        ("s1", "10.0.0.1", "2024-01-01 10:00:00", "/home", 1, "40", "-", "agent-a", "512", "200"),
        ("s1", "10.0.0.1", "2024-01-01 10:00:00", "/home", 1, "40", "-", "agent-a", "512", "200"),
        ("s2", "", "not a time", "/a\tb\nc", -1, "007", " padded ", "été", "-", "ok"),
        ("s4", "x", "t", "/" + "é" * 70000, 2, "", "", "", "", ""),
    ]
    df = spark.createDataFrame(rows, PAGE_VIEW)
    path = str(tmp_path / "pv")
    storage.write_page_views(df, path)
    back = storage.read_page_views(spark, path)
    assert back.schema.simpleString() == PAGE_VIEW.simpleString()
    assert rows_of(back) == rows_of(df)
    with pytest.raises(FileExistsError):
        storage.write_page_views(df, path)
    bad = spark.createDataFrame(rows + [("s3", "10.0.0.3", "t", "/cart", 0, "5", None, None, "0", "404")],
                                PAGE_VIEW)
    other = str(tmp_path / "pv2")
    with pytest.raises(Exception):
        storage.write_page_views(bad, other)
    assert not storage.path_exists(spark, other)
    with pytest.raises(Exception):
        storage.write_page_views(bad, path, mode="overwrite")
    assert rows_of(storage.read_page_views(spark, path)) == rows_of(df)
    wrong = str(tmp_path / "wrong")
    df.select("step", "session").write.parquet(wrong)
    with pytest.raises(ValueError):
        storage.read_page_views(spark, wrong)
