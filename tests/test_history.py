import pytest
from pyspark.sql import functions as F

from hitcount.operators.page_views import (incomplete_page_views, select_page_views,
                                           update_page_views, validate_page_views)
from hitcount.plans import core, history
from hitcount.schemas import PAGE_VIEW
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (core.session_step_request, history.SELECT_PAGE_VIEWS_SQL),
    (core.direct_referal, history.UPDATE_PAGE_VIEW_REFERAL_SQL),
    (core.stored_incomplete_page_views, history.INCOMPLETE_PAGE_VIEWS_SQL),
    (core.not_found_page_views, history.READ_PAGE_VIEWS_SQL),
    (history.history_problems, history.VALIDATE_PAGE_VIEW_HISTORY_SQL),
    (history.history_visits, history.VISITS_FROM_HISTORY_SQL),
    (history.merged_history, history.MERGE_PAGE_VIEW_HISTORY_SQL),
    (history.month_over_month, history.PAGE_VIEWS_MONTH_OVER_MONTH_SQL),
    (history.new_and_returning, history.NEW_VS_RETURNING_VISITORS_SQL),
    (history.retention_sets, history.VISITOR_RETENTION_SETS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_reports_match_sql(spark, odd_dir, query, sql):
    got = rows_of(query(spark, odd_dir))
    assert got == sql_rows(duck(odd_dir), sql)


def _f3(spark):
    # Made-up stored page views: a duplicate, odd strings and missing fields.
    rows = [
        ("s1", "10.0.0.1", "2024-01-01 10:00:00", "/home", 1, "40", "-", "agent-a", "512", "200"),
        ("s1", "10.0.0.1", "2024-01-01 10:00:00", "/home", 1, "40", "-", "agent-a", "512", "200"),
        ("s2", "", "not a time", "/a\tb\nc", -1, "007", " padded ", "été", "-", "ok"),
        ("s3", "10.0.0.3", "2024-01-01 11:00:00", "/cart", 0, "5", None, None, "0", "404"),
    ]
    return spark.createDataFrame(rows, PAGE_VIEW)


def test_record_operators(spark):
    pv = _f3(spark)
    assert [tuple(r) for r in incomplete_page_views(pv).collect()] == [("s3", "referal,useragent")]
    assert select_page_views(pv, "step", "session").columns == ["step", "session"]
    with pytest.raises(ValueError):
        select_page_views(pv, "session", "nope")
    up = update_page_views(pv, referal=F.when(F.col("referal") == "-", "direct").otherwise(F.col("referal")))
    assert up.schema == pv.schema
    assert [r.referal for r in up.collect()] == ["direct", "direct", " padded ", None]
    good, bad = validate_page_views(pv)
    assert good.count() == 2
    assert sorted(r.reasons for r in bad.collect()) == ["null:referal,null:useragent,step",
                                                        "step,timestr"]


def test_merge_is_idempotent(spark, odd_dir):
    from hitcount.plans import core
    from hitcount.sources import tables
    new = core.page_views(spark, odd_dir)
    once = history.merge_page_views(tables.page_view_history(spark, odd_dir), new)
    twice = history.merge_page_views(once, new)
    assert rows_of(once) == rows_of(twice)
