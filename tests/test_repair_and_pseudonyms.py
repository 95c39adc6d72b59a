"""Repairing stored page views, and copies of them for others."""

import hashlib
import hmac

import pytest

from hitcount.operators.pseudonyms import keyed_hash, pseudonymize_page_views
from hitcount.operators.repair import repair_page_views
from hitcount.plans import history
from hitcount.schemas import PAGE_VIEW
from tests.conftest import duck, rows_of, sql_rows

# Made-up page views of one visit, with deliberately damaged fields.
DAMAGED = [
    ("s", None, "2024-02-07 10:00:01", "/b", 0, "007", None, "a", "1", "200"),
    ("s", "10.0.0.2", "2024-02-07 10:00:01", "/a?q=1", 5, "x", "https://a.example/?k=v", "a", "1", "200"),
    ("s", "10.0.0.1", "2024-02-07 11:30:00", "/c", 1, "", "-", None, None, None),
    ("s", "10.0.0.1", "2024-02-07 11:30:00", "/c", 1, "", "-", None, None, None),
    ("s", "10.0.0.3", "2024-02-30 10:00:00", "/c", 1, "", "-", "a", "1", "200"),
    ("s", "10.0.0.3", None, "/c", 1, "", "-", "a", "1", "200"),
    ("t", None, "2024-02-07 10:00:01", None, 3, None, None, None, None, None),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repaired_history_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert rows_of(history.repaired_history(spark, d)) == sql_rows(duck(d), history.REPAIRED_HISTORY_SQL)


def test_repair(spark):
    repaired, unusable = repair_page_views(spark.createDataFrame(DAMAGED, PAGE_VIEW))
    assert rows_of(repaired) == [
        ("s", "10.0.0.1", "2024-02-07 10:00:01", "/b", 2, "5399", "-", "a", "1", "200"),
        ("s", "10.0.0.1", "2024-02-07 11:30:00", "/c", 3, "-", "-", "-", "-", "-"),
        ("s", "10.0.0.2", "2024-02-07 10:00:01", "/a?q=1", 1, "0", "https://a.example/?k=v", "a", "1", "200"),
        ("t", "-", "2024-02-07 10:00:01", "-", 1, "-", "-", "-", "-", "-")]
    assert unusable.count() == 2
    again, none = repair_page_views(repaired)
    assert rows_of(again) == rows_of(repaired) and none.isEmpty()


def test_pseudonyms(spark):
    key = b"made up for this test"
    rows = spark.createDataFrame(DAMAGED, PAGE_VIEW)
    copy = pseudonymize_page_views(rows, key)

    def hidden(value):
        return None if value is None else hmac.new(key, value.encode(), hashlib.sha256).hexdigest()

    expected = [(hidden(s), hidden(a), t, r and r.split("?")[0], n, stay, ref and ref.split("?")[0], *rest)
                for s, a, t, r, n, stay, ref, *rest in DAMAGED]
    assert rows_of(copy) == sorted(expected, key=repr)
    assert copy.schema == PAGE_VIEW
    plan = copy._jdf.queryExecution().toString()
    assert key.decode() not in plan and key.hex() not in plan
    with pytest.raises(ValueError):
        keyed_hash(b"")


def test_pseudonymized_history_keeps_counts(spark, odd_dir):
    def counts(views):
        return views.selectExpr("count(*)", "count(distinct remote_addr)", "count(distinct session)").first()
    assert counts(history.pseudonymized_history(spark, odd_dir)) == counts(history.merged_history(spark, odd_dir))
