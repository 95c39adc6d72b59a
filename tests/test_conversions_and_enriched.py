"""Reports that join page views with visits, places and catalogue pages."""

import pytest

from hitcount.functions.paths import outside_host
from hitcount.operators import related
from hitcount.operators.lookups import join_lookup
from hitcount.operators.related import most_related
from hitcount.plans import conversions, enriched, navigation
from hitcount.session import shuffling_into
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (conversions.credited_orders, conversions.CREDITED_ORDERS_SQL),
    (enriched.stored_enriched_page_views, enriched.ENRICHED_PAGE_VIEWS_SQL),
    (navigation.related_pages, navigation.RELATED_PAGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reports_match_sql(spark, data_root, folder, query, sql):
    d = f"{data_root}/{folder}"
    assert rows_of(query(spark, d)) == sql_rows(duck(d), sql)


def test_long_visits_are_joined_in_parts(spark, small_dir, monkeypatch):
    monkeypatch.setattr(enriched, "VISIT_PART", 2)
    assert rows_of(enriched.enriched_page_views(spark, small_dir)) == \
        sql_rows(duck(small_dir), enriched.ENRICHED_PAGE_VIEWS_SQL)


def test_join_lookup_keeps_every_row(spark):
    rows = spark.createDataFrame([(i, "/" if i % 3 else None) for i in range(100)] + [(100, "/new")], "id long, path string")
    pages = spark.createDataFrame([("/", 7), ("/unused", 8)], "path string, page int")
    got = join_lookup(rows, pages, "path", spread_by="id").collect()
    assert sorted((r.id, r.page) for r in got) == [(i, 7 if i % 3 and i < 100 else None) for i in range(101)]


def test_most_related(spark):
    baskets = spark.createDataFrame([(["a", "b"],), (["b", "a"],), (["a", "c"],), (["a"],), (["d"],), ([],)], "items array<string>")
    got = [tuple(r) for r in most_related(baskets, "items", k=1).orderBy("item").collect()]
    assert got == [("a", 1, "b", 2, 0.5), ("b", 1, "a", 2, 0.5), ("c", 1, "a", 1, 0.25)]


def test_pairs_are_spread_by_their_number(spark, monkeypatch):
    """Made-up baskets of 12 among 60 items; each has 66 pairs."""
    baskets = spark.createDataFrame([([f"i{(b * 7 + i * (1 + b % 4)) % 60:02d}" for i in range(12)],) for b in range(60)],
                                    "items array<string>")
    whole = rows_of(most_related(baskets, "items", k=3))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    used = []
    monkeypatch.setattr(related, "PAIRS_PER_TASK", 100)
    monkeypatch.setattr(related, "shuffling_into", lambda s, n: used.append(n) or shuffling_into(s, n))
    assert rows_of(most_related(baskets, "items", k=3)) == whole
    assert used[0] > 20 and spark.conf.get("spark.sql.shuffle.partitions") == before


def test_outside_host(spark):
    rows = [("https://A.example/x",), ("https://www.shop.example/",), ("-",), ("https:///x",), (None,)]
    got = spark.createDataFrame(rows, "referal string").select(outside_host("referal")).collect()
    assert [r[0] for r in got] == ["a.example", None, None, None, None]
