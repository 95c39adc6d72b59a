import pytest

from hitcount.functions.net import ipv4_number
from hitcount.operators.ranges import lookup_ranges
from hitcount.plans import geo
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (geo.located_visitors, geo.GEOLOCATE_VISITORS_SQL),
    (geo.traffic_by_country, geo.TRAFFIC_BY_COUNTRY_SQL),
    (geo.traffic_by_section, geo.TRAFFIC_BY_SECTION_SQL),
    (geo.unvisited_pages, geo.PAGES_NEVER_VISITED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_geo_reports_match_sql(spark, data_root, folder, query, sql):
    d = f"{data_root}/{folder}"
    assert rows_of(query(spark, d)) == sql_rows(duck(d), sql)


def test_ipv4_number(spark):
    rows = [("10.0.0.1",), ("255.255.255.255",), ("256.1.1.1",), ("1.2.3",), ("::1",), ("010.1.1.1",), (None,)]
    got = [r.n for r in spark.createDataFrame(rows, "a string").select(ipv4_number("a").alias("n")).collect()]
    assert got == [167772161, 4294967295, None, None, None, 167837953, None]


def test_range_lookup_matches_brute_force(spark):
    ranges = [(1, 0, 70000, "a"), (2, 65536, 65600, "b"), (3, 200000, 200000, "c"), (4, 5, 3, "bad"),
              (5, 131072, 4294967295, "wide"), (6, 4095, 4097, "edge"), (7, 16777215, 16777216, "x")]
    nums = [0, 4, 4095, 4096, 4097, 65535, 65536, 65600, 65601, 70001, 200000, 300000,
            16777215, 16777216, 4294967295, None]
    r = spark.createDataFrame(ranges, "rid long, lo long, hi long, tag string")
    k = spark.createDataFrame([(n,) for n in nums], "n long")
    got = {row.n: (row.rid, row.tag) for row in
           lookup_ranges(k, "n", r, "lo", "hi", "rid", ("tag",)).collect()}
    for n in nums:
        hits = sorted((rid, tag) for rid, lo, hi, tag in ranges if n is not None and lo <= n <= hi)
        assert got[n] == (hits[0] if hits else (None, None))


def test_bot_traffic_by_country_match_sql(spark, small_dir, odd_dir):
    from hitcount.plans import geo as plans
    from tests.conftest import duck, rows_of, sql_rows
    for folder in (small_dir, odd_dir):
        assert rows_of(plans.bot_traffic_by_country(spark, folder)) == sql_rows(duck(folder), plans.BOT_TRAFFIC_BY_COUNTRY_SQL)
