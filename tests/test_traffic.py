import urllib.parse

import pytest
from pyspark.sql import functions as F

from hitcount.functions.paths import form_decode, query_param, referrer_host
from hitcount.plans import traffic
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (traffic.traffic_by_day, traffic.DAILY_TRAFFIC_SUMMARY_SQL),
    (traffic.page_views_visitors_by_hour, traffic.PV_UV_BY_HOUR_SQL),
    (traffic.most_viewed_pages, traffic.TOP_PAGES_SQL),
    (traffic.referrer_hosts, traffic.TOP_REFERRER_HOSTS_SQL),
    (traffic.status_codes, traffic.STATUS_CODE_SUMMARY_SQL),
    (traffic.errors_by_hour, traffic.ERROR_RATE_BY_HOUR_SQL),
    (traffic.bandwidth_by_path, traffic.BYTES_BY_PATH_SQL),
    (traffic.agent_traffic, traffic.USERAGENT_TRAFFIC_SQL),
    (traffic.page_views_rollup, traffic.TRAFFIC_ROLLUP_DAY_HOUR_SQL),
    (traffic.busiest_visitors, traffic.TOP_VISITORS_SQL),
    (traffic.hit_classes, traffic.CLASSIFY_HITS_SQL),
    (traffic.bot_share, traffic.BOT_SHARE_BY_DAY_SQL),
    (traffic.broken_internal_links, traffic.BROKEN_LINKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_traffic_reports_match_sql(spark, odd_dir, query, sql):
    got = rows_of(query(spark, odd_dir))
    assert got == sql_rows(duck(odd_dir), sql)


def _python_q(target):
    if "?" not in target:
        return None
    for p in target.split("?", 1)[1].split("&"):
        name, _, value = p.partition("=")
        if name == "q":
            return value
    return None


def _python_decode(v):
    try:
        return urllib.parse.unquote_to_bytes(v.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_query_param_and_decoding_match_python(spark):
    # Made-up search targets: encodings, repeats, missing values and bad bytes.
    targets = ["/search?q=red+shoes", "/search?page=2&q=caf%C3%A9%20bar", "/search?q=a&q=b",
               "/search?qq=x", "/search", "/search?q=", "/search?q", "/search?q=%FF%FE",
               "/search?q=100%25+sure", "/search?q=%E6%95%B0%E6%8D%AE", "/search?x=1&q=%C3",
               "/search?q=raw+été+Ünïcode", "/search?q=50%+off", "/search?q=%4", "/search?q=%zz%41%"]
    df = spark.createDataFrame([(t,) for t in targets], "target string")
    got = df.select("target", query_param("target", "q").alias("q")) \
            .select("target", "q", form_decode("q").alias("d")).collect()
    for r in got:
        q = _python_q(r.target)
        want = None if q is None else ("" if r.target.endswith("?q") else q)
        assert r.q == want, r.target
        assert r.d == (None if r.q is None else _python_decode(r.q)), r.target


def test_referrer_host(spark):
    rows = [("https://Blog.Example.net:8080/x",), ("http://a.example/?q",), ("-",), ("https:///x",),
            ("ftp://h.example#f",), ("no-scheme.example/x",), ("https://a.example/r?u=https://b.example/x",)]
    df = spark.createDataFrame(rows, "r string")
    got = [r.h for r in df.select(referrer_host("r").alias("h")).collect()]
    assert got == ["blog.example.net", "a.example", None, None, "h.example", None, "a.example"]


def test_search_terms_count_words(spark, small_dir):
    out = traffic.search_terms(spark, small_dir)
    assert out.where(F.col("term") != F.lower("term")).count() == 0
    assert out.where("searches > total or total < 1").count() == 0


def test_search_terms_match_brute_force(spark, data_root):
    import re
    from collections import Counter

    from hitcount.plans import inputs
    d = f"{data_root}/sf0.01"
    rows = inputs.page_hit_rows(spark, d).select("hit_id", "target").collect()
    total, searches = Counter(), Counter()
    for r in rows:
        if r.target.split("?", 1)[0] != "/search":
            continue
        q = _python_q(r.target)
        if q is None:
            continue
        text = _python_decode(q)
        if text is None:
            continue
        terms = [t for t in re.split(r"\s+", text.lower()) if t]
        total.update(terms)
        searches.update(set(terms))
    got = {r.term: (r.total, r.searches) for r in traffic.search_terms(spark, d).collect()}
    assert got == {t: (total[t], searches[t]) for t in total}


def test_browser_breakdown_adds_up(spark, odd_dir):
    from hitcount.plans import inputs
    out = traffic.browsers_and_systems(spark, odd_dir)
    pages = inputs.page_hit_rows(spark, odd_dir)
    assert out.agg(F.sum("page_views")).first()[0] == pages.count()
    assert out.where("visitors > page_views or visitors < 1").count() == 0
    assert out.select("browser", "os").distinct().count() == out.count()
