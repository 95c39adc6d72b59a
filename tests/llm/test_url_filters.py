from pyspark.sql import functions as F

from hitcount.llm import url_filters as uf

URLS = ["https://www.Example.org/es/1?x=1", "http://example.org/en/1024", "http://example.org/en/2", "http://example.org",
        "http://notexample.org/es/", "http://a.example.com/fr/x", "http://a.example.com/de/", "http://a.example.com/DE/",
        "http://com/fr/", "http://my-org.example.net/", "http://x.org:80/es/", "http://www.free-bets.example.com/en/1",
        "http://free-bets.org/", "http://casinoroyal.net/", "http://m.casino-win.example.com/en/3#top", "no scheme", "", None,
        "x://", "http://a.net/y#z?q", "http://a.net?u=http://b.org/", "http://example.org/es/ü", "http://é.org/a\nb"]


def split(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:end], rest[end:]
    end = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    return "".join(c.lower() if c.isascii() else c for c in host), rest[:end]


def brute(host, path):
    """Longest site rule that fits, without an index."""
    sites = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    fits = [s for s in sites if (host == s[:s.index("/")] or host.endswith("." + s[:s.index("/")]))
            and path.startswith(s[s.index("/"):])]
    rule = max(fits, key=len, default=None)
    return rule, sites.get(rule)


def test_site_rules_match_brute_force(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(None, URLS[0], "x"), (0, URLS[0], "x")]
    found = uf.judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string")).collect()
    assert len(found) == len(rows)
    for r in found:
        url = URLS[r.page_id or 0]
        assert (r.host, r.path) == split(url)
        rule, verdict = brute(r.host, r.path)
        assert r.rule == rule and (rule is None or r.verdict == verdict)
    others = {URLS[r.page_id]: (r.content_rule, r.verdict) for r in found if r.page_id is not None and r.rule is None}
    assert others["http://www.free-bets.example.com/en/1"] == ("free-bets", "block")
    assert others["http://m.casino-win.example.com/en/3#top"] == ("casino", "block")
    assert others["http://casinoroyal.net/"] == (None, "allow") and others[None] == (None, "allow")


def test_rules_are_filed_under_their_rarest_word(spark):
    urls = spark.createDataFrame([(u,) for u in ("example.org/en/1", "example.org/en/2", "a.org/fr/", "b.com/fr/", "b.com/es/")],
                                 "url string")
    filed = uf.file_rules(uf.rule_table(spark, (*uf.SITE_RULES, uf.UrlRule("any", "block", "x"))), urls).collect()
    assert {r.name: r.word for r in filed} == {"org/": "org", "example.org/es/": "es", "example.org/en/1": "en",
                                               "com/fr/": "com", "com/de/": "de", "any": ""}


def test_long_block_list(spark):
    """A hundred thousand rules, kept as a table, decide the URLs of their own hosts only."""
    n = spark.range(100_000).select(F.concat(F.lit("site"), "id", F.lit(".net/")).alias("name"), "id")
    rules = n.select("name", F.lit("block").alias("verdict"),
                     F.concat(F.lit(r"\A(?:[^/]*\.)?site"), "id", F.lit(r"\.net/")).alias("pattern"),
                     F.array(F.concat(F.lit("site"), "id"), F.lit("net")).alias("words"), F.lit(True).alias("is_site"))
    pages = spark.range(0, 200_000, 50).select(F.col("id").alias("page_id"),
                                               F.concat(F.lit("http://www.site"), "id", F.lit(".net/a")).alias("url"))
    found = uf.judge_urls(pages, rules).collect()
    assert len(found) == 4000
    assert all(r.rule == (f"site{r.page_id}.net/" if r.page_id < 100_000 else None) for r in found)
    assert all((r.verdict == "block") == (r.page_id < 100_000) for r in found)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert uf.judge_urls(pages).collect() == []
    one = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [(r.rule, r.verdict) for r in uf.judge_urls(one, rules=()).collect()] == [(None, "allow")]
