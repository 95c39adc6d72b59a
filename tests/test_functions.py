from hitcount.functions.agents import browser_family, is_bot_agent, os_family
from hitcount.functions.ints import wrap_int32
from hitcount.functions.paths import is_static_path, url_path


def test_agent_families(spark):
    # Made-up user-agent strings.
    rows = [
        ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
         "Chrome/121.0.0.0 Safari/537.36 Edg/121.0.0.0", "Edge", "Windows", False),
        ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_2 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) "
         "Version/17.2 Mobile/15E148 Safari/604.1", "Safari", "iOS", False),
        ("Mozilla/5.0 (Linux; Android 14; Pixel-ish) AppleWebKit/537.36 (KHTML, like Gecko) "
         "Chrome/119.0.0.0 Mobile Safari/537.36", "Chrome", "Android", False),
        ("Mozilla/5.0 (X11; Linux x86_64; rv:109.0) Gecko/20100101 Firefox/116.0", "Firefox", "Linux", False),
        ("ExampleCrawler/3.2 (+https://crawler.example.org/about)", "Bot", "Other", True),
        ("curl/8.4.0", "Bot", "Other", True),
        ("-", "Unknown", "Unknown", True),
        ("PYTHON-REQUESTS/2.31", "Bot", "Other", True),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "ua string")
    got = df.select(browser_family("ua"), os_family("ua"), is_bot_agent("ua")).collect()
    assert [tuple(g) for g in got] == [r[1:] for r in rows]
    assert spark.createDataFrame([(None,)], "ua string").select(is_bot_agent("ua")).first()[0] is False


def test_static_paths_and_wrap(spark):
    rows = [("/a.CSS?v=1",), ("/a.css/",), ("/img.WOFF2",), ("/x.js.map",), ("/?f=a.png",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r[0], r[1]) for r in df.select(url_path("t"), is_static_path("t")).collect()]
    assert got == [("/a.CSS", True), ("/a.css/", False), ("/img.WOFF2", True), ("/x.js.map", False),
                   ("/", False), (None, False)]
    vals = spark.createDataFrame([(2 ** 31,), (-(2 ** 31) - 1,), (2 ** 40 + 5,), (0,)], "v long")
    assert [r[0] for r in vals.select(wrap_int32("v")).collect()] == [-(2 ** 31), 2 ** 31 - 1, 5, 0]


def test_jobs_print_help():
    import subprocess
    import sys
    for job in ("parse_access_log", "build_page_views", "build_visits", "word_count",
                "incremental_load", "report"):
        out = subprocess.run([sys.executable, "-m", f"hitcount.jobs.{job}", "--help"],
                             capture_output=True, text=True, timeout=120)
        assert out.returncode == 0 and "usage" in out.stdout
