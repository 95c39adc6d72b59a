"""Allow or block pages by their URL.

Rules are regular expressions that can only match a URL holding certain words.
Each rule is filed under the one of its words that the fewest URLs hold. A URL
looks up its own words, and only the rules found there run.

Rules are a table, joined with the words of the URLs. Spark sends a short list to all
executors and shuffles a long one, so a block list may have any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.session import scratch_path

WORD = re.compile(r"[a-z0-9]+")
RULE_SCHEMA = "name string, verdict string, pattern string, words array<string>, is_site boolean"


@dataclass(frozen=True)
class UrlRule:
    """``pattern``, a Java regular expression, is searched in host + path; ``words`` are in every URL that it matches."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...] = ()
    is_site: bool = False


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains and the paths that begin as given, such as ``example.org/es/``."""
    host, slash, rest = site.partition("/")
    path = slash + rest
    whole = path[:path.rfind("/") + 1]  # the last word of a path may go on in the URL
    return UrlRule(site, verdict, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}",
                   tuple(WORD.findall(f"{host}{whole}".lower())), is_site=True)


def host_word_rule(*words: str) -> UrlRule:
    """Block hosts with a label that holds these words side by side, such as ``free-bets``."""
    name = "-".join(words)
    return UrlRule(name, "block", rf"\A(?:[^/]*[.-])?{re.escape(name)}(?=[.:/-]|\z)", words)


SITE_RULES = (site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("example.org/en/1", "block"),
              site_rule("com/fr/", "allow"), site_rule("com/de/", "block"))
#: Hosts of gambling, pharmacy spam, advertising and adult content.
CONTENT_RULES = tuple(host_word_rule(*name.split("-")) for name in (
    "casino", "free-bets", "poker", "cheap-pills", "viagra", "ads", "adserver", "porn", "xxx"))


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    return pages.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)})


def rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Rules as a table. A long list is better kept as one from the start, with the columns of ``RULE_SCHEMA``."""
    return spark.createDataFrame([astuple(rule) for rule in rules], RULE_SCHEMA)


def _with_words(urls: DataFrame) -> DataFrame:
    """One row per URL and distinct word; every URL has the empty word too."""
    found = F.regexp_extract_all(F.lower("url"), F.lit(f"({WORD.pattern})"), 1)
    return urls.withColumn("word", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), found))))


def file_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Rules with the one of their words that the fewest of ``urls`` hold as ``word``; without words, the empty one."""
    named = rules.select("*", F.explode_outer("words").alias("word")).na.fill("", ["word"])
    counts = _with_words(urls).join(named.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    return (named.join(counts, "word", "left").groupBy("name", "verdict", "pattern", "is_site")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word")).alias("rarest"))
            .select("name", "verdict", "pattern", "is_site", "rarest.word"))


def judge_urls(pages: DataFrame, rules: DataFrame | Iterable[UrlRule] = (*SITE_RULES, *CONTENT_RULES),
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``content_rule``, one row per input row.

    The longest site rule that fits decides. Where none fits, a content rule
    decides (``rule`` is null then), one that blocks before one that allows. A URL that
    fits no rule is allowed. A null URL, or one without ``://``, has an empty host and
    path and is allowed unless a rule matches the empty string. Rules given twice count
    once. Other columns are not read.

    Each distinct host and path is judged once. The filed rules are first written to the
    checkpoint folder: by the size of that table Spark sees whether every executor can hold it.
    """
    if not isinstance(rules, DataFrame):
        rules = rule_table(pages.sparkSession, rules)
    parts = with_host_and_path(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")), "url")
    parts = parts.select("page_id", "host", "path", F.concat("host", "path").alias("url"))
    urls = parts.select("url").distinct()
    path = scratch_path(pages.sparkSession, "url-rules")
    file_rules(rules, urls).write.parquet(path)
    fits = _with_words(urls).join(pages.sparkSession.read.parquet(path), "word").where(F.expr("url rlike pattern"))
    site = F.when(F.col("is_site"), F.struct(F.length("name").alias("length"), "name", "verdict"))
    content = F.when(~F.col("is_site"), F.struct((F.col("verdict") != "block").alias("allows"), "name", "verdict"))
    judged = fits.groupBy("url").agg(F.max(site).alias("site"), F.min(content).alias("content"))
    return parts.join(judged, "url", "left").select(
        "page_id", "host", "path", F.col("site.name").alias("rule"),
        F.coalesce("site.verdict", "content.verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("site").isNull(), F.col("content.name")).alias("content_rule"))
