"""Expressions on user-agent strings: automated-agent flag and coarse families."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive fragments that mark an automated agent; '-' (no agent) also counts.
BOT_MARKERS = ("bot", "spider", "crawl", "curl/", "python-requests", "go-http-client", "feedfetcher")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_bot_agent(useragent: Column | str) -> Column:
    """True for '-' or an agent containing any bot marker, ignoring case; false for null."""
    ua = _col(useragent)
    low = F.lower(ua)
    hit = F.lit(False)
    for marker in BOT_MARKERS:
        hit = hit | low.contains(marker)
    return F.coalesce((ua == "-") | hit, F.lit(False))


# Browser families, tested in this order (Edge and Opera announce Chrome too,
# Chrome announces Safari).
BROWSER_RULES = (
    ("Bot", r"(?i)bot|spider|crawl|curl/|python-requests|go-http-client|feedfetcher"),
    ("Edge", r"Edg(?:e|A|iOS)?/"),
    ("Opera", r"OPR/|Opera"),
    ("Samsung Internet", r"SamsungBrowser/"),
    ("Firefox", r"Firefox/|FxiOS/"),
    ("Chrome", r"Chrome/|CriOS/|Chromium/"),
    ("Safari", r"Safari/|AppleWebKit/"),
    ("Internet Explorer", r"MSIE |Trident/"),
)

# Operating-system families, tested in this order (iOS agents say "like Mac OS X",
# Android agents say "Linux").
OS_RULES = (
    ("iOS", r"iPhone|iPad|iPod|CPU OS|iOS"),
    ("Android", r"Android"),
    ("Windows", r"Windows"),
    ("macOS", r"Mac OS X|Macintosh"),
    ("Chrome OS", r"CrOS"),
    ("Linux", r"Linux|X11"),
)


def _first_match(ua: Column, rules, default: str) -> Column:
    expr = None
    for family, pattern in rules:
        expr = (F.when(ua.rlike(pattern), F.lit(family)) if expr is None
                else expr.when(ua.rlike(pattern), F.lit(family)))
    return expr.otherwise(F.lit(default))


def browser_family(useragent: Column | str) -> Column:
    """Coarse browser family of an agent string; 'Other' when nothing matches."""
    ua = _col(useragent)
    return F.when(ua.isNull() | (ua == "-") | (ua == ""), F.lit("Unknown")) \
            .otherwise(_first_match(ua, BROWSER_RULES, "Other"))


def os_family(useragent: Column | str) -> Column:
    """Coarse operating-system family of an agent string; 'Other' when nothing matches."""
    ua = _col(useragent)
    return F.when(ua.isNull() | (ua == "-") | (ua == ""), F.lit("Unknown")) \
            .otherwise(_first_match(ua, OS_RULES, "Other"))
