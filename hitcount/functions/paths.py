"""Expressions on request targets, referrers and query strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions that mark a request as a static file rather than a page.
STATIC_EXTENSIONS = ("css", "js", "png", "jpg", "jpeg", "gif", "svg", "ico", "woff", "woff2")
_STATIC_SUFFIX = r"\.(?:" + "|".join(STATIC_EXTENSIONS) + r")\z"

# The site's own host; referrers from it are internal navigation.
SITE_HOST = "www.shop.example"
SITE_ORIGIN = "https://" + SITE_HOST


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_path(target: Column | str) -> Column:
    """The target before its first '?', case and encoding kept."""
    return F.substring_index(_col(target), "?", 1)


def is_static_path(target: Column | str) -> Column:
    """True when the path ends, ignoring case, in a static-file extension (false for null)."""
    return F.coalesce(F.lower(url_path(target)).rlike(_STATIC_SUFFIX), F.lit(False))


def is_page(target: Column | str) -> Column:
    """A page hit is any hit that is not a static file."""
    return ~is_static_path(target)


def referrer_host(referal: Column | str) -> Column:
    """Lower-cased host of an absolute referrer URL, or null.

    The host is the text after '://' up to the first '/', '?', '#' or ':';
    referrers without '://' or with an empty host give null.
    """
    ref = _col(referal)
    after = F.substring(ref, F.instr(ref, "://") + 3, 1 << 30)
    host = F.lower(F.regexp_extract(after, r"^([^/?#:]*)", 1))
    return F.when(ref.contains("://") & (host != ""), host)


def outside_host(referal: Column | str) -> Column:
    """``referrer_host``, or null where the referrer is the site itself."""
    host = referrer_host(referal)
    return F.when(host != SITE_HOST, host)


def query_param(target: Column | str, name: str) -> Column:
    """Raw value of the first query parameter called exactly ``name``, or null.

    Parameters are split on '&'; name and value on the first '='.  A parameter
    written without '=' has an empty value.
    """
    tgt = _col(target)
    query = F.when(tgt.contains("?"), F.substring(tgt, F.instr(tgt, "?") + 1, 1 << 30))
    params = F.split(query, "&")
    match = F.filter(params, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    first = F.get(match, 0)
    return F.when(first.isNotNull(),
                  F.when(first.contains("="), F.substring(first, F.length(F.lit(name)) + 2, 1 << 30))
                   .otherwise(F.lit("")))


def form_decode(value: Column | str) -> Column:
    """Decode an HTML form value; null when the result is not valid UTF-8.

    '+' becomes a space, then every %XX becomes one byte and the bytes are read
    as UTF-8.  A '%' not followed by two hex digits stays as it is.  Bytes that do
    not form valid UTF-8 make the whole value invalid.
    """
    spaced = F.regexp_replace(_col(value), r"\+", " ")
    pieces = F.split(spaced, "%")
    escapes = F.slice(pieces, 2, 1 << 30)
    raw = F.aggregate(
        escapes,
        F.encode(F.get(pieces, 0), "UTF-8"),
        lambda acc, p: F.when(p.rlike("^[0-9A-Fa-f]{2}"),
                              F.concat(acc, F.unhex(F.substring(p, 1, 2)),
                                       F.encode(F.substring(p, 3, 1 << 30), "UTF-8")))
                        .otherwise(F.concat(acc, F.encode(F.concat(F.lit("%"), p), "UTF-8"))),
    )
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)
