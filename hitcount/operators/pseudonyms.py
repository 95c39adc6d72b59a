"""Copies of page views that hold no client address and no query string."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcount.functions.paths import url_path
from hitcount.operators.page_views import update_page_views


def keyed_hash(key: bytes):
    """A column function: lower-case hexadecimal HMAC-SHA-256 of a string under ``key``; null stays null.

    The key travels inside the Python function. As an argument of built-in functions
    it would be part of the query plan, which Spark prints and logs.
    """
    if not key:
        raise ValueError("the key is empty")

    @F.pandas_udf("string")
    def pseudonym(values: pd.Series) -> pd.Series:
        distinct = values.dropna().unique()
        return values.map({v: hmac.digest(key, v.encode(), "sha256").hex() for v in distinct}).astype(object)
    return pseudonym


def pseudonymize_page_views(page_views: DataFrame, key: bytes) -> DataFrame:
    """Replace addresses and sessions by keyed hashes and cut query strings off requests and referrers.

    Equal addresses stay equal and different ones different, so visitors, visits and
    views per path can still be counted. One row per input row; nulls stay null.
    """
    pseudonym = keyed_hash(key)
    return update_page_views(page_views, session=pseudonym("session"), remote_addr=pseudonym("remote_addr"),
                             request=url_path("request"), referal=url_path("referal"))
