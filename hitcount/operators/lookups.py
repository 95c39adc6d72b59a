"""Joining a lookup table to rows that may share very few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 32


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, parts: int = PARTS) -> DataFrame:
    """Left join ``rows`` with ``lookup``, which has one row for each ``key``.

    One key, such as the home page, may be in a large share of ``rows``. They are dealt
    into ``parts`` by a hash of ``spread_by``, and each part has its own copy of the lookup
    row, so no task gets all rows of a key even where the lookup is too large to
    broadcast.
    """
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return (rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
            .join(copies, [key, "_part"], "left").drop("_part"))
