"""Word counts and word statistics over text columns."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitcount.functions.words import WORD_SEPARATORS, words

_SEPARATORS = re.compile(WORD_SEPARATORS.encode())


def explode_words(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns alongside."""
    return df.select(*keep, F.explode(words(F.col(text))).alias("word"))


def word_count(df: DataFrame, text: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every distinct word, optionally per group ``by``.

    Words are the non-empty pieces between runs of space, tab, LF, CR and FF;
    case, punctuation, accents and bytes are kept.  Null text has no words.
    Plan: explode, partial count, one shuffle on (by..., word), final count;
    very frequent words cost one row per map task in the shuffle.
    """
    return (explode_words(df, text, by)
            .groupBy(*by, "word")
            .agg(F.count(F.lit(1)).alias("total")))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """Ranks 1..k of a (word, total) table by total descending, then word in binary order."""
    ranked = counts.orderBy(F.col("total").desc(), F.col("word").asc()).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("word").asc()))
         .cast("int").alias("rank"),
        "word", "total")


def document_frequency(df: DataFrame, text: str = "line", document: str = "path") -> DataFrame:
    """Per word: files (distinct documents containing it), total occurrences, idf = ln(N / files).

    Counts per (document, word) first, so the distinct count is a second
    aggregation over already-reduced rows; N is a scalar subquery.
    """
    per_doc = word_count(df, text, by=(document,))
    n_docs = df.select(F.count_distinct(document)).scalar()
    stats = per_doc.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("total").alias("total"))
    return stats.select("word", "files", "total",
                        F.ln(n_docs / F.col("files")).alias("idf"))


def word_places(line: bytes | None) -> list[dict]:
    """Every word of a line with the position of its first byte."""
    places, at = [], 0
    for gap in [*(m.span() for m in _SEPARATORS.finditer(line or b"")), (len(line or b""), None)]:
        if gap[0] > at:
            places.append({"word": line[at:gap[0]], "at": at})
        at = gap[1]
    return places


def word_index(lines: DataFrame) -> DataFrame:
    """Where each word stands: (``word``, ``path``, ``offsets``), one row per word and file.

    ``lines`` has ``path``, ``line`` and ``byte_offset``, the position of the line's first
    byte in its file. ``offsets`` lists the first byte of every occurrence in ascending
    order; lines stored twice count twice. Null lines have no words. A row grows with
    the occurrences in one file only.

    Built-in functions find words but not their positions, so lines are cut in
    Arrow batches.
    """
    @F.pandas_udf("array<struct<word:binary,at:long>>")
    def places(batch: pd.Series) -> pd.Series:
        return pd.Series([word_places(line) for line in batch], dtype=object)

    found = lines.select("path", "byte_offset", F.explode(places(F.col("line").cast("binary"))).alias("place"))
    return (found.groupBy(F.col("place.word").cast("string").alias("word"), "path")
            .agg(F.array_sort(F.collect_list(F.col("byte_offset") + F.col("place.at"))).alias("offsets")))
