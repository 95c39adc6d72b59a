"""Word reports over plain-text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.operators.words import document_frequency, explode_words, top_words, word_count, word_index
from hitcount.session import scratch_path
from hitcount.sources import storage, tables

# DuckDB statement of the word rule: split on runs of space, tab, LF, CR, FF.
_WORDS_SQL = """
SELECT path, w AS word FROM (
  SELECT path, unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS w FROM text_lines)
WHERE w <> ''
"""

WORD_COUNT_TEXT_FILES_SQL = f"SELECT word, count(*) AS total FROM ({_WORDS_SQL}) GROUP BY word"
WORD_COUNT_BY_FILE_SQL = f"SELECT path, word, count(*) AS total FROM ({_WORDS_SQL}) GROUP BY path, word"
TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank, word, total
FROM ({WORD_COUNT_TEXT_FILES_SQL}) ORDER BY total DESC, word LIMIT 100
"""
WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT path) AS files, count(*) AS total,
       ln((SELECT count(DISTINCT path) FROM text_lines) / count(DISTINCT path)) AS idf
FROM ({_WORDS_SQL}) GROUP BY word
"""
WORD_COUNT_DOCUMENTS_SQL = """
SELECT w AS word, count(*) AS total FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS w FROM documents)
WHERE w <> '' GROUP BY w
"""


def text_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct word across all text lines (word, total)."""
    return word_count(tables.text_lines(spark, data_dir), text="line")


def write_word_totals(lines: DataFrame, output: str, mode: str = "error") -> str:
    """Count the words of ``lines.line`` and store (word, total) as Parquet at ``output``."""
    return storage.write_atomically(word_count(lines, text="line"), output, mode)


def stored_text_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals written to a new folder and read back."""
    path = scratch_path(spark, "word-totals")
    write_word_totals(tables.text_lines(spark, data_dir), path)
    return spark.read.parquet(path)


def frequent_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Ranks 1..k of words by total, then word in binary order."""
    return top_words(text_word_totals(spark, data_dir), k)


def word_totals_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word within each file (path, word, total)."""
    return word_count(tables.text_lines(spark, data_dir), text="line", by=("path",))


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: files containing it, total occurrences, idf = ln(files overall / files)."""
    return document_frequency(tables.text_lines(spark, data_dir), text="line", document="path")


def approximate_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words (relative s.d. ``rsd``) and the exact word count."""
    w = explode_words(tables.text_lines(spark, data_dir), "line")
    return w.agg(F.approx_count_distinct("word", rsd).alias("distinct_words"),
                 F.count(F.lit(1)).alias("words"))


def stored_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of where every word stands in every file, written to a new folder and read back."""
    path = scratch_path(spark, "word-index")
    storage.write_atomically(word_index(tables.text_lines(spark, data_dir)), path)
    return spark.read.parquet(path)
