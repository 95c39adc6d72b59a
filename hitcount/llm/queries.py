"""The operators applied to a folder of tables, with production settings.

Each function takes a session and a folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, and returns one row
per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.llm import (decontamination, language, near_duplicates, packing, personal_data, quality, sharding,
                          token_alignment, toxicity, url_filters, warc)
from hitcount.llm.personal_patterns import KINDS
from hitcount.session import scratch_path

#: Toxicity categories in the order of the chain, as SQL conditions on ``labels``.
TOXICITY = {"toxic_junk": "toxic = 1 and quality = 0", "toxic": "toxic = 1"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filters.judge_urls(_table(spark, data_dir, "pages"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity probabilities and verdict of every document, from a chain fitted on the labels."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_chain(docs, _table(spark, data_dir, "labels"), TOXICITY))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and list the records."""
    folder = scratch_path(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, by a checksum of the id, is held out from training."""
    docs = _table(spark, data_dir, "documents")

    def held_out(doc_id: str):
        return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))

    tagger = language.fit_tagger(docs, among=~held_out("doc_id"))
    return language.identify_language(docs, tagger).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have nearly equal bytes."""
    return sharding.assign_shards(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger of all documents with the verdicts of the base and the current policy."""
    ledger = quality.quality_ledger(_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality.rejects(quality.BASE).alias("base_failed"),
                         (~quality.rejects(quality.CURRENT)).alias("kept"), "failed")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    sure = F.filter("spans", lambda s: s.by_pattern)
    return found.select(
        "doc_id", *(F.size(F.filter(sure, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
