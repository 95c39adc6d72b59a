"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up the word shingles of a text in 64 bits; texts that share
most shingles differ in few bits. To find all pairs within ``MAX_BITS`` bits
without comparing every pair, a fingerprint is embedded as the number of set
bits in each two-bit segment. Flipping one bit changes one count by one, so the
Manhattan distance between two embeddings never exceeds the number of differing
bits. The segments form ``MAX_BITS + 3`` groups: of two near fingerprints at
least three groups have equal counts, so the pair meets in at least one grid
cell of three groups. Within a cell the Manhattan distance screens the pairs,
and the differing bits decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcount.llm.components import connected_components
from hitcount.session import checkpoint_root, checkpoint_rows

SHINGLE_WORDS = 3
MAX_BITS = 3
CELL_ROWS = 2048
#: Parts into which the fingerprints of a component are dealt when they get its id.
COMPONENT_PARTS = 32
#: A fingerprint of more than one in so many rows is common. There can't be as many common ones as this number.
COMMON_SHARE = 1000
_SEED = 42
_LOW_BITS = 0x5555555555555555


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one text; 0 if it has no word."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) >= shingle_words else iter([b" ".join(words)]))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16), None].view(np.uint8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return (``doc_id``, ``fp``) for every row, with ``fp`` as a signed BIGINT."""
    @F.pandas_udf("long")
    def simhashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), simhashes(text_col).alias("fp"))


def segment_counts(fp):
    """Set bits per two-bit segment in unary (0: 00, 1: 01, 2: 11).

    Works on a Column or an unsigned numpy array. In this code the Manhattan
    distance between two embeddings is the number of bits in which they differ.
    """
    if isinstance(fp, np.ndarray):
        low, high = fp & np.uint64(_LOW_BITS), (fp >> np.uint64(1)) & np.uint64(_LOW_BITS)
        return (low | high) | ((low & high) << np.uint64(1))
    low, high = fp.bitwiseAND(F.lit(_LOW_BITS)), F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(_LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cell_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks, one for every choice of three groups of segments."""
    n = max_bits + 3
    edges = [2 * (32 * i // n) for i in range(n + 1)]
    groups = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def cell_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one cell that are near each other.

    Each link is a checked near pair. They span every group of near
    fingerprints, so at most one link fewer than fingerprints comes out.
    """
    left = np.unique(np.asarray(fps, np.int64)).view(np.uint64)
    embedded, links, frontier = segment_counts(left), [], []
    while len(left) or frontier:
        if not frontier:
            frontier.append((left[0], embedded[0]))
            left, embedded = left[1:], embedded[1:]
        at, at_embedded = frontier.pop()
        near = np.bitwise_count(embedded ^ at_embedded) <= max_bits
        near[near] = np.bitwise_count(left[near] ^ at) <= max_bits
        if near.any():
            links += [(int(at.astype(np.int64)), int(x)) for x in left[near].view(np.int64)]
            frontier += zip(left[near], embedded[near])
            left, embedded = left[~near], embedded[~near]
    return links


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` values within ``max_bits`` bits.

    A cell with more than ``cell_rows`` fingerprints is dealt into blocks and each
    pair of blocks is searched by itself, so no task holds a whole large cell
    and no pair is left out.
    """
    masks = F.array(*(F.lit(m) for m in _cell_masks(max_bits)))
    in_cells = (fps.select("fp", segment_counts(F.col("fp")).alias("counts"))
                .select("fp", "counts", F.posexplode(masks).alias("grid", "mask"))
                .select("fp", "grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell")))
    shared = in_cells.groupBy("grid", "cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / cell_rows)
    dealt = (in_cells.join(shared, ["grid", "cell"])
             .withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("fp", "grid", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(cells: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in cell_links(c, max_bits)] for c in cells])

    return (dealt.repartition("grid", "cell", "i", "j").groupBy("grid", "cell", "i", "j")
            .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
            .select(F.explode(links("fps")).alias("link")).select("link.*").distinct())


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, int]:
    """(``doc_id``, ``fp``, ``component``, ``component_id``) of every row, and their number; ``component`` is a fingerprint."""
    checkpoint_root(docs.sparkSession)
    own = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    n_rows = own.count()
    distinct = checkpoint_rows(own.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")), n_rows)
    linked = distinct.join(connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fp"), "fp")
    # One component may hold a large share of all fingerprints, so each is dealt into parts.
    least = (linked.groupBy("component").agg(F.min("least").alias("component_id"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COMPONENT_PARTS - 1)))))
    named = (linked.withColumn("part", F.pmod(F.xxhash64("fp"), F.lit(COMPONENT_PARTS)).cast("int"))
             .join(least, ["component", "part"]).select("fp", "component", "component_id"))
    alone = F.col("component").isNull()
    every = checkpoint_rows(distinct.join(named, "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("component"),
        F.when(alone, F.col("least")).otherwise(F.col("component_id")).alias("component_id"), "n"), n_rows)
    # Exact copies share a fingerprint, so common ones are looked up where their rows lie, not shuffled to one task.
    is_common = F.col("n") > n_rows / COMMON_SHARE
    common, rare = F.broadcast(every.where(is_common).drop("n")), every.where(~is_common).drop("n")
    return own.join(common, "fp").unionByName(own.join(common.select("fp"), "fp", "left_anti").join(rare, "fp")), n_rows


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return (``doc_id``, ``fingerprint``, ``component_id``), one row per input row.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links, itself included.
    Null texts and texts without a word have fingerprint zero and link like any
    other. Rows with a null id keep it and don't name a component; a component of
    such rows only is null. Other columns are not read. No rows give no rows.

    Copies are folded into one row per fingerprint before any search, so a large
    group of copies costs one fingerprint.
    """
    rows, _ = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    return rows.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the group's smallest id.

    All columns stay. Where rows share an id, the fingerprint tells them apart,
    and of equal rows one stays.
    """
    rows, n_rows = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    rows = checkpoint_rows(rows, n_rows)
    kept = checkpoint_rows(rows.where("doc_id <=> component_id").groupBy("component")
                           .agg(F.min("doc_id").alias("id"), F.min("fp").alias("fp")).select("id", "fp"), n_rows)
    shared = checkpoint_rows(rows.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null"), n_rows)
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if shared.isEmpty():
        return whole.join(kept, "id", "left_semi").select("row.*")
    is_shared = F.col("id").eqNullSafe(F.col("doc_id"))
    alone = whole.join(kept.join(shared, is_shared, "left_anti"), "id", "left_semi")
    told_apart = (fingerprints(whole.join(shared, is_shared, "left_semi"), "row", "text", shingle_words)
                  .select(F.col("doc_id").alias("row"), F.col("fp"), F.col("doc_id")[id_col].alias("id")))
    one_each = told_apart.join(kept, told_apart["id"].eqNullSafe(kept["id"]) & (told_apart["fp"] == kept["fp"]),
                               "left_semi").dropDuplicates(["id", "fp"])
    return alone.select("row").union(one_each.select("row")).select("row.*")
