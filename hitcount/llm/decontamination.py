"""Find and remove passages of test items in training documents.

The words of all test items get numbers; a document turns into a sequence of
these numbers, with zero for every other word. Only where a whole window of
words is known can an item occur; there a rolling hash is looked up in the set
of item windows, and each hit is verified word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Bytes of item text whose windows are broadcast at once.
BLOCK_BYTES = 16 << 20
#: Letters, digits and all that isn't ASCII, in lower-cased text.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
FOUND = "n_words long, hits array<int>, items array<string>"


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only."""
    return text.lower() if text.isascii() else text.encode().lower().decode()


@dataclass
class ItemWindows:
    """The windows of a block of test items, by their length in words."""

    words: dict[str, int] = field(default_factory=dict)
    items: dict[tuple[int, ...], set[str]] = field(default_factory=lambda: defaultdict(set))
    hashes: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: list[tuple[object, str | None]], window_words: int) -> ItemWindows:
        own = cls()
        for item_id, text in rows:
            ids = [own.words.setdefault(w, len(own.words) + 1) for w in WORD.findall(lower_ascii(text or ""))]
            size = min(window_words, len(ids))
            for at in range(len(ids) - size + 1 if ids else 0):
                own.items[tuple(ids[at:at + size])].update([] if item_id is None else [str(item_id)])
        by_size = defaultdict(list)
        for window in own.items:
            by_size[len(window)].append(window)
        own.hashes = {n: np.unique(_rolling(np.array(w, np.uint64).ravel(), n)[::n]) for n, w in by_size.items()}
        own.items = dict(own.items)
        return own

    def find(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, positions of hit words, and ids of the items that occur."""
        words = WORD.findall(lower_ascii(text)) if text else []
        ids = np.fromiter((self.words.get(w, 0) for w in words), np.uint64, len(words))
        hit, found = np.zeros(len(words), bool), set()
        for size, hashes in self.hashes.items():
            if len(ids) < size:
                continue
            unknown = np.concatenate([[0], np.cumsum(ids == 0)])
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(starts):
                continue
            rolled = _rolling(ids, size)[starts]
            at = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
            for start in starts[hashes[at] == rolled].tolist():
                items = self.items.get(tuple(ids[start:start + size].tolist()))
                if items is not None:
                    hit[start:start + size] = True
                    found |= items
        return len(words), np.flatnonzero(hit), found


def _rolling(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` numbers."""
    out = np.zeros(len(ids) - size + 1, np.uint64)
    for k in range(size):
        out = (out ^ ids[k:len(ids) - size + 1 + k]) * _FACTOR
        out ^= out >> np.uint64(29)
    return out


def _scanner(docs: DataFrame, windows: ItemWindows) -> Callable:
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            found = [own.find(t) for t in texts]
            yield pd.DataFrame({"n_words": [n for n, _, _ in found], "hits": [h.astype("int32") for _, h, _ in found],
                                "items": [sorted(i) for _, _, i in found]})
    return scan


def _item_blocks(items: DataFrame, id_col: str, text_col: str, window_words: int,
                 block_bytes: int) -> Iterator[ItemWindows]:
    """The windows of all items, in blocks of about ``block_bytes`` of text."""
    items = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1
    for k in range(n):
        block = items if n == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k)
        yield ItemWindows.of([tuple(r) for r in block.collect()], window_words)


def _with_hits(docs: DataFrame, items: DataFrame, text_col: str, item_id_col: str, item_text_col: str,
               window_words: int, block_bytes: int) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with what was found in its text as struct ``found``.

    Item windows are broadcast, at most ``block_bytes`` of item text at once. A
    larger item table is searched block by block; what the blocks find is put
    together by text.
    """
    scans = [_scanner(docs, w) for w in _item_blocks(items, item_id_col, item_text_col, window_words, block_bytes)]
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    if len(scans) == 1:
        return rows.select("row", scans[0]("text").alias("found"))
    key = F.sha2(F.coalesce("text", F.lit("")), 256)
    parts = [rows.select(key.alias("key"), scan("text").alias("found")).groupBy("key").agg(F.first("found").alias("found"))
             for scan in scans]
    together = parts[0]
    for part in parts[1:]:
        together = together.union(part)
    together = together.groupBy("key").agg(F.struct(
        F.first("found.n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("found.hits"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("found.items"))).alias("items")).alias("found"))
    return rows.withColumn("key", key).join(together, "key").select("row", "found")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Report which documents hold passages of test items, one row per input row.

    A window is ``window_words`` consecutive words of an item, or the whole item
    if it is shorter. Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``n_items``, ``items_sha256`` (of the sorted ids of
    occurring items, joined by commas), ``contaminated``.

    A null or empty text has no words and is clean. Items without words never
    occur; items without an id count as hits but not in ``n_items``. Repeated items
    count once. Other columns are not read.
    """
    found = _with_hits(docs.select(id_col, text_col), items, text_col, item_id_col, item_text_col,
                       window_words, block_bytes)
    n_hit = F.size("found.hits").cast("long")
    return found.select(
        F.col(f"row.{id_col}").alias("doc_id"), "found.n_words", n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def cut_words(text: str, hits: list[int]) -> str:
    """``text`` without the words at positions ``hits`` and what stands between them."""
    spans, kept, at = [m.span() for m in WORD.finditer(lower_ascii(text))], [], 0
    hit = sorted(hits)
    runs = np.split(np.array(hit), np.flatnonzero(np.diff(hit) > 1) + 1)
    for run in runs:
        kept.append(text[at:spans[run[0]][0]])
        at = spans[run[-1]][1]
    return "".join([*kept, text[at:]])


def remove_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                         item_text_col: str = "text", unit: str = "document",
                         window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove documents that hold a passage of a test item, or only the passages.

    ``unit`` is ``document`` or ``span``. Columns stay as they are; with ``span`` the
    text loses the hit words and everything between neighbouring ones.
    """
    if unit not in ("document", "span"):
        raise ValueError(f"unit is 'document' or 'span', not {unit!r}")
    found = _with_hits(docs, items, text_col, item_id_col, item_text_col, window_words, block_bytes)
    if unit == "document":
        return found.where(F.size("found.hits") == 0).select("row.*")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, list(h)) if len(h) else t for t, h in zip(texts, hits)], dtype=object)

    text = F.when(F.size("found.hits") > 0, cut(F.col("row")[text_col], "found.hits")).otherwise(F.col("row")[text_col])
    return found.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
