"""Align the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes. Where a token of each ends at the same byte,
the sequences can be cut, and the tokens between two cuts belong together. The shorter
list of ends is looked up in the longer one by galloping: steps that double until they
pass the value, then a binary search.

Tokens that end together are linked. One of the two then ends with the bytes of the
other, so two vocabularies allow only so many pairs as their tokens have bytes. The
table of all pairs and their counts is therefore small for a corpus of any size.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcount.session import checkpoint_root

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Words whose tokens a worker remembers before it starts afresh.
_KNOWN_WORDS = 1_000_000
_SHIFT = 32
#: Of the longest id.
_DIGITS = 5
_WHOLE = re.compile(r"(?:\A| )\s| \Z|▁")
#: Where the byte-level tokenizer splits a text before it looks for tokens.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"


def common_ends(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices in both rising arrays of the values they share.

    All values of ``short`` are looked up in ``long`` side by side. Each starts where it
    would lie if both rose evenly, gallops to either side until it is between two places,
    and halves what lies between them.
    """
    if not len(short):
        return np.zeros((2, 0), np.int64)
    padded = np.concatenate([[np.iinfo(np.int64).min], long, [np.iinfo(np.int64).max]])
    low = np.arange(len(short)) * len(long) // len(short)  # padded[low] < value <= padded[high]
    high, step = low + 1, 1
    while len(far := np.flatnonzero(padded[low] >= short)):
        high[far] = low[far]
        low[far] = np.maximum(low[far] - step, 0)
        step *= 2
    step = 1
    while len(far := np.flatnonzero(padded[high] < short)):
        low[far] = high[far]
        high[far] = np.minimum(high[far] + step, len(long) + 1)
        step *= 2
    while len(wide := np.flatnonzero(high - low > 1)):
        middle = (low[wide] + high[wide]) // 2
        under = padded[middle] < short[wide]
        low[wide] = np.where(under, middle, low[wide])
        high[wide] = np.where(under, high[wide], middle)
    found = np.flatnonzero(padded[high] == short)
    return found, high[found] - 1


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of each group in both sequences."""
    if len(ends_a) <= len(ends_b):
        return common_ends(ends_a, ends_b)
    return common_ends(ends_b, ends_a)[::-1]


def overlap_ranges(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A, the first token of B that shares a byte with it, and the one after the last.

    They are ranks of A's starts and ends among B's ends.
    """
    starts = np.concatenate([[0], ends_a[:-1]]) if len(ends_a) else ends_a
    return np.searchsorted(ends_b, starts, "right"), np.searchsorted(ends_b, ends_a, "left") + 1


class ByteTokens:
    """A byte-level vocabulary. It spells bytes that don't print in Latin-1 as the letters from U+0100 on."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        hidden = [*range(33), *range(127, 161), 173]
        byte_of = {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + i): b for i, b in enumerate(hidden)}
        pieces = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.spelled = [bytes(map(byte_of.__getitem__, p)) for p in pieces]
        special = {int(i) for i in self.tokenizer.get_added_tokens_decoder()}
        ranks = {s: i for i, s in enumerate(self.spelled) if i not in special}
        self.for_latin = tiktoken.Encoding("latin", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts, each with a space before it. Words in Latin script take a faster encoder with the same vocabulary."""
        return [self.for_latin.encode_ordinary(" " + t) if len(t) < 100 and t.isprintable() and max(t, default="") < "\u0180" else
                self.tokenizer.encode(" " + t, add_special_tokens=False).ids for t in texts]


class PieceTokens:
    """A vocabulary of pieces that writes a space as U+2581 and single bytes as ``<0xHH>``. It adds the space itself."""

    def __init__(self, path: str):
        import sentencepiece
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelled = [self._bytes(i) for i in range(self.tokenizer.vocab_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.tokenizer.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.tokenizer.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


@lru_cache
def _decimals() -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers up to the longest, with a comma after them, and which of these characters to show."""
    n, powers = np.arange(10 ** _DIGITS)[:, None], 10 ** np.arange(_DIGITS)[::-1]
    comma, digits = np.full_like(n, ord(",")), n // powers % 10 + ord("0")
    return np.hstack([digits, comma]).astype(np.uint8), np.hstack([(n >= powers) | (powers == 1), comma > 0])


def spelled_groups(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: the ids of all groups, in order."""
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    of_a = np.repeat(np.tile([True, False], len(last_a)), np.stack([sizes_a, sizes_b], 1).ravel())
    ids[of_a], ids[~of_a] = ids_a, ids_b
    digits, shown = _decimals()
    text, ends = digits[ids], np.cumsum(sizes_a + sizes_b) - 1
    text[ends - sizes_b, _DIGITS], text[ends, _DIGITS] = ord("|"), ord(";")
    return text[shown[ids]].tobytes()[:-1]


class Aligner:
    """Aligns the tokens of texts. Single words are tokenized once and then remembered.

    No token of either vocabulary goes on after a space that follows another character,
    so a word with the space before it shares no token with its neighbours. Texts with
    other white space after a space, or with U+2581, which pieces write for a space, are
    tokenized as a whole.
    """

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = ByteTokens(byte_file), PieceTokens(piece_file)
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in side.spelled]) for side in (self.a, self.b))
        self._forget()

    def _forget(self) -> None:
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}
        self.misspelled: set[str] = set()

    def _learn(self, texts: list[str]) -> None:
        """Remember the ids of texts as 32-bit numbers, and which texts a tokenizer doesn't spell out whole."""
        for side, known in ((self.a, self.known_a), (self.b, self.known_b)):
            for text, ids in zip(texts, side.encode(texts)):
                known[text] = array("i", ids).tobytes()
                if b"".join([side.spelled[i] for i in ids]) != b" " + text.encode():
                    self.misspelled.add(text)

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizers; none if one of them doesn't spell out the text."""
        words = [text] if _WHOLE.search(text) else text.split(" ")
        new = set(words).difference(self.known_a)
        if len(self.known_a) + len(new) > _KNOWN_WORDS:
            self._forget()
            new = set(words)
        self._learn(list(new))
        if self.misspelled and not self.misspelled.isdisjoint(words):
            words = []
        return tuple(np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for known in (self.known_a, self.known_b))

    def align(self, text: str | None) -> tuple:
        """The columns of ``ALIGNED`` for one text; ``pairs`` are linked ids, A's above B's, and ``times`` how often."""
        ids_a, ids_b = self.ids(text) if text else ([], [])
        if not len(ids_a):
            return 0, 0, 0, "", [], []
        last_a, last_b = groups_of(np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b]))
        digest = sha256(spelled_groups(ids_a, ids_b, last_a, last_b)).hexdigest()
        pairs, times = np.unique(ids_a[last_a].astype(np.int64) << _SHIFT | ids_b[last_b], return_counts=True)
        return len(ids_a), len(ids_b), len(last_a), digest, pairs, times


@lru_cache
def aligner_of(byte_file: str, piece_file: str) -> Aligner:
    """One for each worker."""
    return Aligner(byte_file, piece_file)


def aligned_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_file: str | None = None,
                      piece_file: str | None = None) -> DataFrame:
    """``doc_id`` and the columns of ``ALIGNED`` for every row of ``docs``, stored once.

    The tokenizer files default to those in the folder that TOKENIZER_DIR names. Names of
    special tokens in a text are plain text. A text that is null or empty, or that a
    tokenizer doesn't spell out whole, has no tokens.
    """
    files = (byte_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER),
             piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf(ALIGNED)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(*files)
        for texts in batches:
            yield pd.DataFrame([aligner.align(t) for t in texts],
                               columns=["n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    return docs.select(F.col(id_col).alias("doc_id"), aligned(text_col).alias("own")).select("doc_id", "own.*").checkpoint()


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all documents: ``a``, ``b``, ``links``."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    return each.groupBy(F.shiftright("link.pairs", _SHIFT).alias("a"), F.col("link.pairs").bitwiseAND((1 << _SHIFT) - 1).alias("b")).agg(
        F.sum("link.times").alias("links"))


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_file: str | None = None,
                 piece_file: str | None = None) -> DataFrame:
    """Align every document's tokens and rate its links by how common they are in all documents.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of
    tokens that end together), ``n_best`` (links that are the most common one of their
    token of B), ``count_sum`` (over the links, how often each occurs in all documents)
    and ``groups_sha256``. Rows stay apart even if they repeat. The table of pairs is sent
    to every worker; it has fewer rows than both vocabularies have bytes.
    """
    aligned = aligned_documents(docs, id_col, text_col, byte_file, piece_file)
    counts = (link_counts(aligned).select((F.shiftleft("a", _SHIFT) + F.col("b")).alias("pair"), "b", "links")
              .orderBy("pair").toPandas())
    best = (counts["links"] == counts.groupby("b")["links"].transform("max")).to_numpy(bool)
    shared = docs.sparkSession.sparkContext.broadcast((counts["pair"].to_numpy(), counts["links"].to_numpy(), best))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def rated(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, links, is_best = shared.value
        out = []
        for own, n in zip(pairs, times):
            at = np.searchsorted(known, own)
            out.append((n.sum(), n[is_best[at]].sum(), (links[at] * n).sum()) if len(own) else (0, 0, 0))
        return pd.DataFrame(out, columns=["n_links", "n_best", "count_sum"])

    return aligned.withColumn("rated", rated("pairs", "times")).select(
        "doc_id", "n_a", "n_b", "n_groups", "rated.*", "groups_sha256")
