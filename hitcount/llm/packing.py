"""Pack tokenized documents into as few training sequences as possible.

Documents are cut into pieces of at most one sequence. Full pieces are sequences
already. The others are dealt into groups, and each group is packed by a grouping
genetic algorithm: a child takes whole well-filled bins from one parent, drops the
other parent's bins that hold the same pieces, and puts the displaced pieces back
by best fit. Every group evolves on several islands, which pass their best packing
on to the next island between epochs. What lies in the emptiest sequences of all groups
is then packed anew in fewer groups, until one is left.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from unicodedata import is_normalized, normalize
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitcount.session import checkpoint_root, checkpoint_rows

SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
#: Token that ends every document.
END_TOKEN = 1
#: Pieces that evolve together, on average.
GROUP_PIECES = 3000
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN = 12
#: Small groups get more children, until so many pieces have been dealt in all.
DEALT_PIECES = 36_000
#: Share of a group's sequences, the emptiest ones, that are packed again together with those of other groups.
SPARE = 0.1
_KNOWN_WORDS = 1_200_000
#: Displaced pieces, the longest ones, that are tried together with another one.
_PAIRS = 3
#: Byte-level vocabularies spell bytes that aren't printable in Latin-1 as the letters from U+0100 on, in their order.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
PIECE = "piece int, start long, length long, ids_crc32 long"


def _ends_in_letter(text: str) -> bool:
    """Whether the tokenizer sees a letter at the end; it normalizes first, which can leave a combining mark there."""
    return normalize("NFC", text).lower()[-1:].isalpha()


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit bytes; words without white space never share a token.

    A worker keeps one for each tokenizer file, so it tokenizes a word once.
    """

    by_file: dict[str, WordTokens] = {}

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)

    @classmethod
    def of(cls, path: str) -> WordTokens:
        if path not in cls.by_file:
            cls.by_file[path] = cls(path)
        return cls.by_file[path]

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        text = word.decode()
        if word[-1:] in b".," and _ends_in_letter(text[:-1]):  # punctuation after a letter is a token of its own
            out = self[word[:-1]] + self[word[-1:]]
        elif text.isalpha() and text == text.lower() and is_normalized("NFC", text):  # as the tokenizer would leave it
            spelled = word.decode("latin-1").translate(_BYTE_LETTERS)
            out = np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()
        else:
            out = self.encode(text)
        self[word] = out
        return out

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text. Texts that may spell a special token are not taken apart."""
        if not text:
            return b""
        if "<|" in text:
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


def cut(ids: bytes, sequence_tokens: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, checksum) of each piece of a document."""
    n = 4 * sequence_tokens
    return [(k, at // 4, len(ids[at:at + n]) // 4, crc32(ids[at:at + n])) for k, at in enumerate(range(0, len(ids), n))]


def tokenized_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None,
                     sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return (``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``) for every piece of every document.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    end = np.array([END_TOKEN], "<u4").tobytes()

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = WordTokens.of(path)
        names = ("piece", "start", "length", "ids_crc32")
        for texts in batches:
            yield pd.Series([[dict(zip(names, p)) for p in cut(tokens.ids(t) + end, sequence_tokens)] for t in texts])

    return docs.select(F.col(id_col).alias("doc_id"), F.explode(pieces(text_col)).alias("p")).select("doc_id", "p.*")


class Packing:
    """Bins of piece numbers with the room left in each."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]] | None = None):
        self.lengths, self.capacity, self.bins = lengths, capacity, bins or []
        self.room = [capacity - sum(lengths[i] for i in b) for b in self.bins]

    def best_fit(self, pieces: list[int]) -> Packing:
        """Put each piece, longest first, where it leaves the least room."""
        open_bins = sorted((r, k) for k, r in enumerate(self.room) if r)
        for i in sorted(pieces, key=lambda i: -self.lengths[i]):
            n = self.lengths[i]
            at = bisect_left(open_bins, (n, -1))
            if at < len(open_bins):
                room, k = open_bins.pop(at)
                self.bins[k].append(i)
            else:
                room, k = self.capacity, len(self.bins)
                self.bins.append([i])
                self.room.append(room)
            self.room[k] = room - n
            if self.room[k]:
                insort(open_bins, (self.room[k], k))
        return self

    def swap_in(self, pieces: list[int]) -> list[int]:
        """Put a piece in the place of one or two shorter ones, or two in the place of one, where a bin gets fuller.

        Returns the pieces left over, which are easier to place.
        """
        n, left = self.lengths, sorted(pieces, key=lambda i: -self.lengths[i])
        for b, own in enumerate(self.bins):
            room, best = self.room[b], (0, None, None)
            if not room or not left:
                continue
            sizes = [-n[i] for i in left]
            outs = [(i,) for i in own] + [(i, j) for k, i in enumerate(own) for j in own[:k]][:6]
            for out in outs:
                least = sum(n[i] for i in out)
                at = bisect_left(sizes, -(least + room))
                if at < len(left) and n[left[at]] - least > best[0]:
                    best = n[left[at]] - least, out, (left[at],)
                for first in left[:_PAIRS] if len(out) == 1 else []:
                    at = bisect_left(sizes, n[first] - least - room)
                    if at < len(left) and left[at] != first and n[first] + n[left[at]] - least > best[0]:
                        best = n[first] + n[left[at]] - least, out, (first, left[at])
            if best[0]:
                gain, out, into = best
                self.bins[b] = [i for i in own if i not in out] + list(into)
                self.room[b] -= gain
                left = sorted([i for i in left if i not in into] + list(out), key=lambda i: -n[i])
        return left

    def fitness(self) -> float:
        """Fewer bins are better; among equals, uneven ones, whose room is all in one place."""
        return sum((1 - r / self.capacity) ** 2 for r in self.room) / max(1, len(self.bins))

    def crossed(self, other: Packing, rng: np.random.Generator) -> Packing:
        """A child of both: fully used bins of ``other`` go in whole, then displaced pieces find new places."""
        ranked = np.argsort(other.room, kind="stable")
        chosen = [k for k in ranked[:max(1, len(ranked) // 2)] if rng.random() < 0.5]
        injected = {i for k in chosen for i in other.bins[k]}
        kept, displaced = [], []
        worst = sorted(self.room)[-max(1, len(self.room) // 50)]
        for b, room in zip(self.bins, self.room):
            if room >= max(worst, 1) or not injected.isdisjoint(b):
                displaced += [i for i in b if i not in injected]
            else:
                kept.append(list(b))
        child = Packing(self.lengths, self.capacity, kept + [list(other.bins[k]) for k in chosen])
        return child.best_fit(child.swap_in(displaced))


def _from_bins(lengths: list[int], capacity: int, bin_of: np.ndarray) -> Packing:
    bins: dict[int, list[int]] = {}
    for i, b in enumerate(bin_of.tolist()):
        bins.setdefault(b, []).append(i)
    return Packing(lengths, capacity, list(bins.values()))


def evolve(lengths: list[int], capacity: int, parents: list[np.ndarray], seed: list[int]) -> np.ndarray:
    """The bin of each piece in the best packing found from ``parents`` (bins of each piece)."""
    rng, everything = np.random.default_rng(seed), list(range(len(lengths)))
    population = [_from_bins(lengths, capacity, p) for p in parents]
    if not population:
        population.append(Packing(lengths, capacity).best_fit(everything))
    least = -(-sum(lengths) // capacity)
    while len(population) < POPULATION:
        first = rng.permutation(len(lengths))[:len(lengths) // 4].tolist()
        population.append(Packing(lengths, capacity).best_fit(first).best_fit(list(set(everything).difference(first))))
    for _ in range(max(CHILDREN, DEALT_PIECES // max(1, len(lengths)))):
        population.sort(key=lambda p: (len(p.bins), -p.fitness()))
        if len(population[0].bins) <= least:
            break
        a, b = rng.choice(POPULATION, 2, replace=False)
        population[-1] = population[a].crossed(population[b], rng)
    best = min(population, key=lambda p: (len(p.bins), -p.fitness()))
    out = np.zeros(len(lengths), np.int64)
    for k, b in enumerate(best.bins):
        out[b] = k
    return out


def _epoch(number: int, capacity: int):
    """Evolve one group on one island. ``spare`` marks the pieces in its emptiest bins."""
    def step(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("row", ignore_index=True)
        parents = [batch[c].to_numpy() for c in ("own_bin", "guest_bin") if batch[c].iat[0] >= 0]
        seed = [int(batch["group"].iat[0]), int(batch["island"].iat[0]), number]
        best = evolve(batch["length"].tolist(), capacity, parents, seed)
        fill = np.bincount(best, batch["length"])
        place = np.argsort(np.argsort(fill, kind="stable"))
        return batch.assign(own_bin=best, spare=place[best] < 1 + SPARE * len(fill))[
            ["row", "length", "group", "island", "own_bin", "spare"]]
    return step


def _packed_in_groups(pieces: DataFrame, n_pieces: int, capacity: int, n_groups: int, turn: int, islands: int,
                      epochs: int) -> DataFrame:
    """The best packing of each group: ``row``, ``length``, ``group``, ``own_bin``, ``spare``."""
    state = (pieces.select("row", "length", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(n_groups)).alias("group"))
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
             .withColumns({"own_bin": F.lit(-1).cast("long"), "guest_bin": F.lit(-1).cast("long")}))
    columns = "row long, length long, group long, island int, own_bin long, spare boolean"
    for epoch in range(epochs):
        evolved = state.groupBy("group", "island").applyInPandas(_epoch(epochs * turn + epoch, capacity), columns)
        state = checkpoint_rows(evolved, n_pieces * islands, costly=True)
        if epoch + 1 < epochs:
            guests = state.select("row", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"),
                                  F.col("own_bin").alias("guest_bin"))
            state = state.join(guests, ["row", "island"])
    best = (state.groupBy("group", "island").agg(F.max("own_bin").alias("bins")).groupBy("group")
            .agg(F.min(F.struct("bins", "island")).alias("best")).select("group", "best.island"))
    return state.join(best, ["group", "island"]).drop("island")


def pack_sequences(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES,
                   islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which has a ``length`` from 1 to ``sequence_tokens``.

    Every piece is in one sequence, and the offsets in a sequence leave no gap.
    Repeated rows are pieces of their own. Groups are dealt by row, so their size
    doesn't depend on any key. Each turn packs about a tenth of the pieces of the one
    before, so the number of turns grows with the logarithm of the rows. No rows give no rows.
    """
    checkpoint_root(pieces.sparkSession)
    rows = pieces.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("own"), "length").checkpoint()
    loose, turn, settled = rows.where(F.col("length") < sequence_tokens).select("row", "length"), 0, None
    while True:
        n_loose = loose.count()
        n_groups = -(-n_loose // group_pieces) or 1
        packed = _packed_in_groups(loose, n_loose, sequence_tokens, n_groups, turn, islands, epochs)
        # Sequences of group g are g, g + n_groups, ... of their turn; full pieces get negative numbers.
        numbered = packed.withColumn("sequence_id", F.col("own_bin") * n_groups + F.col("group") + F.lit(turn << 48))
        done = (numbered if n_groups == 1 else numbered.where("not spare")).select("row", "length", "sequence_id")
        settled = done if settled is None else settled.union(done)
        if n_groups == 1:
            break
        loose, turn = packed.where("spare").select("row", "length"), turn + 1
    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = settled.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long"))).select(
        "row", "sequence_id", "offset")
    full = rows.where(F.col("length") >= sequence_tokens).select(
        "own", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return rows.join(placed, "row").select("own", "sequence_id", "offset").union(full).select(
        *(F.col("own")[c].alias(c) for c in pieces.columns), "sequence_id", "offset")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack whole documents; one row per piece.

    Columns: ``doc_id``, ``piece``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``. A null or empty text is its end token alone.
    Only documents longer than a sequence are cut. Other columns are not read.
    """
    return pack_sequences(tokenized_pieces(docs, id_col, text_col, tokenizer_file, sequence_tokens), sequence_tokens)
