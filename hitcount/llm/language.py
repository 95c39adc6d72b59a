"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent units read each word's bytes, one from either end, and the
two states label every position with a distribution over the languages. A
document's distribution is the mean over its positions. The states start afresh
at white space, so equal words get equal labels and each distinct word is run
once per worker.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitcount.llm.samples import draw_from_groups

#: Documents that the network is fitted on, by each language's share of all.
TRAINING_DOCS = 4000
#: A rarer language still gets so many documents, or all it has.
LANGUAGE_DOCS = 100
UNITS = 8
UNKNOWN = "und"
#: Longer words are read in pieces of so many bytes.
PIECE = 32
_KNOWN_WORDS = 600_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """One gated recurrent unit: weights from the byte, from the last state, and biases, for each gate."""

    of_byte: np.ndarray
    of_state: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator, units: int) -> Direction:
        return cls(rng.normal(0, 0.3, (256, 3 * units)).astype(np.float32),
                   rng.normal(0, units ** -0.5, (units, 3 * units)).astype(np.float32))

    def run(self, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte of equally long words, (words, bytes, units), and what backward() needs."""
        n, length = data.shape
        u = len(self.of_state)
        state, states, tape = np.zeros((n, u), np.float32), np.empty((n, length, u), np.float32), []
        for t in range(length):
            seen = self.of_byte[data[:, t]]
            gates = _sigmoid(seen[:, :2 * u] + state @ self.of_state[:, :2 * u])
            reset, update = gates[:, :u], gates[:, u:]
            gated = reset * state
            candidate = np.tanh(seen[:, 2 * u:] + gated @ self.of_state[:, 2 * u:])
            if keep:
                tape.append((state, reset, update, gated, candidate))
            state = candidate + update * (state - candidate)
            states[:, t] = state
        return states, tape

    def backward(self, data: np.ndarray, tape: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``of_byte`` and ``of_state``, by backpropagation through time."""
        u = len(self.of_state)
        d_byte, d_own = np.zeros_like(self.of_byte), np.zeros_like(self.of_state)
        d_state = np.zeros_like(d_states[:, 0])
        for t in reversed(range(data.shape[1])):
            state, reset, update, gated, candidate = tape[t]
            d_state = d_state + d_states[:, t]
            d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_gated = d_candidate @ self.of_state[:, 2 * u:].T
            d_reset = d_gated * state * reset * (1 - reset)
            d_gates = np.hstack([d_reset, d_update])
            d_own[:, :2 * u] += state.T @ d_gates
            d_own[:, 2 * u:] += gated.T @ d_candidate
            np.add.at(d_byte, data[:, t], np.hstack([d_gates, d_candidate]))
            d_state = d_state * update + d_gated * reset + d_gates @ self.of_state[:, :2 * u].T
        return d_byte, d_own


def pieces_of(word: bytes) -> list[bytes]:
    return [word[i:i + PIECE] for i in range(0, len(word), PIECE)]


def words_of(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


@dataclass
class ByteTagger:
    """The network. ``languages`` are its labels, in order."""

    languages: list[str]
    forward: Direction
    backward: Direction
    out: np.ndarray
    #: Rows of ``sums`` by word: the probabilities of a word's positions, added up.
    known: dict[bytes, int] = field(default_factory=dict)
    sums: np.ndarray | None = None

    @classmethod
    def new(cls, languages: list[str], units: int = UNITS, seed: int = 7) -> ByteTagger:
        rng = np.random.default_rng(seed)
        return cls(languages, Direction.new(rng, units), Direction.new(rng, units),
                   rng.normal(0, 0.1, (2 * units + 1, len(languages))).astype(np.float32))

    def label(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities at every position of equally long words, (words, bytes, languages)."""
        ahead, _ = self.forward.run(data)
        back, _ = self.backward.run(data[:, ::-1])
        return self._softmax(np.concatenate([ahead, back[:, ::-1]], axis=2))

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.out[:-1] + self.out[-1]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, data: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy over all positions; ``targets`` has a label for each word."""
        ahead, tape = self.forward.run(data, keep=True)
        back, back_tape = self.backward.run(data[:, ::-1], keep=True)
        states = np.concatenate([ahead, back[:, ::-1]], axis=2)
        d = self._softmax(states)
        d[np.arange(len(data)), :, targets] -= 1
        d /= data.size
        u = ahead.shape[2]
        d_out = np.vstack([np.einsum("ntu,ntl->ul", states, d), d.sum(axis=(0, 1))[None]])
        d_states = d @ self.out[:-1].T
        return [*self.forward.backward(data, tape, d_states[:, :, :u]),
                *self.backward.backward(data[:, ::-1], back_tape, d_states[:, ::-1, u:]), d_out]

    def fit(self, words: list[bytes], targets: np.ndarray, epochs: int = 3, batch: int = 256, rate: float = 0.01,
            seed: int = 7) -> ByteTagger:
        """Adam over batches of equally long words."""
        rng, by_length = np.random.default_rng(seed), defaultdict(list)
        for i, w in enumerate(words):
            by_length[len(w)].append(i)
        batches = []
        for own in by_length.values():
            own = rng.permutation(own)
            batches += [own[i:i + batch] for i in range(0, len(own), batch)]
        weights = [self.forward.of_byte, self.forward.of_state, self.backward.of_byte, self.backward.of_state, self.out]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for epoch in range(epochs):
            for k in rng.permutation(len(batches)):
                data = np.frombuffer(b"".join(words[i] for i in batches[k]), np.uint8).reshape(len(batches[k]), -1)
                step += 1
                for w, m, s, g in zip(weights, mean, square, self.gradients(data, targets[batches[k]])):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * 0.4 ** epoch * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        return self

    def _learn_words(self, words: set[bytes]) -> None:
        """Label new words and remember their sums."""
        if self.sums is None or len(self.known) + len(words) > _KNOWN_WORDS:
            self.known, self.sums = {}, np.zeros((0, len(self.languages)), np.float32)
        first, by_length = len(self.known), defaultdict(list)
        for i, word in enumerate(words):
            self.known[word] = first + i
            for piece in pieces_of(word):
                by_length[len(piece)].append((i, piece))
        new = np.zeros((len(words), len(self.languages)), np.float32)
        for length, own in by_length.items():
            for at in range(0, len(own), 4096):
                rows, pieces = zip(*own[at:at + 4096])
                data = np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), length)
                np.add.at(new, list(rows), self.label(data).sum(axis=1))
        self.sums = np.concatenate([self.sums, new])

    def pool(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and probability of each text; ``und`` and 0 for a text without a letter."""
        split = [words_of(t) if self.languages and any(map(str.isalpha, t or "")) else [] for t in texts]
        out, at = [], 0
        while at < len(split):
            first, words = at, set()
            while at < len(split) and len(words) < _KNOWN_WORDS // 2:
                words.update(split[at])
                at += 1
            if new := words.difference(self.known):
                self._learn_words(words if len(self.known) + len(new) > _KNOWN_WORDS else new)
            out += [self._pooled(own) for own in split[first:at]]
        return out

    def _pooled(self, words: list[bytes]) -> tuple[str, float]:
        if not words:
            return UNKNOWN, 0.0
        share = self.sums[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def fit_tagger(docs: DataFrame, among: Column, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
               training_docs: int = TRAINING_DOCS, words_per_doc: int = 100) -> ByteTagger:
    """Fit a network on about ``training_docs`` rows of ``docs`` where ``among`` holds.

    Every language among these rows is learned, however rare: each has at least
    ``LANGUAGE_DOCS`` documents in the draw, or all of its own. Rows without id, text or language are left out. Of each text up to ``words_per_doc``
    words are drawn. Without any row the network knows no language and answers
    ``und``.
    """
    labelled = (docs.where(among).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
                .dropna())
    rows = (draw_from_groups(labelled, "id", "lang", training_docs, LANGUAGE_DOCS).dropDuplicates(["id", "lang"])
            .select("id", "lang", F.slice(F.shuffle(F.split("text", r"\s+"), F.lit(7)), 1, words_per_doc).alias("words"))
            .orderBy("id", "lang").toPandas())
    languages = sorted(rows["lang"].unique())
    words, targets = [], []
    for lang, own in zip(rows["lang"], rows["words"]):
        pieces = [p for w in own if w for p in pieces_of(w.encode())]
        words += pieces
        targets += [languages.index(lang)] * len(pieces)
    tagger = ByteTagger.new(languages)
    return tagger.fit(words, np.array(targets)) if words else tagger


def identify_language(docs: DataFrame, tagger: ByteTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), one row per input row.

    A text that is null or has no letter is ``und`` with score 0. Nothing but the
    text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(shared.value.pool(texts.tolist()), columns=["lang_pred", "score"])

    return (docs.select(F.col(id_col).alias("doc_id"), identify(text_col).alias("found"))
            .select("doc_id", "found.lang_pred", "found.score"))
