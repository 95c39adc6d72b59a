"""Find personal data by patterns and by a recurrent network that reads characters.

Patterns miss data that runs into its neighbour, such as a phone number followed by an
IP address. A bidirectional long short-term memory reads the shapes of characters around
digits and @ signs. A conditional random field on top of it chooses the best sequence
of labels. The network learns from what the patterns find, also placed side by side.

Every kind needs a digit or an @ sign, so only windows with one are decoded. Windows
overlap by half. A document keeps the set of spans without overlap that most windows
agree on, and only spans that are plausible by their numbers.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcount.llm.personal_patterns import KINDS, PATTERNS, find_emails, find_patterns, is_plausible
from hitcount.llm.samples import draw_rows

#: Most documents with a digit or an @ sign that the network is fitted on.
TRAINING_DOCS = 1500
#: Windows that training goes through, made of labelled spans and the text between them.
TRAINING_WINDOWS = 6000
WINDOW, STRIDE = 96, 48
UNITS = 20
#: Label 0 is other text; each kind has one label for its first character and one for the rest.
LABELS = 1 + 2 * len(KINDS)
SPAN = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
_TELLING = re.compile("[0-9@]")
#: Characters that keep their shape; all digits look alike, and so do ASCII letters, other letters, and the rest.
_SHAPES = " @.+-()_%:,=\"'/\n"
_DIGIT, _LETTER, _OTHER_LETTER, _OTHER, _PAD = range(len(_SHAPES), len(_SHAPES) + 5)
_CODES = np.array([_SHAPES.find(chr(c)) if chr(c) in _SHAPES else _DIGIT if chr(c).isdigit() else
                   _LETTER if chr(c).isalpha() else _OTHER for c in range(128)], np.uint8)


def shapes_of(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _CODES[np.minimum(points, 127)], _OTHER_LETTER)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Memory:
    """A long short-term memory for one direction: weights from the character (bias included) and from its state."""

    of_shape: np.ndarray
    of_state: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator, units: int) -> Memory:
        own = cls(rng.normal(0, 0.3, (_PAD + 1, 4 * units)).astype(np.float32),
                  rng.normal(0, units ** -0.5, (units, 4 * units)).astype(np.float32))
        own.of_shape[:, units:2 * units] += 1  # remember at first
        return own

    def run(self, shapes: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each character, (windows, characters, units), and what ``backward`` needs."""
        u = len(self.of_state)
        state = cell = np.zeros((len(shapes), u), np.float32)
        states, tape = np.empty((*shapes.shape, u), np.float32), []
        for t in range(shapes.shape[1]):
            raw = self.of_shape[shapes[:, t]] + state @ self.of_state
            gates, new = _sigmoid(raw[:, :3 * u]), np.tanh(raw[:, 3 * u:])
            before, cell = cell, gates[:, u:2 * u] * cell + gates[:, :u] * new
            shown = np.tanh(cell)
            tape.append((state, before, gates, new, shown))
            state = gates[:, 2 * u:] * shown
            states[:, t] = state
        return states, tape

    def backward(self, shapes: np.ndarray, tape: list, d_states: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weights, by backpropagation through time."""
        u, d_shape, d_own = len(self.of_state), np.zeros_like(self.of_shape), np.zeros_like(self.of_state)
        d_state = d_cell = np.zeros((len(shapes), u), np.float32)
        for t in reversed(range(shapes.shape[1])):
            state, before, gates, new, shown = tape[t]
            put, keep, show = gates[:, :u], gates[:, u:2 * u], gates[:, 2 * u:]
            d_state = d_state + d_states[:, t]
            d_cell = d_cell + d_state * show * (1 - shown ** 2)
            d_gates = np.hstack([d_cell * new, d_cell * before, d_state * shown]) * gates * (1 - gates)
            d_raw = np.hstack([d_gates, d_cell * put * (1 - new ** 2)])
            d_own += state.T @ d_raw
            np.add.at(d_shape, shapes[:, t], d_raw)
            d_state, d_cell = d_raw @ self.of_state.T, d_cell * keep
        return [d_shape, d_own]


@dataclass
class SpanTagger:
    """Both directions, the labels' scores from their states, and the scores of label pairs."""

    ahead: Memory
    back: Memory
    out: np.ndarray
    moves: np.ndarray

    @classmethod
    def new(cls, units: int = UNITS, seed: int = 3) -> SpanTagger:
        rng = np.random.default_rng(seed)
        return cls(Memory.new(rng, units), Memory.new(rng, units),
                   rng.normal(0, 0.1, (2 * units + 1, LABELS)).astype(np.float32), np.zeros((LABELS, LABELS), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.of_shape, self.ahead.of_state, self.back.of_shape, self.back.of_state, self.out, self.moves]

    def _states(self, shapes: np.ndarray) -> tuple[np.ndarray, list, list]:
        ahead, tape = self.ahead.run(shapes)
        back, back_tape = self.back.run(shapes[:, ::-1])
        return np.concatenate([ahead, back[:, ::-1]], axis=2), tape, back_tape

    def loss_and_gradients(self, shapes: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of the labels of a window, and its gradients."""
        n, length = shapes.shape
        states, tape, back_tape = self._states(shapes)
        scores = (states @ self.out[:-1] + self.out[-1]).astype(np.float64)
        first, last = np.empty_like(scores), np.zeros_like(scores)
        first[:, 0] = scores[:, 0]
        for t in range(1, length):
            first[:, t] = scores[:, t] + _log_sum(first[:, t - 1, :, None] + self.moves, 1)
        for t in reversed(range(length - 1)):
            last[:, t] = _log_sum(self.moves + (scores[:, t + 1] + last[:, t + 1])[:, None], 2)
        total = _log_sum(first[:, -1], 1)
        d = np.exp(first + last - total[:, None, None])
        pairs = np.exp(first[:, :-1, :, None] + self.moves + (scores[:, 1:] + last[:, 1:])[:, :, None] - total[:, None, None, None])
        d_moves, rows = pairs.sum(axis=(0, 1)), np.arange(n)[:, None]
        told = np.take_along_axis(scores, labels[:, :, None], 2).sum() + self.moves[labels[:, :-1], labels[:, 1:]].sum()
        np.add.at(d_moves, (labels[:, :-1], labels[:, 1:]), -1)
        d[rows, np.arange(length), labels] -= 1
        d = (d / n).astype(np.float32)
        d_out = np.vstack([np.tensordot(states, d, ([0, 1], [0, 1])), d.sum(axis=(0, 1))[None]])
        d_states, u = d @ self.out[:-1].T, len(self.ahead.of_state)
        return (total.sum() - told) / n, [
            *self.ahead.backward(shapes, tape, d_states[:, :, :u]),
            *self.back.backward(shapes[:, ::-1], back_tape, d_states[:, ::-1, u:]), d_out, (d_moves / n).astype(np.float32)]

    def fit(self, shapes: np.ndarray, labels: np.ndarray, epochs: int = 3, batch: int = 64, rate: float = 0.02, seed: int = 3) -> SpanTagger:
        """Adam over batches of windows."""
        rng, weights, step = np.random.default_rng(seed), self.weights(), 0
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for epoch in range(epochs):
            order = rng.permutation(len(shapes))
            for at in range(0, len(order), batch):
                step += 1
                _, gradients = self.loss_and_gradients(shapes[order[at:at + batch]], labels[order[at:at + batch]])
                for w, m, s, g in zip(weights, mean, square, gradients):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * 0.3 ** epoch * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        return self

    def decode(self, shapes: np.ndarray) -> np.ndarray:
        """The best sequence of labels for each window."""
        scores = self._states(shapes)[0] @ self.out[:-1] + self.out[-1]
        best, came_from = scores[:, 0], []
        for t in range(1, shapes.shape[1]):
            ways = best[:, :, None] + self.moves
            came_from.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        labels = [best.argmax(axis=1)]
        for back in reversed(came_from):
            labels.append(np.take_along_axis(back, labels[-1][:, None], 1)[:, 0])
        return np.stack(labels[::-1], axis=1)


def windows_of(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an @ sign."""
    out, at = [], _TELLING.search(text)
    while at:
        first = max(0, at.start() // STRIDE - 1)
        out += [k * STRIDE for k in range(first, at.start() // STRIDE + 1) if not out or k * STRIDE > out[-1]]
        at = _TELLING.search(text, (at.start() // STRIDE + 1) * STRIDE)
    return out


def spans_of(labels: list[int]) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of each run of labels that begins with a kind's first one."""
    at = 0
    while at < len(labels):
        end = at + 1
        if labels[at] % 2:
            while end < len(labels) and labels[end] == labels[at] + 1:
                end += 1
            yield KINDS[labels[at] // 2], at, end
        at = end


def follows_rules(kind: str, found: str) -> bool:
    """Whether a pattern would take the whole of ``found`` if nothing stood beside it."""
    if kind == "email":
        return find_emails(found) == [(0, len(found))]
    return bool(PATTERNS[kind].fullmatch(found)) and is_plausible(kind, found)


def best_together(votes: dict[tuple[str, int, int], int]) -> list[tuple[str, int, int]]:
    """The spans without overlap that have the most votes in all, each counted for its length."""
    spans = sorted(votes, key=lambda s: (s[2], s))
    ends, totals, chosen = [s[2] for s in spans], [0], []
    for i, (kind, start, end) in enumerate(spans):
        before = bisect_right(ends, start, 0, i)
        with_it = totals[before] + votes[spans[i]] * (end - start)
        chosen.append(before if with_it > totals[i] else None)
        totals.append(max(totals[i], with_it))
    out, i = [], len(spans)
    while i:
        if chosen[i - 1] is None:
            i -= 1
        else:
            out.append(spans[i - 1])
            i = chosen[i - 1]
    return out[::-1]


def without_overlap(spans: Iterable[tuple[str, int, int]], taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The ``spans`` that share no character with those in ``taken``."""
    starts, ends = [], []
    for _, start, end in sorted(taken, key=lambda s: s[1:]):
        if ends and start < ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    before = {s: bisect_left(starts, s[2]) for s in spans}  # taken stretches that start before the span's end
    return [s for s, n in before.items() if not n or ends[n - 1] <= s[1]]


def find_spans(texts: list[str | None], tagger: SpanTagger | None, batch: int = 512) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, whether a pattern found it) for each text, by kind and start."""
    windows = [(i, at) for i, t in enumerate(texts) if t and tagger for at in windows_of(t)]
    shapes = {i: shapes_of(texts[i]) for i, _ in windows}
    votes: dict[int, Counter] = {}
    for first in range(0, len(windows), batch):
        own = windows[first:first + batch]
        data = np.full((len(own), WINDOW), _PAD)
        for row, (i, at) in zip(data, own):
            piece = shapes[i][at:at + WINDOW]
            row[:len(piece)] = piece
        for (i, at), labels in zip(own, tagger.decode(data).tolist()):
            for kind, start, end in spans_of(labels):
                cut = (start == 0 and at) or (end == WINDOW and at + end < len(texts[i]))
                if not cut and follows_rules(kind, texts[i][at + start:at + end]):
                    votes.setdefault(i, Counter())[kind, at + start, at + end] += 1
    out = []
    for i, text in enumerate(texts):
        sure = find_patterns(text) if text else []
        free = {s: votes[i][s] for s in without_overlap(votes.get(i, ()), sure)}
        found = [(*s, True) for s in sure] + [(*s, False) for s in best_together(free)]
        out.append(sorted(found, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def training_windows(texts: list[str], n: int = TRAINING_WINDOWS, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Shapes and labels of ``n`` windows, made of spans that patterns find in ``texts`` and the text between them.

    Up to three spans stand side by side with one space between them. Long numbers that a
    pattern takes but its rules reject may hold personal data, so they are left out.
    """
    spans, fillers = [], []
    for text in texts:
        found = find_patterns(text)
        spans += [(kind, text[a:b]) for kind, a, b in found]
        doubtful = [m.span() for p in PATTERNS.values() for m in p.finditer(text) if len(re.findall("[0-9]", m.group())) > 7]
        at = 0
        for a, b in sorted({(a, b) for _, a, b in found}.union(doubtful)) + [(len(text), len(text))]:
            if a > at:
                fillers.append(text[at:a])
            at = max(at, b)
    if not spans:
        return np.zeros((2, 0, WINDOW), np.int64)
    rng, by_kind = np.random.default_rng(seed), {k: [t for kind, t in spans if kind == k] for k in KINDS}
    kinds, telling = [k for k in KINDS if by_kind[k]], [f for f in fillers if _TELLING.search(f)] or fillers
    shapes, labels = np.full((n, WINDOW), _PAD), np.zeros((n, WINDOW), np.int64)

    def some(pool: list[str]) -> str:
        return pool[rng.integers(len(pool))] if pool else " "

    for row, own in zip(shapes, labels):
        parts = [(None, some(fillers)[-int(rng.integers(1, 60)):])]
        for k in range(rng.choice([0, 1, 1, 1, 2, 3])):
            kind = kinds[rng.integers(len(kinds))]
            parts += [(None, " ")] * (k > 0) + [(kind, some(by_kind[kind]))]
        around = some(telling if len(parts) == 1 else fillers)
        at = int(rng.integers(len(around))) if len(parts) == 1 else 0
        parts.append((None, around[at:at + WINDOW]))
        text, told = "".join(t for _, t in parts), []
        for kind, t in parts:
            first = 2 * KINDS.index(kind) + 1 if kind else 0
            told += [first] + [first + 1 if kind else 0] * (len(t) - 1) if t else []
        start = int(rng.integers(max(1, len(text) - WINDOW + 1)))
        piece = shapes_of(text[start:start + WINDOW])
        row[:len(piece)], own[:len(piece)] = piece, told[start:start + WINDOW]
    return shapes, labels


def fit_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_docs: int = TRAINING_DOCS) -> SpanTagger | None:
    """Fit a network on at most ``training_docs`` documents with a digit or an @ sign, drawn by a hash of their id.

    Rows without id or text are left out. None if the patterns find nothing in them.
    """
    telling = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().where(F.col("text").rlike("[0-9@]"))
    near = F.expr(f"regexp_extract_all(text, '(?s).{{0,60}}[0-9@].{{0,{WINDOW}}}', 0)")
    rows = draw_rows(telling.select("id", F.slice(near, 1, 50).alias("near")), "id", training_docs).collect()
    shapes, labels = training_windows([piece for r in rows for piece in r.near])
    return SpanTagger.new().fit(shapes, labels) if len(shapes) else None


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, one row per input row.

    A span has ``kind`` (email, ip, card or phone), ``start`` and ``end`` in characters
    and ``by_pattern``, which is false for what only the network found. Spans are ordered by
    kind and start. A null or empty text has none. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(SPAN)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "by_pattern")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s)) for s in own] for own in find_spans(texts.tolist(), shared.value)], dtype=object)

    return docs.select(F.col(id_col).alias("doc_id"), spans(text_col).alias("spans"))
