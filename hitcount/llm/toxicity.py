"""Toxic documents by a chain of linear classifiers.

Categories are predicted one after another, and each model also sees the
probabilities of the categories before it. While a chain is trained, those come
from models that did not see the document (out-of-fold predictions), as they
will for new documents.

The features are words and beginnings of words, as shares of the text. A
document's score is then a sum over its words, so scoring looks up each distinct
word once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcount.llm.samples import draw_rows

#: Most labelled documents that a chain is fitted on.
TRAINING_DOCS = 6000
FOLDS = 3
#: Features that a model keeps: those whose share differs most between the classes.
FEATURES = 400
_DIMENSIONS = 1 << 20
#: Entries of the training documents that are counted at once.
_BLOCK = 1 << 20
#: Bytes in the beginnings of words that serve as features.
_PREFIXES = (4, 5, 6, 7, 8)
#: Words whose weights a worker remembers before it starts afresh.
_KNOWN_WORDS = 1_000_000
#: Words added to the length of a text, so that one word in a very short text doesn't decide alone.
_SMOOTHING = 25
_NOT_WORDS = "".join(map(chr, range(128)))
_TO_SPACES = {ord(c): " " for c in _NOT_WORDS if not c.isalnum()}


def words_of(text: str | None) -> list[str]:
    return text.lower().translate(_TO_SPACES).split() if text else []


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings."""
    data = word.encode()
    return [crc32(data, 1) % _DIMENSIONS, *[crc32(data[:n]) % _DIMENSIONS for n in _PREFIXES if n <= len(data)]]


class WordWeights(dict):
    """What each word adds to the logits of a chain's models; None if nothing. Filled as words come up."""

    def __init__(self, models: list[LinearModel]):
        super().__init__()
        self.by_feature: dict[int, np.ndarray] = {}
        for k, m in enumerate(models):
            for feature, weight in zip(m.features.tolist(), m.weights):
                self.by_feature.setdefault(feature, np.zeros(len(models)))[k] = weight

    def __missing__(self, word: str) -> np.ndarray | None:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        found = [self.by_feature[f] for f in word_features(word) if f in self.by_feature]
        self[word] = out = sum(found) if found else None
        return out


@dataclass
class LinearModel:
    """Weights for some hashed features, then for the chain's earlier probabilities."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, shares: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return np.hstack([shares, earlier]) @ self.weights + self.bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SparseShares:
    """Shares of hashed features in documents, row by row."""

    def __init__(self, texts: list[str | None]):
        ids, shares, texts_with = [], [], np.zeros(_DIMENSIONS, np.int32)
        for text in texts:
            words = words_of(text)
            own, n = np.unique(np.array([f for w in words for f in word_features(w)], np.int32), return_counts=True)
            texts_with[own] += 1
            ids.append(own)
            shares.append((100 * n / (len(words) + _SMOOTHING)).astype(np.float32))
        for i, own in enumerate(ids):  # a feature of one or two texts can't be told from chance
            common = texts_with[own] > 2
            ids[i], shares[i] = own[common], shares[i][common]
        self.n = len(texts)
        self.rows = np.repeat(np.arange(self.n, dtype=np.int32), [len(x) for x in ids])
        self.columns = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        del ids
        self.values = np.concatenate(shares) if shares else np.zeros(0, np.float32)

    def most_telling(self, labels: np.ndarray, among: np.ndarray) -> np.ndarray:
        """The features in most documents of one class beyond their documents in the other."""
        pos, neg = np.zeros(_DIMENSIONS), np.zeros(_DIMENSIONS)
        for at in range(0, len(self.rows), _BLOCK):  # counting all entries at once would copy them several times
            rows, columns = self.rows[at:at + _BLOCK], self.columns[at:at + _BLOCK]
            value = np.where(among[rows], np.minimum(self.values[at:at + _BLOCK], 3), 0)
            is_positive = labels[rows] > 0
            pos += np.bincount(columns, value * is_positive, _DIMENSIONS)
            neg += np.bincount(columns, value * ~is_positive, _DIMENSIONS)
        pos /= max(1, labels[among].sum())
        neg /= max(1, (1 - labels[among]).sum())
        score = np.abs(pos - neg) / np.sqrt(pos + neg + 0.02)
        return np.sort(np.argpartition(-score, FEATURES)[:FEATURES])

    def dense(self, features: np.ndarray) -> np.ndarray:
        at = np.full(_DIMENSIONS, -1, np.int32)
        at[features] = np.arange(len(features))
        out = np.zeros((self.n, len(features)))
        for first in range(0, len(self.rows), _BLOCK):
            place = at[self.columns[first:first + _BLOCK]]
            known = np.flatnonzero(place >= 0)
            out[self.rows[first + known], place[known]] = self.values[first + known]
        return out


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression with a squared penalty, by Newton steps."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x1.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = _sigmoid(x1 @ w)
        step = np.linalg.solve((x1 * (p * (1 - p) + 1e-9)[:, None]).T @ x1 + np.diag(ridge), x1.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


@dataclass
class ToxicityChain:
    """A fitted chain. ``thresholds`` are the out-of-fold cuts that separate each category best."""

    categories: list[str]
    models: list[LinearModel]
    thresholds: list[float]
    word_weights: WordWeights | None = None

    @classmethod
    def fit(cls, texts: list[str | None], labels: dict[str, np.ndarray], folds: int = FOLDS) -> ToxicityChain:
        """``labels`` has a 0/1 array for each category, in the order of the chain."""
        shares, fold = SparseShares(texts), np.arange(len(texts)) % folds
        earlier, own = np.zeros((len(texts), 0)), cls([], [], [])
        for name, y in labels.items():
            held_out = np.zeros(len(texts))
            for k in range(folds):
                model, x = cls._one(shares, earlier, y, fold != k)
                held_out[fold == k] = _sigmoid(model.logits(x[fold == k], earlier[fold == k]))
            model, _ = cls._one(shares, earlier, y, np.ones(len(texts), bool))
            own.categories.append(name)
            own.models.append(model)
            own.thresholds.append(best_threshold(held_out, y))
            earlier = np.hstack([earlier, held_out[:, None]])
        return own

    @staticmethod
    def _one(shares: SparseShares, earlier: np.ndarray, y: np.ndarray, among: np.ndarray) -> tuple[LinearModel, np.ndarray]:
        features = shares.most_telling(y, among)
        x = shares.dense(features)
        return LinearModel(features, *fit_linear(np.hstack([x, earlier])[among], y[among])), x

    def probabilities(self, text: str | None) -> list[float]:
        """One probability for each category."""
        if self.word_weights is None:
            self.word_weights = WordWeights(self.models)
        words = words_of(text)
        found = [w for w in map(self.word_weights.__getitem__, words) if w is not None]
        sums, out = sum(found, np.zeros(len(self.models))), []
        for total, m in zip(sums, self.models):
            logit = 100 * total / (len(words) + _SMOOTHING) + m.bias + sum(
                p * w for p, w in zip(out, m.weights[len(m.features):]))
            out.append(float(_sigmoid(logit)))
        return out


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the highest F1, halfway to the next lower score; 1 if there is no positive."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(labels[order])
    if not len(scores) or not hits[-1]:
        return 1.0
    at = int(np.argmax(2 * hits / (np.arange(1, len(scores) + 1) + hits[-1])))
    lower = scores[order[at + 1]] if at + 1 < len(scores) else 0.0
    return float((scores[order[at]] + lower) / 2)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, str], id_col: str = "doc_id",
              text_col: str = "text", training_docs: int = TRAINING_DOCS) -> ToxicityChain:
    """Fit a chain on at most ``training_docs`` labelled documents, drawn by a hash of their id.

    ``categories`` maps names to SQL conditions on ``labels``, in the order of the chain.
    Labels without a known category, id or text are left out. Without any
    labelled document the chain finds nothing toxic.
    """
    known = labels.select(F.col(id_col).alias("id"), *(F.expr(c).cast("double").alias(f"is_{i}") for i, c in
                                                       enumerate(categories.values()))).dropna().dropDuplicates(["id"])
    drawn = draw_rows(known, "id", training_docs)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
            .join(F.broadcast(drawn), "id").dropDuplicates(["id"]).orderBy("id").toPandas())
    return ToxicityChain.fit(rows["text"].tolist(), {c: rows[f"is_{i}"].to_numpy() for i, c in enumerate(categories)})


def _probabilities(docs: DataFrame, chain: ToxicityChain):
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf("array<double>")
    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.probabilities(t) for t in texts], dtype=object)
    return probabilities


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, one probability for each category, and ``is_toxic``, one row per input row.

    A document is toxic if the chain's last category reaches its threshold. A text
    that is null or has no word gets the probabilities of an empty text and is never
    toxic. Other columns are not read.
    """
    p = _probabilities(docs, chain)
    scored = docs.select(F.col(id_col).alias("doc_id"), p(text_col).alias("p"))
    return scored.select("doc_id", *(F.col("p")[i].alias(f"p_{c}") for i, c in enumerate(chain.categories)),
                         (F.col("p")[len(chain.models) - 1] >= chain.thresholds[-1]).alias("is_toxic"))


def drop_toxic(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> DataFrame:
    """``docs`` without toxic documents; all columns stay."""
    p = _probabilities(docs, chain)
    return docs.where(p(text_col)[len(chain.models) - 1] < chain.thresholds[-1])
