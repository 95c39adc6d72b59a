import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitcount.llm import toxicity as tx

CATEGORIES = {"rude": "toxic = 1 and quality = 0", "toxic": "toxic = 1"}


@pytest.fixture
def labelled(words):
    """Texts made up for the test; toxic ones hold an invented insult, and rude ones two kinds."""
    rng, rows, labels = random.Random(2), [], []
    for i in range(400):
        text, toxic = words(rng.randint(20, 150), i).split(), i % 4 == 0
        if toxic:
            for _ in range(2 + len(text) // 40):
                text.insert(rng.randrange(len(text)), rng.choice(["blurgh", "blurghed"]))
        if i % 8 == 0:
            text.insert(0, "zonkzonk")
        rows.append((i, " ".join(text)))
        labels.append((i, 0 if i % 8 == 0 else 1, int(toxic)))
    return rows, labels


def test_held_out_documents_are_judged_right(spark, documents, labelled):
    rows, labels = labelled
    chain = tx.fit_chain(documents(rows), spark.createDataFrame(labels[:200] + [(None, 1, 1), (3, None, None)],
                                                                "doc_id long, quality int, toxic int"), CATEGORIES)
    assert chain.categories == ["rude", "toxic"] and len(chain.models[1].weights) == len(chain.models[1].features) + 1
    found = {r.doc_id: r for r in tx.score_toxicity(documents(rows), chain).collect()}
    right = [found[i].is_toxic == bool(t) for i, _, t in labels[200:]]
    assert np.mean(right) > 0.95
    assert all(0 <= r.p_rude <= 1 and 0 <= r.p_toxic <= 1 for r in found.values())
    odd = documents([(1, None), (1, None), (2, ""), (None, "blurgh " * 2000)])
    assert sorted((r.is_toxic for r in tx.score_toxicity(odd, chain).collect())) == [False, False, False, True]
    extra = odd.withColumn("p", F.lit(1))
    kept = tx.drop_toxic(extra, chain)
    assert kept.columns == extra.columns and kept.count() == 3


def test_without_labels_nothing_is_toxic(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    chain = tx.fit_chain(documents([(1, "a b")]), labels, CATEGORIES)
    assert tx.drop_toxic(documents([(1, "a b"), (2, None)]), chain).count() == 2
    assert tx.score_toxicity(documents([]), chain).collect() == []


def test_linear_fit_finds_the_minimum():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = (rng.random(300) < 1 / (1 + np.exp(-(x @ [1, -2, 0] + 0.5)))).astype(float)
    w, b = tx.fit_linear(x, y, penalty=0.3)

    def loss(w, b):
        z = x @ w + b
        return np.sum(np.log1p(np.exp(z)) - y * z) + 0.15 * w @ w
    assert all(loss(w, b) <= loss(w + d, b + e) for d, e in [(rng.normal(0, 0.01, 3), rng.normal(0, 0.01)) for _ in range(50)])
