import random

import numpy as np
from pyspark.sql import functions as F

from hitcount.llm import language as lg

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["é", "eau", "oi", "ç"]}


def text_in(lang, seed, n=40):
    """A text in an invented language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_gradients_match_differences():
    tagger = lg.ByteTagger.new(["a", "b", "c"], units=4)
    for d in (tagger.forward, tagger.backward):
        d.of_byte, d.of_state = d.of_byte.astype(float), d.of_state.astype(float)
    tagger.out = tagger.out.astype(float)
    data, targets = np.random.default_rng(1).integers(97, 103, (5, 6)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        return -np.log(tagger.label(data)[np.arange(5), :, targets]).mean()
    weights = [tagger.forward.of_byte, tagger.forward.of_state, tagger.backward.of_byte, tagger.backward.of_state, tagger.out]
    for w, g in zip(weights, tagger.gradients(data, targets)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        value, around = w[at], []
        for w[at] in (value + 1e-3, value - 1e-3):
            around.append(loss())
        w[at] = value
        assert abs((around[0] - around[1]) / 2e-3 - g[at]) < 1e-4 * abs(g[at]) + 1e-6


def test_held_out_texts_and_odd_ones(spark):
    rows = [(i, text_in(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows + [(999, None, "aa"), (998, "ka lo", None)], "doc_id long, text string, lang string")
    tagger = lg.fit_tagger(docs, among=F.col("doc_id") < 120)
    held_out = docs.where("doc_id >= 120").drop("lang")
    found = {r.doc_id: r for r in lg.identify_language(held_out, tagger).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[120:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())
    long_word = "schein" * 20_000
    odd = [(1, None), (2, ""), (3, "12 !?"), (None, "schein " * 3), (4, long_word), (4, long_word), (5, "٣ ²")]
    odd = lg.identify_language(spark.createDataFrame(odd, "doc_id long, text string"), tagger).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in odd) == [
        ("1", "und"), ("2", "und"), ("3", "und"), ("4", "bb"), ("4", "bb"), ("5", "und"), ("None", "bb")]


def test_pool_is_the_mean_over_positions():
    tagger = lg.ByteTagger.new(["a", "b"], units=4)
    text = "one two onetwo " + "x" * 70
    labels = [tagger.label(np.frombuffer(p, np.uint8)[None])[0] for w in lg.words_of(text) for p in lg.pieces_of(w)]
    mean = np.concatenate(labels).mean(axis=0)
    assert tagger.pool([text])[0] == (tagger.languages[mean.argmax()], np.float64(tagger.pool([text])[0][1]))
    assert abs(tagger.pool([text])[0][1] - mean.max()) < 1e-6


def test_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    tagger = lg.fit_tagger(docs, among=F.lit(True))
    assert [(r.lang_pred, r.score) for r in lg.identify_language(docs, tagger).collect()] == [("und", 0.0)]
    assert lg.identify_language(docs.limit(0), tagger).collect() == []


def test_rare_language_is_learned(spark):
    """Eight texts in one language among 3000 in others, of which 60 would do."""
    rows = [(i, text_in("cc" if i % 375 == 9 else ("aa", "bb")[i % 2], i), "cc" if i % 375 == 9 else ("aa", "bb")[i % 2])
            for i in range(3000)]
    tagger = lg.fit_tagger(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True), training_docs=60)
    assert tagger.languages == ["aa", "bb", "cc"]
    assert tagger.pool([text_in("cc", 5000)])[0][0] == "cc"
