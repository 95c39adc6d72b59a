import random
import re

import numpy as np
import pytest

from hitcount.llm import personal_data as pd_
from hitcount.llm import personal_patterns as pp

#: Invented addresses and numbers.
CARD, PHONE, IP, EMAIL = "4539578763621486", "+1 (202) 555-0143", "203.0.113.77", "ann.lee%9@mail.example.org"
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def random_text(rng):
    parts = [CARD, PHONE, IP, EMAIL, "@", ".", "1", "23", "+", " ", "-", "a", "é", "256.1.1.1", "\n", "x@y", ".z"]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))


def test_patterns_match_the_plain_ones():
    rng = random.Random(1)
    for text in [random_text(rng) for _ in range(5000)]:
        expected = [(k, *m.span()) for k in pp.KINDS for m in re.finditer(PLAIN[k], text) if pp.is_plausible(k, m.group())]
        assert pp.find_patterns(text) == expected, repr(text)


def test_long_runs_are_read_once():
    import time
    start = time.time()
    for unit in ("a", "1", "1.", "+1", "a@", "@", "1 "):
        pp.find_patterns(unit * 100_000)
    assert time.time() - start < 5


def test_rules():
    assert pp.passes_luhn(CARD) and not pp.passes_luhn(CARD[:-1] + "7")
    assert pp.is_plausible("ip", "000255.0.0.1") and not pp.is_plausible("ip", "1.2.3." + "9" * 9999)


def test_gradients():
    rng = np.random.default_rng(0)
    shapes, labels = rng.integers(0, pd_._PAD, (3, 7)), rng.integers(0, pd_.LABELS, (3, 7))
    tagger = pd_.SpanTagger.new(4)
    for weights, gradient in zip(tagger.weights(), tagger.loss_and_gradients(shapes, labels)[1]):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, losses = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = kept + step
            losses.append(tagger.loss_and_gradients(shapes, labels)[0])
        weights[at] = kept
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(gradient[at], rel=0.02)


def test_decoding_finds_the_best_labels():
    from itertools import product
    rng = np.random.default_rng(1)
    tagger = pd_.SpanTagger.new(3)
    tagger.moves[:] = rng.normal(size=tagger.moves.shape)
    shapes = rng.integers(0, pd_._PAD, (2, 4))
    scores = tagger._states(shapes)[0] @ tagger.out[:-1] + tagger.out[-1]
    for row, found in zip(scores, tagger.decode(shapes)):
        best = max(product(range(pd_.LABELS), repeat=4), key=lambda y: sum(row[t, k] for t, k in enumerate(y)) + sum(
            tagger.moves[a, b] for a, b in zip(y, y[1:])))
        assert found.tolist() == list(best)


def test_spans_that_fit_together():
    rng = random.Random(2)
    for _ in range(100):
        votes = {("ip", a, a + rng.randint(1, 6)): rng.randint(1, 3) for a in rng.sample(range(20), 8)}
        chosen = pd_.best_together(votes)
        assert all(a[2] <= b[1] for a, b in zip(chosen, chosen[1:]))
        best = 0
        for mask in range(256):
            own = sorted((s for k, s in enumerate(votes) if mask >> k & 1), key=lambda s: s[1])
            if all(a[2] <= b[1] for a, b in zip(own, own[1:])):
                best = max(best, sum(votes[s] * (s[2] - s[1]) for s in own))
        assert sum(votes[s] * (s[2] - s[1]) for s in chosen) == best
        taken = rng.sample(list(votes), 3)
        assert pd_.without_overlap(votes, taken) == [s for s in votes if not any(t[1] < s[2] and s[1] < t[2] for t in taken)]


def some_card(rng):
    start = "4" + "".join(rng.choices("0123456789", k=14))
    return next(start + d for d in "0123456789" if pp.passes_luhn(start + d))


def test_neighbours_are_told_apart(spark, documents, words):
    """Texts with invented personal data; patterns take a number and its neighbour for one and drop both."""
    rng, rows = random.Random(3), []
    for i in range(300):
        own = [some_card(rng), f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
               ".".join(str(rng.randint(1, 255)) for _ in range(4)), f"{words(1, i)}.{rng.randint(10, 99)}@mail{i % 9}.example.com"]
        rows.append((i, f"{words(20, i)} {own[i % 4]} {words(30, i + 1)} " + (f'key = "{rng.randbytes(9).hex()}" ' if i % 3 else "v 2.0 ")))
    tagger = pd_.fit_tagger(documents(rows))
    hard = [(1000 + i, f"{words(12, i)} {PHONE} {some_card(rng)} {words(12, i + 7)}") for i in range(40)]
    found = {r.doc_id: r.spans for r in pd_.find_personal_data(documents(rows + hard + [(-1, None), (-2, ""), (-3, "1" * 50_000)]), tagger).collect()}
    assert all([tuple(s)[:3] for s in found[i] if s.by_pattern] == pp.find_patterns(t) for i, t in rows)
    assert found[-1] == found[-2] == found[-3] == []
    right = sum([t[s.start:s.end] for s in found[i]] == t.split(PHONE)[1].split()[:1] + [PHONE] for i, t in hard)
    assert right >= 36
    assert sum(not s.by_pattern for i, _ in rows for s in found[i]) <= 3


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "no numbers"), (None, None)])
    assert pd_.fit_tagger(docs) is None and pd_.fit_tagger(documents([])) is None
    assert [r.spans for r in pd_.find_personal_data(docs, None).collect()] == [[], []]
