import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from hitcount.llm import token_alignment as ta

ODD = [None, "", " ", "a", "a  b\n\n c\t d ", "<|endoftext|> <s> </s><0x0A>", "▁x", "İstanbul naïve 日本語。 ½ ﬁ   x", "👩‍👩‍👧 é don't I'LL 's",
       "\x00 \x85   x", "1234567 12.5%  ...", "\n", "x " * 5 + "y"]


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    return ta.Aligner(os.path.join(folder, ta.BYTE_TOKENIZER), os.path.join(folder, ta.PIECE_TOKENIZER))


def random_text(rng):
    letters = "abcde  \n.,'1é日́ ▁<|>"
    return "".join(rng.choice(letters) if rng.random() < 0.9 else chr(rng.randint(32, 0x2FFF)) for _ in range(rng.randint(1, 80)))


def test_words_have_the_tokens_of_the_whole_text(aligner, words):
    rng = random.Random(4)
    texts = [t for t in ODD if t] + [words(200, 3), "Ünï straße Ǆ ŉ ªº"] + [random_text(rng) for _ in range(3000)]
    for text in texts:
        sides = [(side, side.encode([text])[0]) for side in (aligner.a, aligner.b)]
        spelled = all(b"".join(side.spelled[i] for i in ids) == b" " + text.encode() for side, ids in sides)
        assert [x.tolist() for x in aligner.ids(text)] == [ids if spelled else [] for _, ids in sides], repr(text)


def test_latin_words_have_the_ids_of_the_tokenizer(aligner, words):
    letters = [chr(c) for c in range(0x180) if chr(c).isprintable()] + list("'sted'lm") * 9
    rng = random.Random(6)
    for word in letters + words(500, 9).split() + ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(20000)]:
        assert aligner.a.encode([word])[0] == aligner.a.tokenizer.encode(" " + word, add_special_tokens=False).ids


def test_common_ends():
    rng = random.Random(0)
    for _ in range(300):
        long = sorted(rng.sample(range(1, 200), rng.randint(0, 100)))
        short = sorted(rng.sample(range(1, 200), rng.randint(0, 20)))
        in_short, in_long = ta.common_ends(np.array(short, np.int64), np.array(long, np.int64))
        assert [short[i] for i in in_short] == [long[i] for i in in_long] == sorted({*short} & {*long})


def test_overlaps():
    a, b = np.array([2, 5, 6]), np.array([1, 5, 6])
    assert [x.tolist() for x in ta.overlap_ranges(a, b)] == [[0, 1, 2], [2, 2, 3]]
    assert ta.overlap_ranges(a[:0], b[:0])[0].tolist() == []


def test_alignment_matches_all_pairs(spark, documents, aligner, words):
    rng = random.Random(5)
    rows = list(enumerate([*ODD, words(150, 1), words(150, 1), *[random_text(rng) for _ in range(60)]])) + [(None, "a b"), (3, "a")]
    own, counts = [], Counter()
    for doc_id, text in rows:
        data = b" " + (text or "").encode()
        sides = [(t, t.encode([text])[0]) for t in (aligner.a, aligner.b)] if text else []
        if not text or any(b"".join(t.spelled[i] for i in ids) != data for t, ids in sides):
            own.append((doc_id, 0, 0, [], ""))
            continue
        spans = [[(i, sum(len(t.spelled[x]) for x in ids[:k + 1])) for k, i in enumerate(ids)] for t, ids in sides]
        links = [(i, j) for i, e in spans[0] for j, f in spans[1] if e == f]
        cuts = sorted({e for _, e in spans[0]} & {f for _, f in spans[1]})
        groups = ["|".join(",".join(str(i) for i, e in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        own.append((doc_id, len(spans[0]), len(spans[1]), links, sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    expected = [(i, a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), sha)
                for i, a, b, links, sha in own]
    found = [tuple(r) for r in ta.align_tokens(documents(rows)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert ta.align_tokens(documents([])).collect() == []
