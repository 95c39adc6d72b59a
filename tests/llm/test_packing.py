import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from hitcount.llm import packing as pk

ODD = ["a.b ... x., é., ²., don't I'LL THEY'RE end' 's . , ., a,, 5. 12, <|endoftext|> A<|EndOfText|>", "İSTANBUL Σ. ΣΑΣ, é. x́,",
       "日本語。 한국, ก็.", "a\x1cb\x85c\u00a0d ÀÉ naïve Ǆ ŉ", "", None, " \n", "Straße, straße. ΐ"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], pk.TOKENIZER)


def ids_of(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()


def check_packing(rows, capacity):
    used = defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
    for own in used.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(used)


def test_pieces_match_the_tokenizer(documents, words, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [(i, t) for i, t in enumerate([*ODD, words(3000, 1), words(5, 2)])] + [(3, ODD[3]), (None, "x")]
    found = pk.pack_documents(documents(rows), sequence_tokens=100).collect()
    expected = []
    for doc_id, text in rows:
        ids = ids_of(tokenizer, text)
        expected += [(doc_id, k, 100 * k, len(ids[400 * k:400 * k + 400]) // 4, crc32(ids[400 * k:400 * k + 400]))
                     for k in range(-(-len(ids) // 400))]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    assert check_packing(found, 100) <= sum(r.length for r in found) / 100 + 2
    assert pk.pack_documents(documents([])).collect() == []


def test_letters_before_punctuation(tokenizer_file):
    tokens = pk.WordTokens.of(tokenizer_file)
    letters = [chr(c) for c in range(0x20000) if chr(c).isalpha()]
    assert [c for c in letters for t in (f"x{c}.", f"{c},") if tokens.ids(t) != tokens.encode(t)] == []
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(chr(rng.choice([46, 44, 32, rng.randint(32, 0x370), rng.randint(0x370, 0x3000)])) for _ in range(10))
        assert tokens.ids(text) == tokens.encode(text), repr(text)


def test_evolution_beats_best_fit():
    """Pairs of fours leave room for nothing, but a four and two threes fill a bin."""
    lengths = [4, 4, 3, 3, 3, 3] * 6
    assert len(pk.Packing(lengths, 10).best_fit(list(range(36))).bins) == 14
    best = pk.evolve(lengths, 10, [], [0])
    assert best.max() + 1 == 12
    assert np.bincount(best, lengths).max() <= 10
    assert pk.evolve(lengths, 10, [best, best], [1]).max() == 11


def fewest_bins(lengths, capacity):
    """By trying every bin for every piece."""
    def fits(rest, room):
        if not rest:
            return True
        return any(r >= rest[0] and fits(rest[1:], room[:k] + [r - rest[0]] + room[k + 1:])
                   for k, r in enumerate(room) if r not in room[:k])
    return next(n for n in range(len(lengths) + 1) if fits(sorted(lengths, reverse=True), [capacity] * n))


def test_small_groups_need_the_fewest_bins():
    rng = np.random.default_rng(5)
    for k in range(40):
        lengths = rng.integers(2, 12, 10).tolist()
        assert pk.evolve(lengths, 20, [], [k]).max() + 1 == fewest_bins(lengths, 20)


def test_children_hold_every_piece_once():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 90, 200).tolist()
    a = pk.Packing(lengths, 100).best_fit(list(range(200)))
    b = pk.Packing(lengths, 100).best_fit(list(range(0, 200, 3))).best_fit([i for i in range(200) if i % 3])
    for _ in range(20):
        child = a.crossed(b, rng)
        assert sorted(i for bin_ in child.bins for i in bin_) == list(range(200))
        assert all(100 - sum(lengths[i] for i in own) == room >= 0 for own, room in zip(child.bins, child.room))


def test_groups_and_islands(spark):
    rows = [(i, 1 + i * 7 % 60, "x") for i in range(500)] + [(7, 60, "y")] * 3
    pieces = spark.createDataFrame(rows, "doc long, length long, row string")
    found = pk.pack_sequences(pieces, 60, group_pieces=100, islands=3, epochs=3).collect()
    assert sorted((r.doc, r.length, r.row) for r in found) == sorted(rows)
    assert check_packing(found, 60) <= sum(r[1] for r in rows) / 60 * 1.03 + 5


def test_leftovers_of_all_groups_are_packed_together(spark):
    """Twenty groups would each leave a sequence half empty."""
    rows = [(i, 1 + i * 7 % 15) for i in range(2000)]
    found = pk.pack_sequences(spark.createDataFrame(rows, "doc long, length long"), 60, group_pieces=100).collect()
    assert sorted((r.doc, r.length) for r in found) == rows
    assert check_packing(found, 60) == -(-sum(n for _, n in rows) // 60)
