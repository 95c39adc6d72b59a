import hashlib
import re

import pytest

from hitcount.llm import decontamination as dc


def words_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items):
    """Check every item window at every position."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for start in range(len(words) - size + 1):
                if words[start:start + size] == own[at:at + size]:
                    hit.update(range(start, start + size))
                    found |= {str(item_id)} if item_id is not None else set()
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


@pytest.fixture
def items(spark, words):
    rows = [(1, words(25, 1)), (10, words(12, 2)), (2, "Short Été item"), (3, ""), (4, None), (None, words(11, 3)),
            (5, "la " * 12), (1, words(25, 1))]
    return rows, spark.createDataFrame(rows, "item_id long, text string")


@pytest.fixture
def rows(words):
    item, second = words(25, 1).split(), words(12, 2)
    return [(0, None), (1, ""), (2, words(300, 50)), (3, f"{words(40, 51)} {' '.join(item[3:14]).upper()}, {words(5, 52)}"),
            (4, f"{second}!? short été ITEM {second}"), (5, " ".join(item[:9])), (6, "la " * 30), (7, words(11, 3)),
            (7, words(11, 3)), (None, "xx short Été item"), (8, "short ÉTÉ item")]


def test_matches_brute_force(documents, items, rows):
    expected = sorted([(i, *brute(t, items[0])) for i, t in rows], key=str)
    for block_bytes in (dc.BLOCK_BYTES, 100):  # in one broadcast, and block by block
        found = dc.contamination(documents(rows), items[1], block_bytes=block_bytes)
        assert sorted(map(tuple, found.collect()), key=str) == expected


def test_removal(documents, items, rows, words):
    docs = documents(rows)
    kept = dc.remove_contamination(docs, items[1])
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 5, 8]
    cut = dc.remove_contamination(docs, items[1], unit="span")
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert len(texts) == 10 and texts[3] == f"{words(40, 51)} , {words(5, 52)}" and texts[6].strip() == "" and texts[0] is None
    with pytest.raises(ValueError):
        dc.remove_contamination(docs, items[1], unit="word")


def test_empty_tables(documents, items, spark):
    assert dc.contamination(documents([]), items[1]).collect() == []
    none = dc.contamination(documents([(1, "a b")]), spark.createDataFrame([], "item_id long, text string")).collect()
    assert [(r.n_words, r.contaminated) for r in none] == [(2, False)]
