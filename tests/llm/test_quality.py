import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hitcount.llm import quality as q


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if count[w] > 1:
            covered.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_brute_force(documents, words):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b c d", "a b c d e", "a a a a a a", "a b c d e a b c d e", "x\n\nx\n x\nx\ny", "é𝒳 ## | <b>",
             "a\x1cb\x0bc\x85d\u00a0e", "\n".join([words(8, 1)] * 4), words(30_000, 2)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(60)]
    found = q.quality_ledger(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: tuple(r[m] for m in q.MEASURES) for r in found} == {i: brute(t) for i, t in enumerate(texts)}


def test_bits_policies_and_ablations(documents, words):
    good = words(50, 1)
    rows = [(1, good), (2, None), (3, "a b"), (4, "one two three four five " * 9), (5, good.replace(" ", " # ")), (6, "# a"),
            (7, "\n".join([*good.split()[:12], *"xxxxxxxxx", "y"])), (1, good)]
    docs = documents(rows).withColumns({"failed": F.lit(7), "kept_row": F.lit(8)})
    ledger = q.quality_ledger(docs)
    names = list(q.RULES)
    failed = {r.doc_id: {n for i, n in enumerate(names) if r.failed >> i & 1} for r in ledger.collect()}
    assert failed == {1: set(), 2: {"too_few_words"}, 3: {"too_few_words"}, 4: {"repeated_passages"}, 5: {"many_symbols"},
                      6: {"too_few_words", "many_symbols"}, 7: {"repeated_lines"} | failed[7]}
    kept = q.keep_quality(docs, q.BASE)
    assert kept.columns == docs.columns and {1, 5} <= {r.doc_id for r in kept.collect()} <= {1, 5, 7} and kept.count() >= 3
    found = {r.rule: (r.failing, r.only_this) for r in q.ablations(ledger, q.CURRENT).collect()}
    assert found["too_few_words"] == (3, 2) and found["many_symbols"] == (2, 1) and found["long_words"] == (0, 0)
    assert q.keep_quality(documents([])).collect() == []
