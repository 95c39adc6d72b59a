import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from hitcount.llm import near_duplicates as nd
from hitcount.llm.components import connected_components


def brute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows, bits=3):
    """Component of each (id, fingerprint) row by comparing all pairs."""
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= bits:
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return [least.get(root(i)) for i in range(len(rows))]


def test_fingerprint_matches_definition(words):
    for text in [None, "", " \n", "One", "one TWO", "É é ß", words(3), words(400, 1), "a b c " * 50]:
        assert nd.simhash(text) % 2**64 == brute_simhash(text)


def test_embedding_distance_is_a_lower_bound():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 2**64, (2, 500), np.uint64)
    b[:250] = a[:250] ^ (np.uint64(1) << rng.integers(0, 64, 250, np.uint64))
    def counts(x):
        return np.stack([(x >> np.uint64(i) & np.uint64(1)) + (x >> np.uint64(i + 1) & np.uint64(1)) for i in range(0, 64, 2)])
    manhattan = np.abs(counts(a).astype(int) - counts(b).astype(int)).sum(axis=0)
    assert (np.bitwise_count(nd.segment_counts(a) ^ nd.segment_counts(b)) == manhattan).all()
    assert (manhattan <= np.bitwise_count(a ^ b)).all()


def test_embedding_is_the_same_in_sql(spark):
    fps = [0, -1, 1, -2**63, 0x123456789ABCDEF]
    rows = spark.createDataFrame([(f,) for f in fps], "fp long").select(nd.segment_counts(F.col("fp"))).collect()
    assert [r[0] for r in rows] == nd.segment_counts(np.array(fps, np.int64).view(np.uint64)).view(np.int64).tolist()


def test_links_join_every_near_pair(spark):
    rng = random.Random(5)
    fps = {0}
    for _ in range(40):  # clusters in which fingerprints are a few bits apart, some in chains
        fp = rng.getrandbits(64)
        for _ in range(12):
            fps.add(fp)
            for _ in range(rng.randint(1, 5)):
                fp ^= 1 << rng.randrange(64)
    rows = [(f - (f >> 63 << 64), f) for f in sorted(fps)]
    table = spark.createDataFrame([(s,) for s, _ in rows], "fp long")
    expected = dict(zip((s for s, _ in rows), brute_groups(rows)))
    for cell_rows in (nd.CELL_ROWS, 3):  # the second deals most cells into blocks
        found = {r.node: r.component for r in connected_components(nd.near_links(table, cell_rows=cell_rows)).collect()}
        assert {s: found.get(s, s) for s, _ in rows} == expected


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (102, 100), (7, 7), (None, 3), (200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(41)] + [(100, 100), (101, 100), (102, 100)]


def test_few_links_are_stored_in_few_files(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)], "a long, b long")
    stored, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda rows: stored.append(checkpoint(rows)) or stored[-1])
    conf = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        found = connected_components(edges).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(31)]
    assert len(stored) > 2 and all(rows.rdd.getNumPartitions() == 1 for rows in stored[1:])


def test_groups_match_comparing_all_pairs(documents, words):
    base = words(300, 3)
    rows = [(9, base), (4, base), (4, base), (12, base.replace(" ", "\n", 5).upper()), (7, words(200, 4)), (5, None), (3, ""),
            (None, " "), (None, words(90, 6)), (11, "one"), (10, "One")]
    rows += [(20 + k, f"{base} {words(2, k)}") for k in range(20)]
    found = nd.near_duplicate_groups(documents(rows))
    expected = [(i, brute_simhash(t)) for i, t in rows]
    wanted = [(i, f"{fp:016x}", c) for (i, fp), c in zip(expected, brute_groups(expected))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_one_document_of_each_group_stays(documents, words):
    base, other = words(300, 3), words(80, 8)
    docs = documents([(9, base), (4, base), (4, base), (4, other), (6, other), (2, words(70, 9)), (None, words(60, 1))])
    docs = docs.withColumns({"fp": F.lit("x"), "row": F.lit(1)})
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(4, base), (4, other), (2, words(70, 9)), (None, words(60, 1))], key=str)
    plain = nd.drop_near_duplicates(documents([(9, base), (4, base), (6, other)]))
    assert sorted(r.doc_id for r in plain.collect()) == [4, 6]


def test_no_documents(documents):
    assert nd.near_duplicate_groups(documents([])).collect() == []
    assert nd.drop_near_duplicates(documents([])).collect() == []
