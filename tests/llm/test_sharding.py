from collections import defaultdict
from zlib import crc32

import pytest

from hitcount.llm import sharding


def check(rows, found, n_shards):
    size = [len((t or "").encode()) + 1 for _, t in rows]
    wanted = sorted(((i, s, crc32((t or "").encode())) for (i, t), s in zip(rows, size)), key=str)
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in found), key=str) == wanted
    slots, bytes_in = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r.shard].append(r.slot)
        bytes_in[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(n_shards))
    loads = [bytes_in[k] for k in range(n_shards)]
    assert max(loads) - min(loads) < 2 * max(size)


def test_shards_have_equal_bytes_and_gapless_slots(documents, words):
    rows = [(i, words(1 + i * 37 % 90, i)) for i in range(600)]
    rows += [(700, "same")] * 400 + [(None, None)] * 30 + [(701, ""), (702, "é" * 3000)]
    check(rows, sharding.assign_shards(documents(rows)).collect(), 16)
    check(rows, sharding.assign_shards(documents(rows), n_shards=3, range_rows=10).collect(), 3)


def test_few_rows_and_none(documents):
    assert sharding.assign_shards(documents([])).collect() == []
    check([(1, "a")], sharding.assign_shards(documents([(1, "a")])).collect(), 16)


def test_written_shards_hold_all_rows(spark, documents, words, tmp_path):
    docs = documents([(i, words(20, i)) for i in range(50)])
    sharding.write_shards(docs, str(tmp_path / "shards"), n_shards=4)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert stored.select("shard").distinct().count() == 4
    assert sorted(map(tuple, stored.select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))
    with pytest.raises(ValueError):
        sharding.write_shards(docs.withColumnRenamed("lang", "Shard"), str(tmp_path / "other"))
