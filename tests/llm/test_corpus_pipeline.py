import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

LABELS, ITEMS = "doc_id long, quality int, toxic int", "item_id string, text string"


@pytest.fixture
def folder(spark, documents, words, tmp_path):
    """Write tables made up for the test; returns their folder."""
    def write(rows, labels, items):
        documents(rows).withColumn("sequence_id", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame(items, ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)
    return write


def test_each_stage_takes_what_it_should(spark, folder, words):
    rng, rows, labels = random.Random(4), [], []
    for i in range(240):  # a quarter is toxic, half of that also junk
        text = words(80, i).split()
        if i % 4 == 0:
            for _ in range(5):
                text.insert(rng.randrange(len(text)), "blurgh")
        if i % 8 == 0:
            text = text[:12] * 9
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 8 > 0), int(i % 4 == 0)))
    question = words(14, 999)
    rows += [(1000, rows[1][1]), (1001, rows[2][1] + " more"), (1002, f"{words(40, 5000)} {question} {words(40, 5001)}"),
             (1003, None), (1004, ""), (1005, "too short"), (None, words(90, 6000))]
    packed = cp.run(spark, folder(rows, labels, [("q1", question), (None, None)])).collect()
    kept = {r.doc_id for r in packed}
    clean = {i for i in range(240) if i % 4}
    assert len(clean - kept) <= 2 and not kept & {i for i in range(0, 240, 4)}
    assert {1, 2, None} <= kept and not kept & {1000, 1001, 1002, 1003, 1004, 1005}
    assert all(r.length <= 4096 for r in packed) and len({r.sequence_id for r in packed}) == -(-sum(r.length for r in packed) // 4096)


def test_no_documents(spark, folder):
    assert cp.run(spark, folder([], [], [])).collect() == []
