import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from hitcount.operators.pagerank import page_rank
from hitcount.plans import bots, inputs, navigation, visits
from tests.conftest import duck, rows_of, sql_rows


def _exact_rank(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for u, v, w in edges:
        out[u] = out.get(u, 0) + w
    for u, v, w in edges:
        m[idx[v], idx[u]] += damping * w / out[u]
    for u in nodes:
        if u not in out:
            m[:, idx[u]] += damping / n
    m += (1 - damping) / n
    vals, vecs = np.linalg.eig(m)
    x = np.real(vecs[:, np.argmax(np.real(vals))])
    x = x / x.sum()
    return {nd: x[idx[nd]] for nd in nodes}


def test_page_rank_small_graph(spark):
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "c", 2), ("d", "a", 1), ("a", "e", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.rank for r in page_rank(df).collect()}
    want = _exact_rank(edges)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6 * want[k]


def test_navigation_rank_matches_exact(spark, small_dir):
    t = visits.transitions(spark, small_dir).collect()
    want = _exact_rank([(r.from_path, r.to_path, r.transitions) for r in t])
    got = {r.path: r.rank for r in navigation.navigation_rank(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-4 * want[k]


def test_verdicts_match_sql(spark, odd_dir):
    got = rows_of(bots.visitor_verdicts(spark, odd_dir))
    assert got == sql_rows(duck(odd_dir), bots.CURRENT_VISITOR_VERDICTS_SQL)


def test_made_up_verdict_ties(spark):
    # Made-up reviews: a tie at the latest time goes to 'bot'.
    rows = [("a", "human", "r1", "2024-04-01 10:00:00"), ("a", "bot", "r2", "2024-04-01 10:00:00"),
            ("b", "bot", "r1", "2024-04-01 09:00:00"), ("b", "human", "r1", "2024-04-02 09:00:00"),
            ("c", "human", "r3", "2024-04-03 09:00:00")]
    df = spark.createDataFrame(rows, "remote_addr string, verdict string, reviewer string, ts string") \
        .select("remote_addr", "verdict", "reviewer", F.col("ts").cast("timestamp").alias("reviewed_ts"))
    got = {r.remote_addr: (r.verdict, r.reviews, r.conflicting) for r in bots.current_verdicts(df).collect()}
    assert got == {"a": ("bot", 2, True), "b": ("human", 2, True), "c": ("human", 1, False)}


def test_bot_scores(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = bots.bot_scores(spark, d)
    rows = {r.remote_addr: r for r in out.collect()}
    assert rows["10.200.0.1"].is_bot
    assert all(0.0 <= r.bot_score <= 1.0 for r in rows.values())
    assert out.heldout_auc >= 0.75
    model = PipelineModel.load(f"{out.model_path}/model")
    again = bots.score_visitors(model, bots.visitor_features(inputs.hits(spark, d)))
    assert again.count() == len(rows)
    assert spark.read.parquet(f"{out.model_path}/metrics").first().heldout_auc == out.heldout_auc


def test_gaps_of_any_length_count(spark):
    """Regular calls every ten minutes, and a pair of hits on either side of a five-minute edge; made up for the test."""
    times = [("10.0.0.1", 600 * i) for i in range(12)] + [("10.0.0.2", t) for t in (299, 301, 305, 4000)]
    hits = spark.createDataFrame([(a, i, t) for i, (a, t) in enumerate(times)], "remote_addr string, hit_id long, s long").select(
        "remote_addr", "hit_id", F.timestamp_seconds("s").alias("ts"), F.lit("/a").alias("target"), F.lit("x").alias("useragent"),
        F.lit(200).alias("status"), F.lit("-").alias("referal"), F.lit("GET").alias("method"), F.lit(1).alias("bytes_send"))
    found = {r.remote_addr: r for r in bots.visitor_features(hits).collect()}
    gaps = np.array([2, 4, 3695])
    assert np.allclose([found["10.0.0.1"][c] for c in ("log_hits", "mean_gap_log", "gap_cv")], [np.log1p(12), np.log1p(600), 0])
    assert np.allclose([found["10.0.0.2"][c] for c in ("log_hits", "mean_gap_log", "gap_cv")],
                       [np.log1p(4), np.log1p(gaps.mean()), gaps.std() / gaps.mean()])
