"""Physical-plan checks: shuffle counts and no Python evaluation in the hot paths."""

from hitcount.operators.keyed_sum import sum_by_key
from hitcount.operators.page_views import build_page_views
from hitcount.operators.words import word_count
from hitcount.plans import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_has_one_shuffle_and_no_python(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = _plan(word_count(docs))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    assert "partial_count" in plan


def test_keyed_sum_aggregates_before_the_shuffle(spark, small_dir):
    li = spark.read.parquet(f"{small_dir}/lineitem.parquet")
    plan = _plan(sum_by_key(li, "l_returnflag", "l_linenumber"))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_page_views_plan(spark, small_dir):
    hits = inputs.hits(spark, small_dir)
    plan = _plan(build_page_views(hits))
    assert "Python" not in plan
    # One exchange carries one partly aggregated row per bucket, the other the hits.
    import re
    full = re.findall(r"Exchange hashpartitioning\(remote_addr#\d+, _b#\d+L", plan)
    assert len(full) == 2
    assert "SortAggregate" not in plan
    assert "BroadcastExchange" in plan or "HashedRelationBroadcastMode" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    from pyspark.sql import functions as F
    from hitcount.sources import tables
    log = tables.access_log(spark, small_dir).where(F.col("server") == "web-01").select("line")
    plan = _plan(log)
    assert "PushedFilters: [IsNotNull(server), EqualTo(server,web-01)]" in plan
    assert "ReadSchema: struct<server:string,line:string>" in plan
