"""Items that are often seen together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitcount.session import checkpoint_root, shuffling_into

#: A task pairs or counts about so many combinations, which takes it some hundred megabytes.
PAIRS_PER_TASK = 500_000


def most_related(baskets: DataFrame, items: str, k: int = 10) -> DataFrame:
    """The ``k`` items most closely tied to each item.

    ``baskets`` has one row per basket with an array of distinct ``items``. Returns
    (``item``, ``rank``, ``related``, ``common``, ``score``): ``common`` is the number of
    baskets with both items and ``score`` their share of the baskets with either. Equal
    scores rank by ``related``. Items never seen with another have no row.

    Equal baskets are counted first, so each combination of items is paired once,
    however many baskets hold it. Pairs are counted before their shuffle; there are
    never more than the catalogue of items allows. They are spread over as many tasks as
    their number asks for, so a task's memory doesn't grow with the baskets. The result is
    stored in the checkpoint folder.
    """
    spark = baskets.sparkSession
    checkpoint_root(spark)
    sets = (baskets.where(F.size(items) > 0).groupBy(F.array_sort(items).alias("items"))
            .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    n_pairs = sets.agg(F.sum(F.size("items").cast("long") * (F.size("items") - 1) / 2)).first()[0] or 0
    tasks = int(n_pairs // PAIRS_PER_TASK) + 1
    if tasks > sets.rdd.getNumPartitions():
        sets = sets.repartition(tasks, "items")
    seen = sets.select("n", F.explode("items").alias("item")).groupBy("item").agg(F.sum("n").alias("baskets"))
    pairs = (sets.select("n", "items", F.posexplode("items").alias("at", "a"))
             .select("n", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("common")))
    both_ways = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("related")),
                                               F.struct(F.col("b").alias("item"), F.col("a").alias("related")))).alias("p"),
                             "common").select("p.*", "common")
    either = F.col("baskets") + F.col("related_baskets") - F.col("common")
    scored = (both_ways.join(seen, "item")
              .join(seen.select(F.col("item").alias("related"), F.col("baskets").alias("related_baskets")), "related")
              .withColumn("score", F.col("common") / either))
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("related").asc())
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    with shuffling_into(spark, tasks):
        return ranked.select("item", "rank", "related", "common", "score").checkpoint()
