"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 1 << 40


def draw_rows(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` of ``rows``, drawn by a hash of ``id_col``; all of them if there are no more.

    The hash thins the rows where they are, so about ``most`` of them are sorted,
    however many there are.
    """
    n = rows.count()
    draw = F.xxhash64(id_col)
    chance = min(1.0, 1.2 * (most + 20) / max(n, 1))
    return rows.where(F.pmod(draw, F.lit(_BUCKETS)) < int(chance * _BUCKETS)).orderBy(draw, id_col).limit(most)


def draw_from_groups(rows: DataFrame, id_col: str, group_col: str, most: int, least: int) -> DataFrame:
    """About ``most`` of ``rows``, each group by its share, but no fewer than ``least`` of a group, or all it has.

    Groups are counted over all rows, so a rare one is never left out. As in
    ``draw_rows``, a hash of ``id_col`` thins the rows where they are.
    """
    sizes = rows.groupBy(group_col).count().collect()
    total = sum(n for _, n in sizes)
    quotas = [(group, min(n, max(least, n if total <= most else most * n // total)), n) for group, n in sizes]
    limits = rows.sparkSession.createDataFrame(
        [(group, quota, int(min(1.0, 1.2 * (quota + 20) / n) * _BUCKETS)) for group, quota, n in quotas],
        f"{group_col} {rows.schema[group_col].dataType.simpleString()}, _quota long, _below long")
    draw = F.xxhash64(id_col)
    place = F.row_number().over(Window.partitionBy(group_col).orderBy(draw, id_col))
    return (rows.join(F.broadcast(limits), group_col).where(F.pmod(draw, F.lit(_BUCKETS)) < F.col("_below"))
            .withColumn("_place", place).where("_place <= _quota").select(*rows.columns))
