"""Split a corpus into shards of nearly equal bytes, in the order of a key.

Keys are sampled with a chance in proportion to their rows' size, and quantiles
of the sample cut the key order into ranges of about equal bytes. Each range is
then measured exactly; one that is overfull, because a key repeats or the sample
missed, is subdivided by row. Running totals over ranges and rows place every
row in a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitcount.session import checkpoint_root

SHARDS = 16
#: Rows that a range should hold; a task sorts one range.
RANGE_ROWS = 500_000
#: Ranges for each shard at least, and ranges in all at most.
RANGES_PER_SHARD, MOST_RANGES = 16, 1 << 16
#: Sampled keys for each range.
SAMPLES_PER_RANGE = 30


def _splitters(keys: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys at the quantiles of a sample in which each row's chance grows with its size."""
    chance = F.col("size") * F.lit(SAMPLES_PER_RANGE * ranges / total)
    draw = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / (1 << 30)
    sample = [r[0] for r in keys.where(F.col("key").isNotNull() & (draw < chance)).select("key").orderBy("key").collect()]
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at most ``key``, by binary search; 0 for null."""
    if not splitters:
        return F.lit(0)
    bounds = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))))
    return F.when(key.isNull(), 0).otherwise(F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at)))


def assign_shards(docs: DataFrame, n_shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                  keep: tuple[str, ...] = (), range_rows: int = RANGE_ROWS) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, one row per input row.

    ``size`` is the text's bytes plus 1; a null text has none, like an empty one. The
    total sizes of any two shards differ by less than twice the largest row. Slots
    count from 0 in every shard without a gap. Ids need not be unique; null ids
    come first. Rows with equal text or id may fall into different shards. The columns
    in ``keep`` come along in a struct ``kept_row``. No rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = docs.select(
        F.col(id_col).cast("long").alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row"),
        *([F.struct(*keep).alias("kept_row")] if keep else [])).checkpoint()
    rows, total = keys.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = min(max(n_shards * RANGES_PER_SHARD, -(-rows // range_rows)), MOST_RANGES)
    full = max(1, 2 * rows // ranges)

    ranged = keys.withColumn("range", _range_of(F.col("key"), _splitters(keys, total, ranges)))
    found = ranged.groupBy("range").agg(F.ceil(F.count("*") / full).cast("int").alias("parts"))
    divided = ranged.join(F.broadcast(found), "range").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))
    in_order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    measured = (divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
                .select("range", "part", F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("bytes_before"),
                        F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("rows_before")))

    so_far = Window.partitionBy("range", "part").orderBy("key", "row")
    before = F.sum("size").over(so_far) - F.col("size")
    placed = (divided.withColumns({"bytes_in_range": before, "rows_in_range": F.row_number().over(so_far) - 1})
              .join(F.broadcast(measured), ["range", "part"])
              .withColumn("shard", F.floor((F.col("bytes_before") + F.col("bytes_in_range")) * n_shards / F.lit(total)).cast("int"))
              .withColumn("place", F.col("rows_before") + F.col("rows_in_range")).checkpoint())
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("key").alias("doc_id"), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"),
        *(["kept_row"] if keep else []))


def write_shards(docs: DataFrame, folder: str, n_shards: int = SHARDS, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write ``docs`` with all columns to ``folder``, one subfolder ``shard=N`` for each shard."""
    sharded = assign_shards(docs, n_shards, id_col, text_col, keep=tuple(docs.columns))
    names = {c.lower() for c in docs.columns}
    if "shard" in names:
        raise ValueError("the documents have a column 'shard'; rename it before writing shards")
    sharded.select("shard", "kept_row.*").write.partitionBy("shard").parquet(folder)
