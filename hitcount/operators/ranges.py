"""Looking up numbers in a table of [low, high] ranges without a cross join.

Spark has no range join.  Numbers and ranges meet in an equi-join on blocks
of the number line: a block at level ``b`` holds the numbers sharing all
bits above the lowest ``b``.  Every range picks the finest level at which it
touches at most ``MAX_BLOCKS`` blocks and is copied once per block it
touches; every number is given its block at each level.  After the
equi-join on (level, block) the exact ``low <= n <= high`` filter runs on
the few candidates.  A range never expands to more than ``MAX_BLOCKS`` rows
(as long as its bounds fit in the coarsest level), and a number meets only
ranges of its own size class that share its block.  Where ranges overlap,
the smallest id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Block levels (bits dropped from the number); 16 blocks of the coarsest cover all 32-bit values.
IPV4_LEVELS = (8, 12, 16, 20, 24, 28)
MAX_BLOCKS = 16


def _span(low: Column, high: Column, bits: int) -> Column:
    return F.shiftright(high, bits) - F.shiftright(low, bits) + 1


def range_blocks(ranges: DataFrame, low: str, high: str,
                 levels: tuple[int, ...] = IPV4_LEVELS) -> DataFrame:
    """One row per (range, block it touches), with ``_lvl`` and ``_block``."""
    lo, hi = F.col(low), F.col(high)
    level = None
    for b in levels:
        cond = _span(lo, hi, b) <= MAX_BLOCKS
        level = F.when(cond, F.lit(b)) if level is None else level.when(cond, F.lit(b))
    level = level.otherwise(F.lit(levels[-1]))
    first = last = None
    for b in levels:
        first = (F.when(F.col("_lvl") == b, F.shiftright(lo, b)) if first is None
                 else first.when(F.col("_lvl") == b, F.shiftright(lo, b)))
        last = (F.when(F.col("_lvl") == b, F.shiftright(hi, b)) if last is None
                else last.when(F.col("_lvl") == b, F.shiftright(hi, b)))
    valid = ranges.where(lo.isNotNull() & hi.isNotNull() & (lo <= hi) & (lo >= 0))
    return valid.withColumn("_lvl", level) \
                .withColumn("_block", F.explode(F.sequence(first, last)))


def lookup_ranges(keys: DataFrame, number: str, ranges: DataFrame, low: str, high: str,
                  range_id: str, payload: tuple[str, ...],
                  levels: tuple[int, ...] = IPV4_LEVELS) -> DataFrame:
    """Attach to every row of ``keys`` the containing range's id and payload.

    ``keys`` should hold one row per number (aggregate first); rows whose
    number is null or in no range keep nulls.  Columns of ``keys`` are kept.
    """
    blocks = range_blocks(ranges.select(range_id, low, high, *payload), low, high, levels)
    n = F.col(number)
    per_level = F.array(*[F.struct(F.lit(b).alias("_lvl"), F.shiftright(n, b).alias("_block"))
                          for b in levels])
    probes = keys.select(number).where(n.isNotNull() & (n >= 0)).distinct() \
        .select(number, F.inline(per_level))
    cand = probes.join(blocks, ["_lvl", "_block"]) \
        .where((F.col(low) <= n) & (n <= F.col(high)))
    best = cand.groupBy(number).agg(
        F.min(F.struct(F.col(range_id), *[F.col(p) for p in payload])).alias("_r"))
    best = best.select(number, *[F.col(f"_r.{c}").alias(c) for c in (range_id, *payload)])
    # Rows without a number would all meet in one task of the join.
    located = keys.where(n.isNotNull()).join(best, number, "left")
    return located.unionByName(keys.where(n.isNull()), allowMissingColumns=True)
