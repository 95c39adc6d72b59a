"""Quality rules whose outcomes are stored once and judged by versioned policies.

Every text is measured once and every rule sets one bit of a ledger entry if
the text fails it. A policy is a set of rules; applying another one, or asking
what a rule alone costs, only reads the ledger's bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Conditions under which a text fails, in the order of their bits. Add new rules at the end: ledgers keep the bits.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 40 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a text, under a version name."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_passages"))
#: Repeated lines alone are common in good texts, such as lists and verse, so they only count in the strict policy.
CURRENT = Policy("2", (*BASE.rules, "many_symbols", "long_words"))
STRICT = Policy("2-strict", tuple(RULES))


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a five-word window occurring at least twice.

    Windows are compared by 64-bit hashes. Sorting them brings equal ones side by side.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(
            F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def in_repeats(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda hash, at: F.struct(hash.alias("hash"), at.alias("at"))))
        repeated = _let(placed, lambda p: F.filter(p, lambda x, k: (
            F.coalesce(F.get(p, k - 1)["hash"] == x["hash"], F.lit(False))
            | F.coalesce(F.get(p, k + 1)["hash"] == x["hash"], F.lit(False)))))
        starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(starts, covered)).otherwise(0)

    def windows_of(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, k: F.xxhash64(h, *(F.get(hashes, k + i) for i in range(1, WINDOW_WORDS))))
        return F.slice(windows, 1, F.greatest(F.size(hashes) - WINDOW_WORDS + 1, F.lit(0)))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows_of(h), in_repeats))


def measures(text: Column) -> dict[str, Column]:
    """The measurements of a text; all are zero for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "")
    bare = F.translate(text, _SPACES, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACES, "") != "")
    by_words = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("repeat")))
    by_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                              (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    return {"word_chars": F.length(bare).cast("long"),
            "n_symbols": (F.length(bare) - F.length(F.translate(bare, _SYMBOLS, ""))).cast("long"),
            "by_words": by_words, "by_lines": by_lines}


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Return ``doc_id``, all measurements and ``failed``, the bits of failed rules, one row per input row.

    A null or empty text has zero words and fails ``too_few_words``. The columns in
    ``keep`` come along in a struct ``kept_row``; others are not read.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), *([F.struct(*keep).alias("kept_row")] if keep else []),
                      *(c.alias(n) for n, c in measures(F.col(text_col)).items()))
    measured = own.select("doc_id", *(["kept_row"] if keep else []), F.col("by_words.n").alias("n_words"), "word_chars",
                          "n_symbols", F.col("by_lines.n").alias("n_lines"), F.col("by_lines.dup").alias("n_dup_lines"),
                          F.col("by_words.repeat").alias("n_repeat_words"))
    bits = " | ".join(f"if({condition}, {1 << i}L, 0L)" for i, condition in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(bits))


def rejects(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger entry fails any rule of ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask).cast("long")) != 0


def keep_quality(docs: DataFrame, policy: Policy = CURRENT, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``policy`` rejects; all columns stay."""
    ledger = quality_ledger(docs, text_col, text_col, keep=tuple(docs.columns))
    return ledger.where(~rejects(policy)).select("kept_row.*")


def ablations(ledger: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """For each rule of ``policy``: how many texts fail it, and how many only it rejects.

    Columns ``rule``, ``failing``, ``only_this``. The ledger shrinks to a count for each
    combination of bits before anything else.
    """
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long")).alias("failed")).count()
    rules = F.explode(F.map_from_arrays(F.array(*map(F.lit, policy.rules)),
                                        F.array(*(F.lit(Policy("", (r,)).mask).cast("long") for r in policy.rules))))
    each = counts.select("failed", "count", rules.alias("rule", "bit"))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this"))
