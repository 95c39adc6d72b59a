"""Repair the order of roles in conversations, at the least cost.

All messages are sorted by conversation and turn. Spark sorts by ranges, so a long
conversation lies in many tasks. Each message becomes one letter that tells its role and
its fault, and the letters of a conversation are all that its edits depend on. The edits
then meet the texts again, which pass by in order and are never held together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from hitcount.llm.edit_audits import DELETE, FIRST_MARK, INSERT, KEEP, ROLES, audit_of, due, faults_of
from hitcount.session import checkpoint_root

#: Messages whose letters are put together at once; divides the ids that Spark gives to a partition.
PART_ROWS = 4096
_SPACES = " \t\n\x0b\x0c\r"
_AUDIT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_NAMES = {"u": "user", "a": "assistant"}


def ordered_messages(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(``conv_id``, ``turn``, ``role``, ``text``, ``row``); ``row`` rises with conversation and turn.

    Null turns come first. Messages of the same turn are ordered by role and a hash of
    the text. A null role or text is one space.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select(F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                           F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    return (rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", F.xxhash64("text"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())


def audit_conversations(ordered: DataFrame) -> DataFrame:
    """One row for each conversation of ``ordered_messages``: its faults and the cheapest edits that repair it.

    Columns: ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` (role and text came earlier) and ``truncated`` (no final
    full stop, question or exclamation mark), where a message counts once, by the first of
    these; ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit``, the initials of the edits. A group is never larger than ``PART_ROWS``
    messages, and a conversation's letters take no more room than its audit.
    """
    text_key = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")))
    first = (ordered.groupBy("conv_id", text_key.alias("said")).agg(F.min("row").alias("row"))
             .select("row", F.lit(False).alias("repeats")))
    last_ink = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    role = F.instr(F.lit(ROLES[:3]), F.substring("role", 1, 1))
    role = F.when((role == 0) | (F.col("role") == ""), len(ROLES) - 1).otherwise(role - 1)
    marked = (ordered.select("conv_id", "turn", "row", role.alias("role"), last_ink.alias("last_ink"))
              .join(first, "row", "left"))
    fault = (F.when(F.col("last_ink") == "", 1).when(F.coalesce("repeats", F.lit(True)), 2)
             .when(~F.col("last_ink").isin(".", "!", "?"), 3).otherwise(0))
    mark = F.char((F.col("role") * 4 + fault + FIRST_MARK).cast("long"))
    parts = marked.groupBy("conv_id", F.floor(F.col("row") / PART_ROWS).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("row", mark.alias("mark")))), lambda m: m.mark), "").alias("marks"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).cast("long").alias("turns"))

    @F.pandas_udf(_AUDIT)
    def audits(marks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*faults_of(m), *audit_of(m)) for m in marks],
                            columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    own = F.col("parts")
    shared = F.filter(F.zip_with(own, F.slice(own, 2, F.size(own)), lambda a, b: a.high == b.low), lambda same: same)
    turns = F.aggregate(own, F.lit(0).cast("long"), lambda n, p: n + p.turns) - F.size(shared)
    whole = (parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "marks", "low", "high", "turns"))).alias("parts"),
        F.min("low").alias("low"), F.max("high").alias("high"))
        .select("conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - turns, F.lit(0)).cast("long").alias("gaps"),
                audits(F.array_join(F.transform(own, lambda p: p.marks), "")).alias("found")))
    return whole.select("conv_id", "gaps", "found.*")


class Rewriter:
    """Applies a conversation's edits to its messages as they pass by."""

    def __init__(self, audit: str):
        self.audit, self.at, self.last = audit, 0, ""

    def _inserted(self) -> Iterator[tuple[str, str]]:
        while self.audit[self.at:self.at + 1] == INSERT:
            self.at, self.last = self.at + 1, due(self.last)
            yield _NAMES[self.last], ""

    def next(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """What stands in place of the next message, with what is inserted around it."""
        yield from self._inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            self.last = role[0] if edit == KEEP else due(self.last)
            yield (role if edit == KEEP else _NAMES[self.last]), text
        yield from self._inserted()


def _beside_audits(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit, followed by its messages in order."""
    rows = audits.withColumn("row", F.lit(-1).cast("long")).unionByName(ordered.drop("turn"), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "row")


def repair_conversations(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired messages: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    Blank and repeated messages are gone, roles follow each other, and inserted messages
    are empty. A conversation of which nothing is left has no row. Rows without
    conversation id are one conversation. Other columns are not read.
    """
    ordered = ordered_messages(messages, conversation_col, turn_col, role_col, text_col)
    rows = _beside_audits(ordered, audit_conversations(ordered)).select("conv_id", "audit", "role", "text")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "place", "role", "text"]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rewriter, place = Rewriter(""), 0
        for batch in batches:
            out = []
            for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is not None:
                    rewriter, place = Rewriter(audit), 0
                    continue
                for message in rewriter.next(role, text):
                    out.append(dict(zip(names, (conv_id, place, *message))))
                    place += 1
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_pylist(out, pa.schema(list(zip(names, types))))

    return rows.mapInArrow(rewrite, f"conv_id {kind}, place long, role string, text string")


def repair_digests(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``audit_conversations`` with ``repaired_sha256``, the digest of each repaired conversation.

    It covers ``role:text`` of all messages, joined by newlines. One task reads a
    conversation's texts in order, a batch at a time.
    """
    ordered = ordered_messages(messages, conversation_col, turn_col, role_col, text_col)
    audits = audit_conversations(ordered)
    schema = StructType([*audits.schema, StructField("repaired_sha256", StringType())])
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header, rewriter, sha, joint = None, None, None, ""
        for batch in batches:
            out = []
            for *audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if audit[-1] is not None:
                    out += [(*header, sha.hexdigest())] if header else []
                    header, rewriter, sha, joint = audit, Rewriter(audit[-1]), sha256(), ""
                    continue
                for message in rewriter.next(role, text):
                    sha.update((joint + ":".join(message)).encode())
                    joint = "\n"
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in out], arrow)
        if header:
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, (*header, sha.hexdigest())))], arrow)

    return _beside_audits(ordered, audits).select(*audits.columns, "role", "text").mapInArrow(digest, schema)
