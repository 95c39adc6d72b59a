"""Rebuild conversations from messages that quote each other.

Replies quote what they answer in lines that begin with ``>``, one more for each
level. The quoted passages are hashed and joined to the latest earlier message that
said the same in its own words, in reply to the same. Following these links from
reply to original gives each message its conversation and its place in it, and the
quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitcount.session import checkpoint_root

_QUOTE_MARKS = r"\A(?:[ \t]*>)+"


def quoted_lines(text: Column) -> Column:
    """The lines of a text as structs of ``level`` (0: own words) and ``line`` without quote marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE_MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _QUOTE_MARKS + " ?", "").alias("line")))


def _passages(lines: Column, level: Column) -> Column:
    """What one level says: all its lines as one passage, and each line alone."""
    own = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"])
    return F.array_distinct(F.concat(F.array(F.array_join(own, " ")), own))


def _with_passages(messages: DataFrame) -> DataFrame:
    """One or two rows for each message, level and passage: ``message``, ``level``, ``passage``, ``weight``, ``key``, ``nested``.

    ``key`` is a hash of the passage alone, and where the next level is there too, in a
    second row with ``nested``, of the passage with all that it quotes itself.
    """
    normalised = F.transform("lines", lambda x: F.struct(
        x["level"].alias("level"), F.trim(F.regexp_replace(F.lower(x["line"]), r"\s+", " ")).alias("line")))
    levels = F.array_distinct(F.transform("lines", lambda x: x["level"]))
    quoted = _passages(F.col("lines"), F.col("level") + 1)[0]
    keys = F.array(F.struct(F.xxhash64("text").alias("key"), F.lit(False).alias("nested")),
                   F.struct(F.when(F.col("quoted") != "", F.xxhash64("text", "quoted")).alias("key"), F.lit(True).alias("nested")))
    return (messages.select("message", F.filter(normalised, lambda x: x["line"] != "").alias("lines"))
            .select("message", "lines", F.explode(levels).alias("level"))
            .select("message", "level", quoted.alias("quoted"), F.explode(_passages(F.col("lines"), F.col("level"))).alias("text"))
            .where("text != ''")
            .select("message", "level", F.xxhash64("text").alias("passage"), F.length("text").alias("weight"), F.inline(keys))
            .where("key is not null"))


def _latest_originals(passages: DataFrame) -> DataFrame:
    """Add ``parent`` to quoted passages: the latest earlier message whose own words have the same ``key``.

    Rows are dealt by ranges of key and message, so a common passage spreads over many
    parts. Only the lowest key of a part can go back to earlier parts, so what these
    hand on is at most one row for each part.
    """
    dealt = (passages.withColumn("original", F.when(F.col("level") == 0, F.col("message")))
             .repartitionByRange("key", "message").withColumn("part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("key", "part").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (dealt.groupBy("key", "part").agg(F.max("original").alias("latest"))
                 .select("key", "part", F.max("latest").over(parts_before).alias("before")).where("before is not null"))
    return (dealt.withColumn("near", F.max("original").over(earlier)).where("level > 0")
            .join(F.broadcast(handed_on), ["key", "part"], "left")
            .withColumn("parent", F.coalesce("near", "before")).where("parent is not null"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Return (``message``, ``parent``) for every message with a quote from an earlier one.

    ``messages`` has ``message`` (BIGINT, rising with time) and ``lines`` as from
    ``quoted_lines``. Where several messages say the same, a quoted passage belongs to
    one that also quoted what the passage is quoted with, and among these, or if there
    is none, to the latest before the reply. If the passages of a message lead to several
    originals, the outermost quote level decides, then the length of the quotes, then the
    later message.
    """
    found = _latest_originals(_with_passages(messages)).select("message", "level", "passage", "weight", "nested", "parent")
    votes = (found.repartition("message").groupBy("message", "level", "passage")
             .agg(F.max("weight").alias("weight"), F.max(F.struct("nested", "parent")).alias("of"))
             .groupBy("message", "level", F.col("of.parent").alias("parent")).agg(F.sum("weight").alias("weight")))
    return votes.groupBy("message").agg(
        F.max(F.struct(-F.col("level"), "weight", "parent")).alias("best")).select("message", "best.parent")


def conversation_places(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Return (``message``, ``parent``, ``conversation``, ``depth``) for every distinct message.

    ``conversation`` is the message at the end of the links. Each step doubles the
    distance that is known, so long threads take few steps, and only messages that
    have not arrived at their first message take another one.
    """
    linked = messages.select("message").distinct().join(links, "message", "left").checkpoint()
    first = linked.where("parent is null").select("message", "parent", F.col("message").alias("conversation"),
                                                  F.lit(0).alias("depth"))
    on_the_way = linked.where("parent is not null").select("message", "parent", F.col("parent").alias("conversation"),
                                                           F.lit(1).alias("depth"))
    arrived = on_the_way.limit(0)
    while not on_the_way.isEmpty():
        further = arrived.union(on_the_way).select(F.col("message").alias("conversation"),
                                                   F.col("conversation").alias("next"), F.col("depth").alias("more"))
        stepped = (on_the_way.join(further, "conversation", "left")
                   .select("message", "parent", F.coalesce("next", "conversation").alias("conversation"),
                           (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                           F.col("next").isNotNull().alias("moved")).checkpoint())
        arrived = arrived.union(stepped.where("not moved").drop("moved"))
        on_the_way = stepped.where("moved").drop("moved")
    return first.union(arrived)


def build_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                        role_col: str = "role") -> DataFrame:
    """Return all messages in reply order, without quotes.

    Columns: ``conversation_id`` (id of the first message), ``depth`` (replies between the
    two), ``message_id``, ``parent_id`` (null for a first message), ``role``, ``text``. Rows are
    sorted by the first three. Ids must rise with time. A null text becomes an empty
    one, a message that quotes nothing known begins its own conversation, and so does
    one without an id. Repeated rows stay. Other columns are not read.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select(F.col(id_col).cast("long").alias("message"), F.col(role_col).alias("role"),
                           quoted_lines(F.col(text_col)).alias("lines"))
    known = rows.where(F.col("message").isNotNull())
    places = conversation_places(known, link_quotations(known))
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    return (rows.join(places, "message", "left")
            .select(F.col("conversation").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.col("message").alias("message_id"), F.col("parent").alias("parent_id"), "role",
                    F.regexp_replace(own, r"\A\s+|\s+\z", "").alias("text"))
            .orderBy("conversation_id", "depth", "message_id"))
