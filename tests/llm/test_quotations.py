from pyspark.sql import functions as F

from hitcount.llm.quotations import build_conversations, quoted_lines

SCHEMA = "message_id long, role string, text string, depth int"


def rebuilt(spark, messages):
    rows = build_conversations(spark.createDataFrame([(*m, 9) for m in messages], SCHEMA)).collect()
    return [(r.conversation_id, r.depth, r.message_id, r.parent_id, r.role, r.text) for r in rows]


def test_quote_levels(spark):
    text = "own\r\n> one\n>> two\n> > two\n >one\n>\n a > b"
    found = spark.range(1).select(quoted_lines(F.lit(text))).first()[0]
    assert [tuple(x) for x in found] == [(0, "own"), (1, "one"), (2, "two"), (2, "two"), (1, "one"), (1, ""), (0, " a > b")]


def test_messages_follow_their_quotes(spark):
    """The messages are made up for the test."""
    found = rebuilt(spark, [
        (1, "a", "Who has the key?\nIt was here."), (2, "b", "Lunch at noon?"),
        (3, "b", "> who has  the KEY?\n> It was here.\nI do."), (4, "a", "> Lunch at noon?\nYes."),
        (5, "a", "> I do.\n>> Who has the key?\nBring it."), (6, "c", "> It was here.\nNo, there."),  # quotes one line
        (7, "c", "> lost message\n>> Lunch at noon?\nI come too."),  # only the inner quote is known
        (8, "d", "> nobody said this\nOh."), (9, "d", "Who has the key?\nIt was here."), (10, "e", None)])
    assert found == [
        (1, 0, 1, None, "a", "Who has the key?\nIt was here."), (1, 1, 3, 1, "b", "I do."), (1, 1, 6, 1, "c", "No, there."),
        (1, 2, 5, 3, "a", "Bring it."), (2, 0, 2, None, "b", "Lunch at noon?"), (2, 1, 4, 2, "a", "Yes."),
        (2, 1, 7, 2, "c", "I come too."), (8, 0, 8, None, "d", "Oh."), (9, 0, 9, None, "d", "Who has the key?\nIt was here."),
        (10, 0, 10, None, "e", "")]


def test_long_threads_repeated_rows_and_missing_ids(spark):
    messages = [(0, "a", "m0")] + [(i, "a", f"> m{i - 1}\nm{i}") for i in range(1, 40)]
    found = rebuilt(spark, messages + [(5, "a", "> m4\nm5"), (None, "b", "> m3\nhm")])
    assert found[0] == (None, 0, None, None, "b", "hm")
    assert found[1:] == sorted([(0, i, i, i - 1 if i else None, "a", f"m{i}") for i in range(40)]
                               + [(0, 5, 5, 4, "a", "m5")], key=lambda r: r[:3])
    assert rebuilt(spark, []) == []


def test_equal_messages_in_two_conversations(spark):
    """The messages are made up for the test."""
    found = rebuilt(spark, [
        (1000, "a", "Hi"), (1001, "b", "> Hi\nA"), (2000, "a", "Hi"), (2001, "b", "> Hi\nB"), (2002, "a", ">> Hi\n> B\nC"),
        (3000, "a", "Tea?"), (3001, "a", "Cake?"), (3002, "b", "> Tea?\nYes"), (3003, "b", "> Cake?\nYes"),
        (3004, "a", ">> Tea?\n> Yes\nHere"), (3005, "a", ">> Cake?\n> Yes\nThere")])  # told apart by the inner quote
    assert [r[:4] for r in found] == [
        (1000, 0, 1000, None), (1000, 1, 1001, 1000), (2000, 0, 2000, None), (2000, 1, 2001, 2000), (2000, 2, 2002, 2001),
        (3000, 0, 3000, None), (3000, 1, 3002, 3000), (3000, 2, 3004, 3002),
        (3001, 0, 3001, None), (3001, 1, 3003, 3001), (3001, 2, 3005, 3003)]


def test_common_message_over_many_parts(spark):
    """A passage that most messages say is dealt over all parts, and each reply still finds the latest one before it."""
    pairs = [m for i in range(0, 4000, 2) for m in ((i, "a", "Hi"), (i + 1, "b", f"> Hi\nanswer {i}"))]
    late = [(5000 + i, "c", f"> Hi\nlate {i}") for i in range(3000)]
    found = rebuilt(spark, pairs + late)
    assert {m: parent for _, _, m, parent, _, _ in found} == (
        {i: None if i % 2 == 0 else i - 1 for i in range(4000)} | {5000 + i: 3998 for i in range(3000)})


def test_blank_quotes_link_nothing(spark):
    """The messages are made up for the test."""
    assert [r[3] for r in rebuilt(spark, [(1, "a", ""), (2, "a", "\n> "), (3, "b", ">\n>> \nHello")])] == [None] * 3
