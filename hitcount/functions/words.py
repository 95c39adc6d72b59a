"""Tokenizing text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: runs of space, tab, line feed, carriage return and form feed.
# Nothing else separates (no-break space, punctuation and CJK stay in words).
WORD_SEPARATORS = r"[ \t\n\r\f]+"


def words(text: Column | str) -> Column:
    """Array of the non-empty words of a text; null text gives null (no words)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(t, WORD_SEPARATORS), lambda w: w != "")
