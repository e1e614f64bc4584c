"""Text splitting helpers shared by the word, token and URL jobs (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks: a newline with an optional carriage return before it.
LINE_BREAK = r"\r?\n"
# Any run of characters that are not Unicode letters (category L).
NON_LETTERS = r"[^\p{L}]+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: str | Column) -> Column:
    """Words of a text: lines cut at line breaks (a trailing CR removed), split on single spaces,
    empty pieces dropped, case and punctuation kept."""
    body = F.regexp_replace(col_of(text), r"\r\z", "")
    pieces = F.split(body, LINE_BREAK + "| ", -1)
    return F.filter(pieces, lambda w: w != "")


def split_keep_inner(value: str | Column, pattern: str) -> Column:
    """Split like a classic line splitter: inner empty pieces kept, trailing empty pieces dropped,
    and an empty input gives one empty piece."""
    v = col_of(value)
    pieces = F.split(v, pattern, -1)
    nonempty_from_end = F.array_position(F.reverse(F.transform(pieces, lambda p: p != "")), F.lit(True))
    keep = F.when(nonempty_from_end == 0, F.lit(0)).otherwise(F.size(pieces) - nonempty_from_end + 1)
    return F.when(v == "", F.array(F.lit(""))).otherwise(F.slice(pieces, F.lit(1), keep.cast("int")))


def trim_ws(value: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_of(value), r"^\s+|\s+$", "")
