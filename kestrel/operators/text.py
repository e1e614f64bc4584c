"""Word counts, token-length histograms, URL pieces and line parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import NON_LETTERS, split_keep_inner, trim_ws, words


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each word (single-space split, case-sensitive): ``word, cnt``.

    Works on a stream too (update mode): the count of a word only grows.
    """
    exploded = docs.where(F.col(text).isNotNull()).select(F.explode(words(text)).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def token_length_histogram(docs: DataFrame, text: str = "text", max_len: int = 10) -> DataFrame:
    """Tokens (maximal runs of Unicode letters) counted by length, for lengths below ``max_len``.

    Each text is first reduced to one count per length (at most ``max_len - 1`` values), so
    the shuffle carries a handful of numbers per document instead of every token.
    """
    lengths = F.transform(
        F.filter(F.split(F.col(text), NON_LETTERS, -1), lambda t: t != ""), lambda t: F.char_length(t)
    )
    per_len = F.transform(
        F.sequence(F.lit(1), F.lit(max_len - 1)), lambda n: F.size(F.filter(F.col("_lens"), lambda x: x == n))
    )
    reduced = (
        docs.where(F.col(text).isNotNull())
        .select(lengths.alias("_lens"))
        .select(F.posexplode(per_len).alias("_i", "_c"))
        .where(F.col("_c") > 0)
    )
    return reduced.groupBy((F.col("_i") + 1).cast("int").alias("token_length")).agg(
        F.sum("_c").cast("bigint").alias("cnt")
    )


def url_parts(clicks: DataFrame, url: str = "url", pos: str = "pos") -> DataFrame:
    """One row per piece of each URL split at '?' and '&': ``pos, idx, piece``."""
    return clicks.where(F.col(url).isNotNull()).select(
        pos, F.posexplode(split_keep_inner(url, r"[?&]")).alias("idx", "piece")
    ).select(pos, F.col("idx").cast("int"), "piece")


#: Epoch milliseconds of the years 1 to 9999.
TIMESTAMP_MS = (-62_135_596_800_000, 253_402_300_799_999)


def parse_event_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """Parse 'user,url,ts' lines into typed clicks; bad lines are flagged, not fatal.

    A line is good with exactly three comma-separated pieces (each trimmed), the first two
    non-empty and the third a 64-bit integer. An integer outside the years 1 to 9999 gives a good
    line without an event time. Returns ``raw, bad, user, url, ts, event_time``.
    """
    pieces = F.transform(F.split(F.col(line), ",", -1), lambda p: trim_ws(p))
    p2 = F.get(pieces, 2)
    staged = lines.select(F.col(line).alias("raw"), pieces.alias("_p"), p2.alias("_p2"))
    typed = staged.select(
        "raw", "_p",
        F.when(F.col("_p2").rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(_p2 AS BIGINT)")).alias("_ts"),
    )
    good = (F.size("_p") == 3) & (F.get(F.col("_p"), 0) != "") & (F.get(F.col("_p"), 1) != "") & F.col("_ts").isNotNull()
    flagged = typed.withColumn("_good", F.coalesce(good, F.lit(False)))
    return flagged.select(
        "raw",
        (~F.col("_good")).alias("bad"),
        F.when(F.col("_good"), F.get(F.col("_p"), 0)).alias("user"),
        F.when(F.col("_good"), F.get(F.col("_p"), 1)).alias("url"),
        F.when(F.col("_good"), F.col("_ts")).alias("ts"),
        F.when(F.col("_good") & F.col("_ts").between(*TIMESTAMP_MS), F.timestamp_millis(F.col("_ts"))).alias("event_time"),
    )
