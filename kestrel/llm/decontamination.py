"""Benchmark items found inside long documents, by MinHash containment search.

Items are cut into five-word shingles and grouped by their number of shingles. From each item the
shingles with the least values under several hash functions are its sketch; the smaller the
item, the more functions relative to its size. If a share ``c`` of an item's shingles occurs in a
document, each sketch shingle does with probability ``c``, however long the document is. A
document that holds enough of a sketch is a candidate, and its exact containment, the share of
the item's distinct shingles that it holds, decides.

Words are runs of letters and digits, lower-cased. In scripts written without spaces every letter
is a word, so their shingles are five letters. Items under five words are too short to be
evidence and match nothing; so do null and empty texts. Repeated items give repeated matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import split_by_keys, written

SHINGLE_WORDS = 5
#: Scripts written without spaces between words: Thai to Tibetan, Myanmar, Khmer, kana, Chinese characters.
UNSPACED = r"\x{0E00}-\x{0FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
CONTAINMENT = 0.8
#: Upper bound on an item's shingles, and the hash functions in its sketch: a class for each size.
SIZE_CLASSES = ((16, 8), (64, 12), (256, 16), (None, 24))


def shingle_hashes(text: Column | str) -> Column:
    """Hashes of all five-word runs of a text, in order; empty for shorter texts."""
    spaced = F.regexp_replace(F.regexp_replace(F.lower(text), f"([{UNSPACED}])", " $1 "), r"[^\p{L}\p{N}]+", " ")
    words = F.split(F.trim(spaced), " ")
    run = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)]))
    return F.transform(
        F.array(words), lambda w: F.slice(run(w), F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0))))[0]


def item_shingles(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, shingle, n, sketched, needed): distinct shingles, with those of the sketch marked."""
    marks = items.select(F.col(id_col).alias("item"), F.array_distinct(shingle_hashes(text_col)).alias("marks")).where("size(marks) > 0")
    n, functions, needed = F.size("marks"), F.lit(SIZE_CLASSES[-1][1]), None
    for bound, k in reversed(SIZE_CLASSES[:-1]):
        functions = F.when(n <= bound, F.lit(k)).otherwise(functions)
    sketch = F.array_distinct(F.transform(
        F.sequence(F.lit(1), functions),
        lambda f: F.array_min(F.transform("marks", lambda m: F.struct(F.xxhash64(m, f).alias("h"), m.alias("m"))))["m"]))
    return marks.select("item", "marks", n.alias("n"), sketch.alias("sketch")).select(
        "item", "n", F.size("sketch").alias("size"), F.explode("marks").alias("shingle"), "sketch"
    ).select("item", "n", "size", "shingle", F.array_contains("sketch", F.col("shingle")).alias("sketched"))


def find_contained(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """(text_md5, item, containment) of each document text that holds an item.

    Texts are named by their MD5, so equal texts are searched alike and ids may repeat or be null.
    Candidates hold at least a third of the sketch: far below what a true match holds by chance.
    """
    known = written(item_shingles(items, item_id_col, item_text_col), "benchmark-shingles")
    sketch = written(known.where("sketched").select("item", "size", "shingle"), "benchmark-sketches")
    texts = docs.select(F.md5(text_col).alias("text_md5"), F.col(text_col).alias("text"))
    met = texts.select("text_md5", F.explode(shingle_hashes("text")).alias("shingle")).join(sketch, "shingle")
    candidates = written(
        met.groupBy("text_md5", "item", "size").agg(F.count_distinct("shingle").alias("met"))
        .where("met * 3 >= size").select("text_md5", "item"),
        "benchmark-candidates")
    possible, _ = split_by_keys(texts, texts["text_md5"], candidates)
    again = possible.join(candidates.select("text_md5"), "text_md5", "left_semi")
    held = again.select("text_md5", F.explode(F.array_distinct(shingle_hashes("text"))).alias("shingle")).join(
        known.select("item", "n", "shingle"), "shingle").distinct()
    return held.join(candidates, ["text_md5", "item"], "left_semi").groupBy("text_md5", "item", "n").agg(
        (F.count("*") / F.col("n")).alias("containment")).where(F.col("containment") >= containment).select(
        "text_md5", "item", "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns."""
    found = written(find_contained(docs, items, text_col, containment=containment).select("text_md5").distinct(), "contaminated-texts")
    possible, clean = split_by_keys(docs, F.coalesce(F.md5(docs[text_col]), F.lit("")), found)
    return clean.unionByName(possible.join(found, F.md5(possible[text_col]) == found["text_md5"], "left_anti"))
