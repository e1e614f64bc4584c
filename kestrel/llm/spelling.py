"""Spelling variants: words one edit apart, and the frequent form that each rare one stands for.

Words that differ by one inserted, deleted or replaced letter are found by asymmetric chunks. The
shorter word gives two disjoint chunks, its halves; the longer one gives its grams at the places
where such a half can lie. One edit leaves a half whole and moves it by one place at most: a half at
the start stays there, one at the end moves with the word's length. Many words share a half, so the
other half is cut in two again, of which the edit leaves one part whole as well: a join key is a half
with such a part, three quarters of a word. Pairs that meet are verified by their edit distance.

Nulls and odd rows: a null or empty text has no words; a repeated row counts again; words of any
length take part whole. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import small_batches, written
from kestrel.llm.words import slices

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word is a variant of a near one that is this many times as frequent.
DOMINANCE = 10
#: Distinct words that a task counts before it passes them on.
TALLY_WORDS = 200_000


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, n) of all runs of letters of at least ``least_length``; only A-Z are lower-cased."""
    small_batches(docs.sparkSession)
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(tally), pa.string()), pa.array(list(tally.values()), pa.int64())], names=["word", "n"])
            tally.clear()
            return out

        for batch in slices(batches, 0):
            for text in batch.column(0).to_pylist():
                if text:
                    tally.update(run.findall(text.encode().lower().decode()))  # bytes: no letter beyond A-Z changes
            if len(tally) > TALLY_WORDS:
                yield passed_on()
        yield passed_on()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(length: Column) -> Column:
    """Join keys of a word as a partner of words that have ``length`` letters (its own length or one less)."""
    own = F.char_length("word")
    half = F.floor(length / 2).cast("int")
    other = length - half
    part, other_part = F.floor(half / 2).cast("int"), F.floor(other / 2).cast("int")
    key = lambda kind, start, end: F.xxhash64(
        length, F.lit(kind), F.substring("word", F.lit(1), start), F.substring("word", own - end + 1, end))
    return F.array(
        key(1, half + other_part, F.lit(0)),  # the first half, and the start of the other
        key(2, half, other - other_part),  # the first half, and the end of the other
        key(3, part, other),  # the second half, and the start of the other
        key(4, F.lit(0), half - part + other))  # the second half, and the end of the other


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs (a, a_n, b, b_n) of the distinct words of ``words`` (word, n) that are one edit apart, each once."""
    own = F.char_length("word")
    chunks = words.select(F.explode(_keys(own)).alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = words.select(
        F.explode(F.concat(_keys(own), _keys(own - 1))).alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    in_order = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    return chunks.join(grams, "key").where(in_order & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms that begins at each word of ``forms`` (word, form).

    Each pass doubles the steps taken. A form is ``DOMINANCE`` times as frequent as its word, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        roots = written(
            roots.join(ahead, F.col("root") == F.col("at"), "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
    dominance: int = DOMINANCE,
) -> DataFrame:
    """Every word with its form and root, its count, the number of words one edit away and the form's count.

    The form is the most frequent near word (of equal ones, the first in code-point order) if it is
    ``dominance`` times as frequent as the word, else null. The root is the last of a chain of
    forms, the word itself if it has none.
    """
    words = written(word_counts(docs, text_col, least_length).where(F.col("n") >= least_count), "spelling-words")
    pairs = written(near_pairs(words), "spelling-pairs")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(
        pairs.select("b", "a", "a_n"))
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best"))
    has_form = -F.col("best.rank") >= dominance * F.col("n")
    judged = written(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.rank")).alias("form_n")),
        "spelling-forms")
    roots = _last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
