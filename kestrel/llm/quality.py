"""Document quality rules whose limits are learned per language and source.

Each text gets measures that rise with poor quality: symbols per word, and the shares of repeated
lines, repeated word triples and capital letters. Mergeable quantile sketches (KLL) of every
measure are kept for each language and source. A group's limit is its median plus a multiple of
the distance from its tenth percentile to its median, which poor documents, being at the upper
end, hardly move. Groups too small to judge by themselves use the merged sketches of their language,
or of all documents. A document over any limit of its group is rejected.

Fixed rules come first: at least 50 words, and at most half of the words in repeated triples.
Null and empty texts have no words and are rejected. Null languages and sources are groups like
any other.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.llm.storage import small_batches, written

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of all words
#: Measures and the least distance from median to tenth percentile that is taken for each.
MEASURES = {"symbols": 0.01, "dup_lines": 0.05, "repeats": 0.03, "capitals": 0.01}
DISTANCES = 5.0
LEAST_GROUP = 200


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text.

    Words end at ASCII white space; repeated words are those in any three-word window that occurs
    twice or more, the first time included.
    """
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    spaces = sum(map(data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, upto = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    return (n, len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), len(data) - len(data.translate(None, CAPITALS)))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def counted(texts: pa.Array) -> pa.Array:
    """``text_counts`` as a column."""
    rows = [text_counts(t.as_py()) for t in texts]
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(COUNTS))], names=[*COUNTS])


def base_failed(counts: Column) -> Column:
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def measures(counts: Column) -> dict[str, Column]:
    return {
        "symbols": counts["n_symbols"] / F.greatest(counts["n_words"], F.lit(1)),
        "dup_lines": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeats": counts["n_repeat_words"] / F.greatest(counts["n_words"], F.lit(1)),
        "capitals": counts["n_capitals"] / F.greatest(counts["word_chars"], F.lit(1)),
    }


def group_limits(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, limits) of every group, ``limits`` a struct with one number per measure."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), counted(F.col(text_col)).alias("counts"))
    values = rows.select("lang", "source", base_failed(F.col("counts")).alias("failed"), *[v.alias(m) for m, v in measures(F.col("counts")).items()])
    fit = lambda m: F.when(~F.col("failed"), F.col(m))
    groups = written(
        values.groupBy("lang", "source").agg(F.count(F.when(~F.col("failed"), 1)).alias("n"), *[F.kll_sketch_agg_double(fit(m)).alias(m) for m in MEASURES]),
        "quality-sketches")
    merged = lambda by: groups.where("n > 0").groupBy(*by).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def limits(of: DataFrame) -> Column:
        at = lambda m, q: F.kll_sketch_get_quantile_double(of[m], F.lit(q))
        return F.when(of["n"] > 0, F.struct(*[
            (at(m, 0.5) + DISTANCES * F.greatest(at(m, 0.5) - at(m, 0.1), F.lit(least))).alias(m) for m, least in MEASURES.items()]))

    langs, everything = merged(["lang"]), merged([])
    by_lang = langs.select(F.col("lang").alias("of"), F.when(F.col("n") >= LEAST_GROUP, limits(langs)).alias("lang_limits"))
    overall = everything.select(limits(everything).alias("limits")).first()
    numbers = [overall["limits"][m] if overall and overall["limits"] else float("inf") for m in MEASURES]
    default = F.struct(*[F.lit(float(v)).alias(m) for m, v in zip(MEASURES, numbers)])
    own = groups.select("lang", "source", F.when(F.col("n") >= LEAST_GROUP, limits(groups)).alias("own"))
    return written(
        own.join(by_lang, F.col("lang").eqNullSafe(F.col("of")), "left").select(
            "lang", "source", F.coalesce("own", "lang_limits", default).alias("limits")),
        "quality-limits")


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Each document as (doc, counts, base_failed, kept); ``doc`` is a struct of all its columns."""
    limits = group_limits(docs, text_col, lang_col, source_col)
    rows = docs.select(F.struct("*").alias("doc"), counted(F.col(text_col)).alias("counts"))
    failed = base_failed(F.col("counts"))
    fits = F.lit(True)
    for name, value in measures(F.col("counts")).items():
        fits = fits & (value <= F.col("limits")[name])
    return rows.join(
        limits, F.col("doc")[lang_col].eqNullSafe(F.col("lang")) & F.col("doc")[source_col].eqNullSafe(F.col("source")), "left"
    ).select("doc", "counts", failed.alias("base_failed"), (~failed & F.coalesce(fits, F.lit(True))).alias("kept"))


def keep_good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Documents that pass all rules, with all their columns."""
    return judge_quality(docs, text_col, lang_col, source_col).where("kept").select("doc.*")
