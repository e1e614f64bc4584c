"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with their columns;
the last one returns their token pieces placed in sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import decontamination, jobs, near_duplicates, quality, toxicity
from kestrel.llm.storage import written
from kestrel.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules of their language and source."""
    return quality.keep_good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject toxic documents."""
    return toxicity.drop_toxic(docs, jobs.labelled_texts(spark, data_dir, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical ones."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return jobs.pack(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
