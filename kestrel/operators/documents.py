"""Search documents: building JSON documents from rows and normalizing document files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_documents(df: DataFrame, id_col: str, fields: dict[str, str]) -> DataFrame:
    """One JSON document per row keyed by ``id_col`` as text: ``doc_id, doc``.

    ``fields`` maps document member names to columns; dates become yyyy-MM-dd text, decimals
    stay exact numbers, and null members are left out.
    """
    members = []
    for name, col in fields.items():
        dtype = df.schema[col].dataType.simpleString()
        c = F.date_format(F.col(col), "yyyy-MM-dd") if dtype == "date" else F.col(col)
        members.append(c.alias(name))
    return df.select(F.col(id_col).cast("string").alias("doc_id"), F.to_json(F.struct(*members)).alias("doc"))


def keyed_value_documents(df: DataFrame, key: str, value: str) -> DataFrame:
    """One JSON document ``{key: value}`` per row with a non-null key (a null value stays null)."""
    return df.where(F.col(key).isNotNull()).select(F.to_json(F.create_map(F.col(key), F.col(value))).alias("doc"))


def normalize_documents(docs: DataFrame, author: str = "anonymous") -> DataFrame:
    """Normalize text documents for indexing.

    ``verse`` = ``content`` lines joined by newlines if present, else ``paragraphs`` joined,
    else ``verse`` as given. Every document gets ``author``; ``empty_text`` flags a null or empty
    verse; ``doc_id`` is the SHA-256 hex of the verse, null for empty text, so identical texts
    share an id and re-indexing replaces rather than duplicates.
    """
    verse = F.coalesce(
        F.array_join(F.col("content"), "\n"), F.array_join(F.col("paragraphs"), "\n"), F.col("verse")
    )
    staged = docs.select("title", verse.alias("verse"))
    empty = F.col("verse").isNull() | (F.col("verse") == "")
    return staged.select(
        F.when(~empty, F.sha2(F.col("verse"), 256)).alias("doc_id"),
        "title",
        F.lit(author).alias("author"),
        "verse",
        empty.alias("empty_text"),
    )
