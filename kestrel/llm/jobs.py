"""Each corpus operator applied to a folder of tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import decontamination, maxent, packing, quality, reputation, sharding, warc, wordpiece
from kestrel.llm import near_duplicates as near
from kestrel.llm.pivot_search import nearest_vectors
from kestrel.llm.toxicity import ToxicityModel, pick_labels
from kestrel.sources.tables import read_table

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
WORD_VOCABULARY = "word_bpe_49k.json"


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(id_col: str, by: int) -> Column:
    """CRC-32 of an id's text modulo a number: splits documents into fixed parts."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % by


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard in a directory of shards of at most 128 MiB of text."""
    rows, _ = sharding.assign_shards(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return rows.withColumnRenamed("key", "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes the fixed and the learned quality rules."""
    judged = quality.judge_quality(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"]))
    counts = [F.col("counts")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc.doc_id", *counts, "base_failed", "kept")


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of all documents with their place in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), _tokenizer(packing.TOKENIZER_FILE)).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(packing.written(pieces, "token-pieces"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces, packed into as few sequences as possible."""
    return pack(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it found."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = decontamination.written(
        decontamination.find_contained(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"])), "benchmark-matches")
    return docs.select("doc_id", F.md5("text").alias("text_md5")).join(found, "text_md5").select(
        "doc_id", F.col("item").alias("item_id"), "containment")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict.

    Labelled outcomes are the quality labels of documents, whose id is the number that ends a page's path.
    """
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    host, path = reputation.address_parts("url")
    number = F.regexp_extract(path, r"/(\d{1,18})(?:\.html)?/?$", 1)
    outcomes = pages.select(host.alias("host"), number.try_cast("bigint").alias("doc_id")).join(
        read_table(spark, data_dir, "labels", ["doc_id", "quality"]), "doc_id").select("host", (F.col("quality") == 0).alias("bad"))
    return reputation.judge_pages(pages, outcomes, URL_RULES).drop("url")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return wordpiece.count_tokens(docs, _tokenizer(WORD_VOCABULARY)).withColumnRenamed("id", "doc_id")


def labelled_texts(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """(text, toxic) of the labelled documents that models may learn from; a quarter is held out."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(_remainder("doc_id", 4) != 2)
    return docs.select("doc_id", "text").join(pick_labels(labels), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = docs.select(
        "doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), ToxicityModel.fit(labelled_texts(spark, data_dir, docs)).score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to compressed web archives and read their records back."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return warc.read_archives(archives, with_payload=False).select(
        F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the documents, by the CRC-32 of their id, is held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return maxent.score_texts(docs, _remainder("doc_id", 10) != 0).select(
        F.col("id").alias("doc_id"), (_remainder("id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near-identical texts it belongs to (named by its least id)."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near.near_duplicate_classes(docs).select(F.col("id").alias("doc_id"), "class_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product with every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
