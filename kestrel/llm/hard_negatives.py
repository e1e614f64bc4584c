"""Hard negatives: for an anchor and each of its nearest vectors of the same label, the nearest ones of other labels.

Every pair of an anchor and a row that may matter becomes one packed key: the anchor, its score in
descending order, whether the labels differ, and the row's id. Spark deals the keys out by anchor and
sorts them on the way. One pass over a sorted part then sees each anchor's pairs from the highest score
down: a pair with the same label opens a window of scores for its negatives, and a pair with another
label is emitted for each open window that it falls in. Nothing of an anchor is held but its windows.

Scores are computed between blocks of anchors and blocks of rows. First each block of rows names its
best positives; with these known, it passes on only the first negatives of each window, as no other
can be among the first of all blocks.

Nulls and odd rows: see ``vectors``; rows without a label take no part either. Equal scores are ordered
by id. An anchor without positives has no negatives. An empty table gives an empty result.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import small_batches, written
from kestrel.llm.vectors import SCALE, measure, whole_vectors

#: Rows and anchors in a block, on average; anchors whose scores are computed at once.
ROWS = 32_768
ANCHORS = 4_096
AT_ONCE = 128
KEY = struct.Struct(">QQ?Q")  # bytes in this layout sort as their numbers
MIDDLE = 1 << 63
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has, how many negatives each gets, and from which scores.

    A negative's score lies between ``low`` and ``high`` percent of the positive's.
    """

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90

    def fits(self, positive, negative):
        return (self.low * positive <= 100 * negative) & (100 * negative <= self.high * positive)


def pair_key(anchor: int, score: int, other: bool, row: int) -> bytes:
    return KEY.pack(anchor + MIDDLE, MIDDLE - score, other, row + MIDDLE)


def negatives_in_order(keys: Iterator[bytes], mining: Mining) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(anchor, positive, rank, negative, positive's score, negative's score) from sorted pair keys."""
    anchor, windows, opened = None, [], 0
    for key in keys:
        own, rest, other, row = KEY.unpack(key)
        if own != anchor:
            anchor, windows, opened = own, [], 0
        score = MIDDLE - rest
        if not other:
            if opened < mining.positives:
                windows.append([row - MIDDLE, score, 0])
                opened += 1
            continue
        for window in windows:
            if mining.fits(window[1], score):
                window[2] += 1
                yield anchor - MIDDLE, window[0], window[2], row - MIDDLE, window[1], score
        windows = [w for w in windows if w[2] < mining.negatives]


def _in_blocks(rows: DataFrame, count: int, *columns: str) -> DataFrame:
    """(block, rows): rows dealt to ``count`` blocks by their id, so that all have about the same size."""
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")).agg(
        F.collect_list(F.struct(*columns)).alias("rows"))


def _first(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among those marked, ties by id."""
    at = np.flatnonzero(among)
    if len(at) > k:
        own = scores[at]
        at = at[own >= np.partition(own, len(own) - k)[len(own) - k]]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def hard_negatives(
    rows: DataFrame, is_anchor: Column, mining: Mining = Mining(), id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label", scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive."""
    spark = rows.sparkSession
    small_batches(spark)
    rows = written(
        rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.col(label_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
        .dropDuplicates(["id"]),
        "mining-vectors")
    space = measure(rows, "vector", scale)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, vectors = whole_vectors(batch.column(3), space.width, scale)
            part = batch.select(["id", "label", "anchor"]).filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([space.packed(v) for v in vectors], pa.binary())],
                                             names=["id", "label", "anchor", "vector"])

    table = written(
        rows.select("id", "label", "anchor", "vector").mapInArrow(packed, "id long, label long, anchor boolean, vector binary"),
        "mining-rows")
    row_blocks = -(-max(1, space.rows) // ROWS)
    blocks = written(_in_blocks(table, row_blocks, "id", "label", "vector"), "mining-blocks")
    anchors = table.where("anchor").drop("anchor")
    anchor_blocks = -(-max(1, anchors.count()) // ANCHORS)

    def met(anchors: DataFrame, pick, schema: str) -> DataFrame:
        """What ``pick`` returns for each block of anchors with each block of rows."""

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for one, two in zip(*(batch.column(c) for c in ("anchors", "rows"))):
                    one, two = one.values, two.values
                    own, vectors = (space.unpacked(b"".join(x.field("vector").to_pylist())) for x in (one, two))
                    ids, labels = (two.field(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                    for at in range(0, len(one), AT_ONCE):
                        part = one.slice(at, AT_ONCE)
                        yield pick(part, (own[at : at + AT_ONCE] @ vectors.T).astype(np.int64), ids, labels)

        every = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("block")
        own = _in_blocks(anchors, anchor_blocks, *anchors.columns).select(F.col("rows").alias("anchors"), every)
        return own.join(blocks, "block").select("anchors", "rows").mapInArrow(scored, schema)

    def best_positives(anchors: pa.StructArray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        out = []
        for own, label, score in zip(anchors.field("id").to_pylist(), anchors.field("label").to_pylist(), scores):
            for i in _first(score, ids, (labels == label) & (ids != own), mining.positives):
                out.append((own, int(ids[i]), int(score[i])))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)] if out else [pa.array([], pa.int64())] * 3,
                                          names=["anchor", "id", "score"])

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    positives = met(anchors, best_positives, "anchor long, id long, score long")
    positives = written(
        positives.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= mining.positives), "mining-positives")

    def first_negatives(anchors: pa.StructArray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        keys = []
        for own, label, opened, score in zip(*(anchors.field(c).to_pylist() for c in ("id", "label", "opened")), scores):
            other = labels != label
            found = [_first(score, ids, other & mining.fits(positive, score), mining.negatives) for positive in set(opened)]
            keys += [pair_key(own, int(score[i]), True, int(ids[i])) for i in np.unique(np.concatenate(found))]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary())], names=["key"])

    def as_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [pair_key(own, score, False, row) for own, row, score in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary())], names=["key"])

    opened = positives.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("opened"))
    keys = met(anchors.join(opened, "id"), first_negatives, "key binary").union(
        positives.select("anchor", "id", "score").mapInArrow(as_keys, "key binary"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mined = keys.rdd.map(lambda row: (bytes(row[0]), None)).repartitionAndSortWithinPartitions(
        parts, lambda key: zlib.crc32(key[:8])).mapPartitions(lambda part: negatives_in_order((key for key, _ in part), mining))
    return spark.createDataFrame(mined, RESULT, verifySchema=False)
