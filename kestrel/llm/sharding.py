"""Extendible hashing: a directory of hash prefixes whose buckets all fit a byte limit.

A record's bucket is a prefix of its key's 64-bit hash, followed by that of its text. A bucket
over the limit splits on the next bit; others stay whole, so shards differ in depth and none is
rewritten when its neighbour splits. The directory follows from byte counts per prefix, which are
summed before they are shuffled; records themselves are never grouped.

Records that repeat a key are split by their texts. Only copies of one record can't be told
apart: a bucket of these, or of one record over the limit, is final and marked ``oversized``.
Null keys hash like any other value.
A null text has no bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import written

SHARD_BYTES = 128 << 20
HASH_BITS = 64
STEP_BITS = 8


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of a record's two hashes, as text: the bucket's path in the directory."""
    digits = [F.lpad(F.bin(c), HASH_BITS, "0") for c in ("hash", "text_hash")]
    return F.substring(F.concat(*digits) if bits > HASH_BITS else digits[0], 1, bits)


def directory(cells: DataFrame, limit: int) -> DataFrame:
    """Buckets of the final directory: (shard, depth, bytes, oversized).

    ``cells`` has (hash, text_hash, bytes) per distinct pair of hashes. Only buckets over
    the limit are looked at again, eight bits deeper each time.
    """
    open_, depth, found = cells, 0, None
    both = F.struct("hash", "text_hash")
    while True:
        deepest = min(depth + STEP_BITS, 2 * HASH_BITS)
        fine = open_.groupBy(_prefix(deepest).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min(both).alias("low"), F.max(both).alias("high"))
        levels = fine.select("*", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth")).groupBy(
            F.expr("substring(cell, 1, depth)").alias("shard"), "depth"
        ).agg(F.sum("bytes").alias("bytes"), (F.min("low") == F.max("high")).alias("single"))
        levels = written(levels.withColumn("final", (F.col("bytes") <= limit) | F.col("single")), "shard-levels")
        # a bucket is in the directory if it is final and its parent had to split
        parents = levels.where("NOT final").select(F.col("shard").alias("parent"), (F.col("depth") + 1).alias("depth"))
        now = levels.where("final").withColumn("parent", F.expr("substring(shard, 1, depth - 1)"))
        kept = now.where(F.col("depth") > depth).join(parents, ["parent", "depth"], "left_semi")
        if depth == 0:
            kept = kept.unionByName(now.where("depth = 0"))
        kept = kept.select("shard", F.col("depth").cast("int").alias("depth"), "bytes", (F.col("bytes") > limit).alias("oversized"))
        found = kept if found is None else found.unionByName(kept)
        split = levels.where((F.col("depth") == deepest) & ~F.col("final")).select(F.col("shard").alias("cell"))
        if split.isEmpty():
            return found
        open_ = open_.join(split, _prefix(deepest) == F.col("cell"), "left_semi")
        depth = deepest


def assign_shards(
    docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return (key, bytes, shard, depth) per record, and the directory of all shards."""
    rows = docs.select(
        F.col(key_col).alias("key"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(F.col(key_col)).alias("hash"), F.xxhash64(F.col(text_col)).alias("text_hash"))
    cells = written(rows.groupBy("hash", "text_hash").agg(F.sum("bytes").alias("bytes")), "shard-hashes")
    shards = written(directory(cells, limit), "shard-directory")
    depths = [r[0] for r in shards.select("depth").distinct().collect()]  # at most 129
    placed = rows.withColumn("shard", F.explode(F.array(*[_prefix(d) for d in depths]))) if depths else rows.withColumn("shard", F.lit(""))
    return placed.join(shards.select("shard", "depth"), "shard").select("key", "bytes", "shard", "depth"), shards
