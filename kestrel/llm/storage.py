"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the table read back.

    This cuts the lineage (a lost executor costs a re-read, not a recomputation) and gives
    Spark the table's real size, so that it broadcasts a join side only when it is small.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


MARK_BITS = 1 << 24


def split_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the one column of ``keys``, and rows whose key is not.

    A bitmap of fixed size (2 MiB) marks the hashes of all keys and is broadcast, so that wide rows
    without a match need no shuffle. The first part may hold others too: join it with ``keys``.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(MARK_BITS)) + 1
    name = keys.columns[0]
    maps = keys.select(place(F.col(name)).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    maps = written(maps, "key-marks")
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring(maps["bits"], (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(place(key)) == maps["part"]) & (F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1)
    return df.join(F.broadcast(maps), marked, "left_semi"), df.join(F.broadcast(maps), marked, "left_anti")


def small_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in batches of a few MB, so that Python tasks stay small."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
