"""Streaming readers for the logs.

A log table is read as a file stream with a declared schema (taken from the table itself),
so a job can run continuously over a landing folder or drain what is there with an
``availableNow`` trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kestrel.sources.tables import table_path

# Input of one micro-batch. Each has a fixed cost, so many small files share one.
BATCH_BYTES = 1 << 30


def table_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return spark.read.parquet(table_path(data_dir, name)).schema


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None, batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream of its files in arrival order.

    A folder of part files is read as is; a single file is read through its folder with a
    file-name filter, since a file stream source watches folders. A micro-batch holds as many
    files as come to ``batch_bytes``, at least one.
    """
    path = table_path(data_dir, name)
    schema = schema or table_schema(spark, data_dir, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if os.path.isdir(path) or "://" in path and not path.endswith(".parquet"):
        return reader.parquet(path)
    folder, base = os.path.split(path)
    return reader.option("pathGlobFilter", base).parquet(folder or ".")
