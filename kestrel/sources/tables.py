"""Readers for the shop's Parquet tables.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part files). Readers
select only the columns a job needs so that the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import run_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table, pruned to ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def add_position(spark: SparkSession, rows: DataFrame, path: str, pos_col: str = "pos") -> DataFrame:
    """Add each row's 0-based position in arrival order to a table or file stream read from ``path``.

    Arrival order is the stored order: files by path, rows by their index in the file. The
    position is the file's offset (rows in earlier files) plus the row index. Offsets are written
    to the shared folder, one row per file, so that Spark knows their size when it joins them. A
    stream stops with an error at a file that landed after this call; started anew, it goes on.
    """
    scan = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scan.groupBy("_file").agg((F.max("_row") + 1).alias("_rows")).select(
        "_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    folder = run_dir(spark, "file-offsets")
    offsets.write.parquet(folder)
    known = spark.read.schema(offsets.schema).parquet(folder)
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    offset = F.coalesce("_offset", F.raise_error(F.lit("a file landed after positions were counted")).cast("long"))
    return placed.join(known, "_file", "left").withColumn(pos_col, offset + F.col("_row")).drop("_file", "_row", "_offset")


def read_with_position(
    spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None, pos_col: str = "pos"
) -> DataFrame:
    """Read a log table with each row's 0-based position in arrival order."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    return add_position(spark, df, path, pos_col).select(pos_col, *(columns or df.columns))


def epoch_ms_to_timestamp(col: str | Column) -> Column:
    """Epoch milliseconds to a UTC timestamp with millisecond precision."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)
