"""File, database and message-queue readers.

Text formats always take a declared schema (columns bind by position); nothing is inferred.
Connection details are caller options, never fixed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line (column ``value``) of a file or folder, as a table or a stream."""
    return (spark.readStream if streaming else spark.read).text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = False,
                   streaming: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """CSV or TSV with a declared schema; by default a malformed line fails the job."""
    reader = (spark.readStream if streaming else spark.read).schema(schema)
    return reader.option("sep", sep).option("header", header).option("mode", mode).csv(path)


def read_tagged(spark: SparkSession, path: str, layouts: dict[str, StructType], tag_of, sep: str = "\t") -> dict[str, DataFrame]:
    """Read one folder whose files have different layouts, told apart by file name only.

    ``tag_of`` maps the file-name column to a layout tag (a Column expression); each tag's
    lines are split on ``sep`` and cast to its schema by position. The folder is scanned once
    as text; each returned DataFrame filters its own files.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("_file"),
                                         F.monotonically_increasing_id().alias("_row"))
    tagged = lines.withColumn("_tag", tag_of(F.col("_file")))
    out = {}
    for tag, schema in layouts.items():
        parts = F.split(F.col("value"), sep, -1)
        cols = [F.get(parts, i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
        out[tag] = tagged.where(F.col("_tag") == tag).select(*cols, "_file", "_row")
    return out


def read_json_documents(spark: SparkSession, path: str, schema: StructType, prefix: str = "", suffix: str = ".json") -> DataFrame:
    """Files of a folder chosen by name prefix and suffix, each holding a JSON array of objects.

    One row per object; members outside ``schema`` are ignored.
    """
    return (
        spark.read.schema(schema).option("multiLine", True)
        .option("pathGlobFilter", f"{prefix}*{suffix}").json(path)
    )


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def read_jdbc(spark: SparkSession, options: dict, table_or_query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Rows of a database table or query. With a partition column and bounds, the read is
    split into ``partitions`` parallel range queries instead of one connection."""
    reader = spark.read.format("jdbc").options(**options)
    key = "query" if table_or_query.lstrip().lower().startswith("select") else "dbtable"
    reader = reader.option(key, table_or_query)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def read_kafka(spark: SparkSession, options: dict, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """String values of a topic as a stream (needs the Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka").options(**options).option("subscribe", topic)
        .option("startingOffsets", starting_offsets).load()
        .select(F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition", "offset", "timestamp")
    )


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a socket, for development only (no replay, no fault tolerance)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
