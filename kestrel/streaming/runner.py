"""Drive a streaming job over what has landed, to completion, with exactly-once output.

``drain`` runs a query with an ``availableNow`` trigger into a Parquet sink whose checkpoint
and output live in the shared folder. Event-time windows in append mode are only emitted
once the watermark passes them, and a watermark only moves with data, so the last windows of
a finite input would never close. When the input is exhausted, ``drain`` lands one
end-of-input marker row far in the future on a side folder that is part of the stream, and
runs the query once more from the same checkpoint: the watermark jumps, every real window
closes and is written, and the marker's own window never closes, so it is never emitted.
Restarting from the checkpoint never writes a row twice (the file sink is transactional).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kestrel.session import keep_state_on_disk, run_dir
from kestrel.sources.streams import read_table_stream, table_schema
from kestrel.sources.tables import add_position, table_path

# Time of the end-of-input marker: 2100-01-01T00:00:00Z in epoch milliseconds.
END_OF_INPUT_MS = 4102444800000
END_OF_INPUT_TEXT = "\u0000end-of-input"


@dataclass
class StreamRun:
    """Where one streaming job keeps its output, checkpoint and end-of-input side folder."""

    base: str

    @property
    def output(self) -> str:
        return f"{self.base}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def control(self) -> str:
        return f"{self.base}/control"


def end_of_input_row(schema: StructType, ts_col: str = "ts") -> dict:
    """A marker row: the far-future time in ``ts_col`` and a marker text in string columns."""
    row = {}
    for f in schema.fields:
        if f.name == ts_col:
            row[f.name] = END_OF_INPUT_MS
        elif f.dataType.simpleString() == "string":
            row[f.name] = END_OF_INPUT_TEXT
        else:
            row[f.name] = None
    return row


def table_stream_with_control(spark: SparkSession, data_dir: str, table: str, run: StreamRun,
                              schema: StructType | None = None, position: bool = False) -> DataFrame:
    """The table as a stream, unioned with the run's (initially empty) control folder.

    With ``position``, rows carry ``pos``: their position in arrival order over all files (the
    marker row comes after every data row).
    """
    from pyspark.sql import functions as F

    schema = schema or table_schema(spark, data_dir, table)
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{run.control}/empty")
    main = read_table_stream(spark, data_dir, table, schema, batch_bytes=128 << 20)  # keyed functions hold a user's new rows in memory
    control = spark.readStream.schema(schema).parquet(run.control + "/*")
    if position:
        main = add_position(spark, main, table_path(data_dir, table))
        control = control.withColumn("pos", F.lit(2**62).cast("long"))
    return main.unionByName(control)


def drain(
    spark: SparkSession,
    name: str,
    data_dir: str,
    table: str,
    build: Callable[[DataFrame], DataFrame],
    ts_col: str = "ts",
    output_mode: str = "append",
    run: StreamRun | None = None,
    position: bool = False,
) -> DataFrame:
    """Run ``build`` over ``table`` as a stream until the input is exhausted; return its output.

    ``build`` maps the raw stream (table schema) to the result stream; it declares its own
    event time and watermark.
    """
    keep_state_on_disk(spark)
    run = run or StreamRun(run_dir(spark, name))
    schema = table_schema(spark, data_dir, table)

    def once():
        stream = table_stream_with_control(spark, data_dir, table, run, schema, position)
        q = (
            build(stream).writeStream.format("parquet").outputMode(output_mode)
            .option("path", run.output).option("checkpointLocation", run.checkpoint)
            .trigger(availableNow=True).queryName(f"{name}_{uuid.uuid4().hex[:8]}").start()
        )
        q.awaitTermination()

    once()
    marker = spark.createDataFrame([end_of_input_row(schema, ts_col)], schema)
    marker.write.mode("overwrite").parquet(f"{run.control}/end-of-input")
    once()
    return spark.read.parquet(run.output)


def drain_updates(
    spark: SparkSession,
    name: str,
    stream: DataFrame,
    keys: list[str],
    run: StreamRun | None = None,
) -> DataFrame:
    """Run an updating aggregate (update mode) until its input is exhausted; return the table.

    Each micro-batch's changed rows land in their own ``batch=<id>`` folder (overwritten on a
    replay, so a restart counts nothing twice); the table is the latest row per key.
    """
    keep_state_on_disk(spark)
    run = run or StreamRun(run_dir(spark, name))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run.output}/batch={batch_id}")

    q = (
        stream.writeStream.outputMode("update").foreachBatch(land)
        .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return latest_per_key(spark.read.parquet(run.output), keys)


def append_rows(rows: DataFrame, run: StreamRun, file_rows: int = 0) -> DataFrame:
    """Append the rows of a stream to the run's table until its input is exhausted; return the table.

    Each micro-batch is committed once, also if it is replayed. With the same ``run``, a later call
    goes on from the checkpoint and its state. ``file_rows`` limits the rows of each file (0: no limit).
    """
    keep_state_on_disk(rows.sparkSession)
    rows.writeStream.format("parquet").option("path", run.output).option("maxRecordsPerFile", file_rows).option(
        "checkpointLocation", run.checkpoint).trigger(availableNow=True).start().awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(run.output)


def latest_per_key(landed: DataFrame, keys: list[str], batch_col: str = "batch") -> DataFrame:
    """The newest landed row per key (greatest batch id)."""
    from pyspark.sql import functions as F

    values = [c for c in landed.columns if c not in keys and c != batch_col]
    best = landed.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(batch_col)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def drain_tables(
    spark: SparkSession,
    name: str,
    data_dir: str,
    tables: list[str],
    build: Callable[[dict[str, DataFrame]], DataFrame],
    ts_col: str = "ts",
    output_mode: str = "append",
) -> DataFrame:
    """``drain`` for a job over several logs read as streams (for example a stream-stream join).

    ``build`` gets one stream per table, each unioned with its own control folder; at the end
    of input a marker row lands on every table so that all watermarks move past the data.
    """
    keep_state_on_disk(spark)
    run = StreamRun(run_dir(spark, name))
    schemas = {t: table_schema(spark, data_dir, t) for t in tables}
    parts = {t: StreamRun(f"{run.base}/{t}") for t in tables}

    def once():
        streams = {t: table_stream_with_control(spark, data_dir, t, parts[t], schemas[t]) for t in tables}
        q = (
            build(streams).writeStream.format("parquet").outputMode(output_mode)
            .option("path", run.output).option("checkpointLocation", run.checkpoint)
            .trigger(availableNow=True).queryName(f"{name}_{uuid.uuid4().hex[:8]}").start()
        )
        q.awaitTermination()

    once()
    for t in tables:
        marker = spark.createDataFrame([end_of_input_row(schemas[t], ts_col)], schemas[t])
        marker.write.mode("overwrite").parquet(f"{parts[t].control}/end-of-input")
    once()
    return spark.read.parquet(run.output)
