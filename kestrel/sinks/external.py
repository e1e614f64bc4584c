"""Payloads for external systems, and writers for databases and message queues.

Shaping a payload is a plain DataFrame step. Search indexes, key-value and wide-column stores get theirs
through ``kestrel.sinks.delivery``; databases and queues through Spark's own connectors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sinks.files import delimited_line


def queue_messages(df: DataFrame, cols: list[str], sep: str = ",") -> DataFrame:
    """Keyless string messages ``key, value`` with value = the columns joined by ``sep``."""
    return df.select(F.lit(None).cast("string").alias("key"), delimited_line(cols, sep).alias("value"))


def write_kafka(messages: DataFrame, options: dict, topic: str, checkpoint: str | None = None):
    """Publish ``key, value`` rows to a topic (a stream when ``messages`` is one).

    Needs the Kafka connector on the classpath; broker options come from the caller.
    """
    if messages.isStreaming:
        return (
            messages.writeStream.format("kafka").options(**options).option("topic", topic)
            .option("checkpointLocation", checkpoint).start()
        )
    messages.write.format("kafka").options(**options).option("topic", topic).save()
    return None


def append_jdbc(df: DataFrame, options: dict, table: str, batch_size: int = 1000, retries: int = 5) -> None:
    """Append rows to a database table in JDBC batches of ``batch_size``, retrying a failed
    write up to ``retries`` times."""
    last = None
    for _ in range(retries + 1):
        try:
            df.write.format("jdbc").options(**options).option("dbtable", table).option(
                "batchsize", batch_size
            ).mode("append").save()
            return
        except Exception as exc:
            last = exc
    raise last


def jdbc_batch_appender(options: dict, table: str, ledger: Callable[[int], bool], mark: Callable[[int], None],
                        batch_size: int = 1000, retries: int = 5):
    """A ``foreachBatch`` function appending each micro-batch once.

    ``ledger(batch_id)`` tells whether a batch was already committed and ``mark(batch_id)``
    records it, so a batch replayed after a restart is skipped instead of appended twice.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        if ledger(batch_id):
            return
        append_jdbc(batch, options, table, batch_size, retries)
        mark(batch_id)

    return append


def jdbc_upserter(options: dict, table: str, keys: list[str], execute: Callable[[str], None]):
    """A ``foreachBatch`` function keeping a primary-keyed table equal to an updating result.

    Each micro-batch of changed rows is written to a staging table and merged into the target
    by key in the database (update existing keys, insert new ones). Values are absolute, not
    increments, so replaying a batch leaves the table unchanged.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stage = f"{table}_stage"
        batch.write.format("jdbc").options(**options).option("dbtable", stage).mode("overwrite").save()
        cols = batch.columns
        on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
        execute(
            f"MERGE INTO {table} t USING {stage} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
        )

    return upsert


def latest_per_field(df: DataFrame, field: str, value: str, order: list[str], hash_name: str) -> DataFrame:
    """The key-value entries ``hash_name, field, value`` where each field keeps the value of its
    greatest ``order`` row. Setting entries by field is idempotent."""
    best = df.groupBy(field).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_b"))
    return best.select(F.lit(hash_name).alias("hash_name"), F.col(field).alias("field"),
                       F.col(f"_b.{value}").alias("value"))


def versioned_cells(df: DataFrame, row_key: str, family: str, qualifier: str, version: str, value: str,
                    max_versions: int = 5) -> DataFrame:
    """Wide-column cells ``row_key, family, qualifier, version, value`` keeping the newest
    ``max_versions`` versions per cell column; one value per version (the greatest wins)."""
    cells = df.groupBy(F.col(row_key).alias("row_key"), F.col(version).alias("version")).agg(
        F.max(value).alias("value")
    ).select("row_key", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), "version", "value")
    w = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.desc("version"))
    return cells.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_versions).drop("_r")
