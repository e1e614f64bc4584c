"""Patterns over each key's events in time order, as streams that late rows can still amend.

What an event means depends on the few events before it, however long ago they were. The state kept
is therefore the last events of each key and day. A micro-batch lands its rows by the day of their
event time and computes anew the (key, day) groups it adds to, and the next groups of the same keys,
whose first events follow on from them. Readers see the newest version of every group: a late row
amends the matches around it and none is dropped.

All folders of a micro-batch are named by its number and overwritten if it is replayed, so a restart
from the checkpoint repeats nothing. The work for a row is its key's day, not the key's history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import run_dir
from kestrel.sources.streams import read_table_stream, table_schema
from kestrel.streaming.runner import StreamRun

DAY_MS = 86_400_000


def amended_matches(
    spark: SparkSession, name: str, data_dir: str, table: str, key: str, columns: list[str], report: Callable[[DataFrame], DataFrame],
    result_ts: str, look_back: int, where: Column | None = None, run: StreamRun | None = None, batch_bytes: int = 1 << 30,
) -> DataFrame:
    """Run ``report`` over ``table`` as a stream until its input is exhausted; return all matches.

    ``report`` is a batch query over distinct rows with ``columns`` (among them ``key`` and ``ts``) and
    ``pos``, their order of arrival. Each result row carries the key, and in ``result_ts`` the time of
    the event that completes it; it may depend on the ``look_back`` events of the key before that one.
    Rows that fail ``where``, or lack a key or a time, are no events. With the same ``run``, a later call
    goes on from the checkpoint with what has landed since.
    """
    run = run or StreamRun(run_dir(spark, name))
    rows_at, tails_at, groups_at = (f"{run.base}/{x}" for x in ("rows", "tails", "groups"))
    group = [key, "day"]
    day_of = lambda ts: F.floor(F.col(ts) / DAY_MS)
    event = F.struct("ts", "pos", *(c for c in columns if c not in (key, "ts")))

    def events_of(groups: DataFrame, upto: int) -> DataFrame:
        """The distinct events of some (key, day) groups; only the folders of their days are read."""
        days = [r[0] for r in groups.select("day").distinct().collect()]
        rows = spark.read.schema(landed).parquet(rows_at).where((F.col("batch") <= upto) & F.col("day").isin(days))
        return rows.join(groups, group, "left_semi").groupBy(*columns, "day").agg(F.min("pos").alias("pos"))

    def step(batch: DataFrame, number: int) -> None:
        pos = F.struct(F.lit(number).cast("long").alias("batch"), F.col("file"), F.col("row"))
        batch.select(*columns, pos.alias("pos"), day_of("ts").alias("day")).hint("rebalance", "day").write.mode(
            "overwrite").partitionBy("day").parquet(f"{rows_at}/batch={number}")
        touched = spark.read.schema(landed).parquet(rows_at).where(F.col("batch") == number).select(*group).distinct()

        newest = Window.partitionBy(*group).orderBy(F.desc("ts"), F.desc("pos"))
        last = events_of(touched, number).withColumn("nth", F.row_number().over(newest)).where(F.col("nth") <= look_back)
        last.groupBy(*group).agg(F.sort_array(F.collect_list(event), asc=False).alias("tail")).write.mode(
            "overwrite").parquet(f"{tails_at}/batch={number}")

        tails = spark.read.schema(kept).parquet(tails_at).where(F.col("batch") <= number)
        tails = tails.join(touched.select(key).distinct(), key, "left_semi").groupBy(*group).agg(
            F.max_by("tail", "batch").alias("tail"), F.max("batch").alias("batch"))
        days = Window.partitionBy(key).orderBy("day")
        earlier = [F.coalesce(F.lag("tail", k).over(days), F.array().cast(kept["tail"].dataType)) for k in range(1, look_back + 1)]
        follows_new = F.max("batch").over(days.rowsBetween(-look_back, 0)) == number
        due = tails.select(*group, F.slice(F.concat(*earlier), 1, look_back).alias("before"), follows_new.alias("due"))
        due.where("due").drop("due").write.mode("overwrite").parquet(f"{groups_at}/batch={number}")

        due = spark.read.schema(computed).parquet(groups_at).where(F.col("batch") == number).drop("batch")
        before = due.select(key, F.explode("before").alias("e")).select(key, "e.*").select(*columns, "pos")
        events = events_of(due.select(*group), number).select(*columns, "pos").unionByName(before).distinct()
        report(events).withColumn("day", day_of(result_ts)).join(due, group, "left_semi").write.mode(
            "overwrite").parquet(f"{run.output}/batch={number}")

    schema = table_schema(spark, data_dir, table)
    nothing = spark.createDataFrame([], schema).select(
        *columns, F.struct(F.lit(0).cast("long").alias("batch"), F.lit("").alias("file"), F.lit(0).cast("long").alias("row")).alias("pos"),
        F.lit(0).cast("long").alias("day"))
    no_tails = nothing.groupBy(*group).agg(F.collect_list(event).alias("tail"))
    numbered = lambda df: df.withColumn("batch", F.lit(0)).schema
    landed, kept, computed = numbered(nothing), numbered(no_tails), numbered(no_tails.withColumnRenamed("tail", "before"))
    no_results = report(nothing.drop("day")).withColumn("day", day_of(result_ts))
    for frame, folder in ((no_tails.withColumnRenamed("tail", "before"), groups_at), (no_results, run.output)):
        frame.write.mode("ignore").parquet(f"{folder}/batch=-1")

    known = F.col(key).isNotNull() & F.col("ts").isNotNull()
    stream = read_table_stream(spark, data_dir, table, schema, batch_bytes=batch_bytes).where(known if where is None else known & where)
    stream.select(*columns, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).writeStream.foreachBatch(
        step).option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start().awaitTermination()

    versions = spark.read.schema(computed).parquet(groups_at).groupBy(*group).agg(F.max("batch").alias("batch"))
    written = spark.read.schema(numbered(no_results)).parquet(run.output)
    return written.join(versions, [*group, "batch"], "left_semi").drop("day", "batch")
