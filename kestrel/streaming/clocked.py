"""Stream jobs that depend on the wall clock: repeated notices, counts that expire, windows by time of arrival.

A micro-batch arrives at one moment, read from the clock when its processing begins. What a job must
remember is kept in tables of one folder per micro-batch, which a replay overwrites. Each job returns
when its input is exhausted and nothing waits for the clock any more. Given the ``run`` of an earlier
call, it goes on from that call's checkpoint. ``clock`` gives the time in epoch milliseconds.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.streaming.runner import StreamRun, latest_per_key


def clock_ms() -> int:
    return time.time_ns() // 1_000_000


def _each_batch(stream: DataFrame, run: StreamRun, step: Callable[[DataFrame, int], None]) -> None:
    stream.writeStream.foreachBatch(step).option("checkpointLocation", run.checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def notices_repeated_after(stream: DataFrame, run: StreamRun, delay_ms: int = 10_000) -> DataFrame:
    """Write every row when it arrives, and again once ``delay_ms`` have passed.

    Adds ``kind`` ('arrival' or 'delayed') and ``emitted_ms``, the time of writing. The second notice comes
    with the first micro-batch after the delay, or by itself when no more rows arrive.
    """
    spark = stream.sparkSession
    schema = stream.withColumn("emitted_ms", F.lit(0).cast("long")).withColumn("batch", F.lit(0)).schema
    folder = lambda kind: f"{run.output}/kind={kind}"

    def notices(kind: str) -> DataFrame:
        return spark.read.schema(schema).parquet(folder(kind))

    def write(rows: DataFrame, kind: str, number: int) -> None:
        rows.withColumn("emitted_ms", F.lit(clock_ms())).write.mode("overwrite").parquet(f"{folder(kind)}/batch={number}")

    def waiting() -> list[tuple[int, int]]:
        """Micro-batches without their second notice, and when it is due."""
        told = {r[0] for r in notices("delayed").select("batch").distinct().collect()}
        arrived = notices("arrival").groupBy("batch").agg(F.max("emitted_ms")).collect()
        return sorted((at + delay_ms, number) for number, at in arrived if number not in told)

    def repeat_due() -> None:
        for due, number in waiting():
            if due <= clock_ms():
                write(notices("arrival").where(F.col("batch") == number).drop("batch"), "delayed", number)

    def step(batch: DataFrame, number: int) -> None:
        repeat_due()
        write(batch, "arrival", number)

    for kind in ("arrival", "delayed"):
        spark.createDataFrame([], schema).drop("batch").write.mode("ignore").parquet(f"{folder(kind)}/batch=-1")
    _each_batch(stream, run, step)
    while left := waiting():
        time.sleep(max(0, left[0][0] - clock_ms()) / 1000)
        repeat_due()
    return notices("arrival").withColumn("kind", F.lit("arrival")).unionByName(
        notices("delayed").withColumn("kind", F.lit("delayed"))).drop("batch")


def counts_until_idle(stream: DataFrame, run: StreamRun, key: str, idle_ms: int, clock: Callable[[], int] = clock_ms) -> DataFrame:
    """Rows per key so far (``cnt``); a key without rows for ``idle_ms`` starts from nothing again.

    A micro-batch is counted first and then added to the counts written within the idle time; older
    ones have expired and are not read.
    """
    spark = stream.sparkSession
    schema = stream.select(key, F.lit(0).cast("long").alias("cnt"), F.lit(0).cast("long").alias("at_ms")).schema
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{run.output}/batch=-1")

    def written() -> DataFrame:
        return spark.read.parquet(run.output)

    def step(batch: DataFrame, number: int) -> None:
        now = clock()
        live = written().where((F.col("batch") < number) & (F.col("at_ms") > now - idle_ms))
        before = live.groupBy(key).agg(F.max_by("cnt", "batch").alias("before"))
        new = batch.groupBy(key).agg(F.count("*").alias("new")).join(before, key, "left")
        new.select(key, (F.col("new") + F.coalesce("before", F.lit(0))).alias("cnt"), F.lit(now).cast("long").alias("at_ms")).write.mode(
            "overwrite").parquet(f"{run.output}/batch={number}")

    _each_batch(stream, run, step)
    return latest_per_key(written(), [key]).select(key, "cnt")


def arrival_windows(stream: DataFrame, run: StreamRun, key: str, slide_ms: int = 5_000, clock: Callable[[], int] = clock_ms) -> DataFrame:
    """Rows per key in tumbling windows of ``slide_ms`` and sliding ones of twice that, by time of arrival.

    Returns ``kind, key, window_start, window_end, cnt``. Micro-batches are counted as they arrive; windows
    are sums of these counts.
    """
    spark = stream.sparkSession
    schema = stream.select(key, F.lit(0).cast("long").alias("cnt"), F.lit(0).cast("long").alias("start")).schema
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{run.output}/batch=-1")

    def step(batch: DataFrame, number: int) -> None:
        start = clock() // slide_ms * slide_ms
        batch.groupBy(key).agg(F.count("*").alias("cnt")).withColumn("start", F.lit(start).cast("long")).write.mode(
            "overwrite").parquet(f"{run.output}/batch={number}")

    _each_batch(stream, run, step)
    window = lambda kind, back, size: F.struct(
        F.lit(kind).alias("kind"), F.timestamp_millis(F.col("start") - back).alias("window_start"),
        F.timestamp_millis(F.col("start") - back + size).alias("window_end"))
    kinds = F.array(window("tumbling", 0, slide_ms), window("sliding", 0, 2 * slide_ms), window("sliding", slide_ms, 2 * slide_ms))
    return spark.read.parquet(run.output).select(key, "cnt", F.explode(kinds).alias("w")).groupBy(
        "w.kind", key, "w.window_start", "w.window_end").agg(F.sum("cnt").alias("cnt"))
