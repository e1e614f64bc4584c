"""File sinks for tables and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False, mode: str = "overwrite",
                    compression: str | None = None) -> None:
    """Write CSV or TSV; values holding the separator, quotes or line breaks are quoted."""
    w = df.write.mode(mode).option("sep", sep).option("header", header)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the single string column ``value`` as UTF-8 lines."""
    df.select("value").write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def delimited_line(cols: list[str], sep: str = ",") -> Column:
    """``a,b,c`` text of the given columns, a null written as the empty string."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def land_with_quarantine(valid: Column, reason: Column, good_path: str, bad_path: str):
    """A ``foreachBatch`` function that lands a micro-batch's valid rows and quarantines the rest.

    Each batch goes to its own ``batch=<id>`` folder written in overwrite mode, so a batch
    replayed after a restart replaces its earlier attempt: no row is lost or written twice.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_valid", valid)
        tagged.where("_valid").drop("_valid").write.mode("overwrite").parquet(f"{good_path}/batch={batch_id}")
        tagged.where(~F.col("_valid")).drop("_valid").withColumn("reason", reason).write.mode("overwrite").parquet(
            f"{bad_path}/batch={batch_id}"
        )

    return land


def start_rolling_text(stream: DataFrame, path: str, checkpoint: str, roll_interval: str = "15 minutes",
                       max_rows_per_file: int = 1_000_000, available_now: bool = False) -> StreamingQuery:
    """Write a stream's ``value`` column as UTF-8 text files that roll per trigger and by size.

    A new set of files starts at every trigger (the time roll) and a file is closed after
    ``max_rows_per_file`` rows (the size roll). The file sink's log makes restarts exactly-once.
    """
    w = (
        stream.select("value").writeStream.format("text").option("path", path)
        .option("checkpointLocation", checkpoint).option("maxRecordsPerFile", max_rows_per_file)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=roll_interval)
    return w.start()
