"""The price that each product click showed, from the click log and the change log of the product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.running import Running, keyed_running
from kestrel.session import run_dir
from kestrel.sources.streams import read_table_stream
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import StreamRun, latest_per_key

DAY_MS = 86_400_000
MONEY = "decimal(16,2)"


def product_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks on product pages, as rows of (user, sku_id, ts) with empty change columns."""
    page = F.regexp_extract("url", r"(?s)^\./prod\?id=([0-9]+)(?:&.*)?\z", 1)
    return clicks.select("user", page.try_cast("bigint").alias("sku_id"), "ts", F.lit(None).cast("long").alias("seq"),
                         F.lit(None).cast(MONEY).alias("price")).where("sku_id IS NOT NULL")


def price_changes(log: DataFrame) -> DataFrame:
    """Changes of product prices, with their place ``seq`` in the log; a deleted product has no price."""
    deleted = F.col("op") == "d"
    sku = F.get_json_object(F.when(deleted, F.col("before")).otherwise(F.col("after")), "$.sku_id").try_cast("bigint")
    price = F.when(~deleted, F.get_json_object("after", "$.price").try_cast(MONEY))
    return log.where("db = 'shop' AND tbl = 'sku_info' AND op IN ('c', 'u', 'd')").select(
        F.lit(None).cast("string").alias("user"), sku.alias("sku_id"), "ts", "seq", price.alias("price")).where(
        F.col("sku_id").isNotNull() & (F.col("seq").isNotNull()) & (F.col("price").isNotNull() | deleted))


def priced(clicks: DataFrame, changes: DataFrame, listed: DataFrame) -> DataFrame:
    """Clicks with ``price``: that of the last change at or before the click, else the listed one.

    Among changes at one time, the last in the log counts. The price in force is a running maximum over
    clicks and changes together, cut into days, so that a busy product is spread over tasks.
    """
    change = F.struct("ts", "seq", "price")
    both = clicks.drop("seq", "price").withColumn("_change", F.lit(None).cast(changes.select(change.alias("c")).schema["c"].dataType)).unionByName(
        changes.select("sku_id", "ts", change.alias("_change")), allowMissingColumns=True)
    run = keyed_running(both, ["sku_id"], "ts", [Running("_last", "max", F.col("_change"))], bucket=F.floor(F.col("ts") / DAY_MS), frame="range")
    known = listed.select("sku_id", F.col("price").alias("_listed"))
    shown = F.when(F.col("_last").isNull(), F.col("_listed")).otherwise(F.col("_last.price"))
    return run.where("_change IS NULL").join(known, "sku_id", "left").withColumn("price", shown).drop("_change", "_last", "_listed")


def click_price_shown(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Each product click with the price in force at that moment.

    Clicks and changes are read as streams. Both are kept, each micro-batch in a folder of its own that
    a replay overwrites. New clicks are priced with all changes so far; a change that arrives late has
    the clicks after it priced again, and the newest price of a click counts.
    """
    run = run or StreamRun(run_dir(spark, "click-price-shown"))
    rows_at, listed = f"{run.base}/rows", read_table(spark, data_dir, "sku_info", ["sku_id", "price"])

    def step(batch: DataFrame, number: int) -> None:
        batch.withColumn("row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{rows_at}/batch={number}")
        rows = spark.read.parquet(rows_at).where(F.col("batch") <= number).withColumnRenamed("batch", "landed")
        clicks, changes = rows.where("seq IS NULL"), rows.where("seq IS NOT NULL").select("sku_id", "ts", "seq", "price")
        new = F.col("landed") == number
        since = rows.where(new & F.col("seq").isNotNull()).groupBy("sku_id").agg(F.min("ts").alias("since"))
        again = clicks.where(~new).join(since, "sku_id").where("ts >= since").drop("since")
        priced(clicks.where(new).unionByName(again), changes, listed).write.mode("overwrite").parquet(f"{run.output}/batch={number}")

    rows = product_clicks(read_table_stream(spark, data_dir, "click_events")).unionByName(
        price_changes(read_table_stream(spark, data_dir, "row_changes")))
    spark.createDataFrame([], "sku_id long, user string, ts long, landed int, row long, price decimal(16,2)").write.mode("ignore").parquet(
        f"{run.output}/batch=-1")
    rows.writeStream.foreachBatch(step).option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start().awaitTermination()
    return latest_per_key(spark.read.parquet(run.output), ["landed", "row"]).select("user", "sku_id", "ts", "price")


CLICK_PRICE_SHOWN_SQL = r"""
WITH c AS (SELECT "user", try_cast(regexp_extract(url, 'id=([0-9]+)', 1) AS BIGINT) AS sku_id, ts FROM click_events
           WHERE regexp_full_match(url, '\./prod\?id=[0-9]+(&.*)?', 's')),
r AS (SELECT ts, seq, op, try_cast(CASE WHEN op = 'd' THEN before ->> 'sku_id' ELSE after ->> 'sku_id' END AS BIGINT) AS sku_id,
             CASE WHEN op <> 'd' THEN try_cast(after ->> 'price' AS DECIMAL(16,2)) END AS price
      FROM row_changes WHERE db = 'shop' AND tbl = 'sku_info'),
h AS (SELECT sku_id, ts, price FROM r WHERE sku_id IS NOT NULL AND (op = 'd' OR price IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY sku_id, ts ORDER BY seq DESC) = 1)
SELECT c."user", c.sku_id, c.ts, CASE WHEN h.ts IS NULL THEN s.price ELSE h.price END AS price
FROM c ASOF LEFT JOIN h ON c.sku_id = h.sku_id AND c.ts >= h.ts LEFT JOIN sku_info s ON s.sku_id = c.sku_id
WHERE c.sku_id IS NOT NULL
"""
