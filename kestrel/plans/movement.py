"""Data movement jobs: files, catalog tables, change logs, documents and external stores.

Jobs that land data write into a fresh folder under the shared folder and return what they
wrote, read back. Jobs for a message queue, search index, key-value or wide-column store land
their payload, deliver it to an outbox in the shared folder and return what arrived there;
``kestrel.sinks.delivery`` sends the same payload to a caller's client. Jobs for a database
return the rows that ``kestrel.sinks.external`` writes with the caller's connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from kestrel.operators import changes as C
from kestrel.operators import documents as D
from kestrel.operators import text as T
from kestrel.session import run_dir
from kestrel.sinks import external as X
from kestrel.sinks import files as FS
from kestrel.sinks.delivery import UNIT_ROWS, FolderStore, deliver
from kestrel.sources.streams import read_table_stream
from kestrel.sources.tables import read_table, read_with_position
from kestrel.streaming.runner import StreamRun, append_rows, drain_updates

# CSV options that round-trip any text: nothing trimmed, quotes doubled, line breaks quoted.
TSV_OPTIONS = {"sep": "\t", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "multiLine": True}


def _clicks(spark, d, cols=("user", "url", "ts")):
    return read_table(spark, d, "click_events", list(cols))


def _click_stream(spark, d):
    return read_table_stream(spark, d, "click_events", batch_bytes=1 << 30)


def _buffers(payload: DataFrame, name: str, size: int = 500) -> DataFrame:
    """Land a payload (a table or a stream), deliver it to an outbox, and return the buffers that arrived."""
    spark = payload.sparkSession
    run = StreamRun(run_dir(spark, name))
    if payload.isStreaming:
        landed = append_rows(payload, run, file_rows=UNIT_ROWS)
    else:
        payload.write.option("maxRecordsPerFile", UNIT_ROWS).parquet(run.output)
        landed = spark.read.schema(payload.schema).parquet(run.output)
    outbox = FolderStore(f"{run.base}/outbox")
    deliver(landed, f"{run.base}/delivered", outbox, size)
    return outbox.read(spark, ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in payload.schema))


def _delivered(payload: DataFrame, name: str) -> DataFrame:
    return _buffers(payload, name).select(F.inline("rows"))


# ---- text -------------------------------------------------------------------------------

def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all document texts (single-space split, case-sensitive) with their counts,
    written as 'word<TAB>count' text lines and read back."""
    counts = T.word_count(read_table(spark, data_dir, "documents", ["text"]))
    out = run_dir(spark, "word_count")
    FS.write_text(counts.select(F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("value")), out)
    lines = spark.read.text(out, lineSep="\n")
    return lines.select(
        F.regexp_extract("value", r"^([\s\S]*)\t([0-9]+)$", 1).alias("word"),
        F.regexp_extract("value", r"^([\s\S]*)\t([0-9]+)$", 2).cast("bigint").alias("cnt"),
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over documents read as a stream, updated per micro-batch; the
    returned table is the counts once the input is exhausted."""
    docs = read_table_stream(spark, data_dir, "documents").select("text")
    return drain_updates(spark, "stream_word_count", T.word_count(docs), ["word"])


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens (runs of letters) of document texts counted by length, below 10 code points."""
    return T.token_length_histogram(read_table(spark, data_dir, "documents", ["text"]), max_len=10)


TOKEN_LENGTH_HISTOGRAM_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(text, '[^\\p{L}]+')) AS tok FROM documents WHERE text IS NOT NULL)
SELECT length(tok)::INT AS token_length, count(*) AS cnt FROM t WHERE tok <> '' AND length(tok) < 10 GROUP BY 1
"""


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clicked URL split at '?' and '&', one row per piece with its place."""
    return T.url_parts(read_with_position(spark, data_dir, "click_events", ["url"]))


# ---- joins over files -------------------------------------------------------------------

def last_row_wins(dim: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One row per key of a dimension: the value of the row that comes last in ``order``."""
    return dim.groupBy(key).agg(F.max_by(value, order).alias(value))


def lookup_names(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product's name (null when the product is unknown)."""
    return lines.join(products.withColumnRenamed("name", "sku_name"), "sku_id", "left")


def order_line_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its product name, written as tab-separated text and read back."""
    lines = read_table(spark, data_dir, "order_detail", ["order_detail_id", "order_id", "sku_id", "sku_num"])
    products = last_row_wins(read_with_position(spark, data_dir, "sku_info", ["sku_id", "name"]),
                             "sku_id", "name", "pos")
    joined = lookup_names(lines, products).select("order_detail_id", "order_id", "sku_id", "sku_name", "sku_num")
    out = run_dir(spark, "order_line_product_join")
    joined.write.mode("overwrite").options(**TSV_OPTIONS).csv(out)
    schema = "order_detail_id bigint, order_id bigint, sku_id bigint, sku_name string, sku_num bigint"
    return spark.read.schema(schema).options(**TSV_OPTIONS).csv(out)


ORDER_LINE_PRODUCT_JOIN_SQL = """
SELECT d.order_detail_id, d.order_id, d.sku_id, s.name AS sku_name, d.sku_num
FROM order_detail d LEFT JOIN sku_info s USING (sku_id)
"""


# Layouts of the order-line and product files of a tagged folder.
ORDER_LINE_LAYOUT = StructType([
    StructField("order_detail_id", LongType()), StructField("sku_id", LongType()), StructField("sku_num", LongType()),
])
PRODUCT_LAYOUT = StructType([StructField("sku_id", LongType()), StructField("name", StringType())])


def tagged_directory_join(spark: SparkSession, path: str) -> DataFrame:
    """Join order-line files and product files of one folder, told apart by file name
    (names containing 'order' hold lines); a missing product gives a null name."""
    from kestrel.sources.files import read_tagged

    parts = read_tagged(
        spark, path, {"order": ORDER_LINE_LAYOUT, "product": PRODUCT_LAYOUT},
        lambda f: F.when(f.contains("order"), F.lit("order")).otherwise(F.lit("product")),
    )
    products = parts["product"].groupBy("sku_id").agg(
        F.max_by("name", F.struct("_file", "_row")).alias("name")
    )
    lines = parts["order"].drop("_file", "_row")
    return lookup_names(lines, products).select("order_detail_id", "sku_id", "sku_num", "sku_name")


# ---- documents --------------------------------------------------------------------------

def sku_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows as JSON search documents keyed by product id (null members left out)."""
    sku = read_table(spark, data_dir, "sku_info", ["sku_id", "name", "category_id", "from_date", "price"])
    docs = D.row_documents(sku, "sku_id", {"sku_id": "sku_id", "title": "name", "category_id": "category_id",
                                           "from_date": "from_date", "price": "price"})
    return _delivered(docs, "sku-search-documents")


def click_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with a user as a JSON document {user: url}, indexed without an id."""
    return _delivered(D.keyed_value_documents(_click_stream(spark, data_dir), "user", "url"), "click-search-documents")


def normalize_poem_files(spark: SparkSession, path: str, author: str = "anonymous") -> DataFrame:
    """Read 'poem*.json' files (JSON arrays) from a folder and normalize them for indexing."""
    from kestrel.sources.files import read_json_documents

    schema = StructType([
        StructField("title", StringType()),
        StructField("content", ArrayType(StringType())),
        StructField("paragraphs", ArrayType(StringType())),
        StructField("verse", StringType()),
    ])
    poems = read_json_documents(spark, path, schema, prefix="poem", suffix=".json")
    return _delivered(D.normalize_documents(poems, author), "poem-documents")


# ---- external stores --------------------------------------------------------------------

def click_url_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clicked URLs as versioned cells (version = ts), five newest kept."""
    rows = _clicks(spark, data_dir).where(F.col("user").isNotNull() & F.col("url").isNotNull())
    return _delivered(X.versioned_cells(rows, "user", "info", "url", "ts", "url", max_versions=5), "click-url-cells")


def last_url_per_user_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash 'last_url' entries: each user's URL of their latest click (greatest URL on ties)."""
    rows = _clicks(spark, data_dir).where(F.col("user").isNotNull() & F.col("url").isNotNull())
    return _delivered(X.latest_per_field(rows, "user", "url", ["ts", "url"], "last_url"), "last-url-per-user")


def click_log_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyless 'user,url,ts' message of every click, as published to a topic."""
    return _delivered(X.queue_messages(_click_stream(spark, data_dir), ["user", "url", "ts"]), "click-log-to-topic")


def click_log_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (user, url) rows appended to the database table, one per click."""
    return _clicks(spark, data_dir, ["user", "url"])


def click_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running click count per user as a streaming update: the primary-keyed table's content
    once the input is exhausted. Each micro-batch carries absolute counts for changed users,
    which ``jdbc_upserter`` merges into the database table."""
    stream = read_table_stream(spark, data_dir, "click_events").where(F.col("user").isNotNull())
    return drain_updates(spark, "click_count_upsert", stream.groupBy("user").agg(F.count(F.lit(1)).alias("cnt")),
                         ["user"])


CLICK_COUNT_UPSERT_SQL = """
SELECT "user", count(*) AS cnt FROM click_events WHERE "user" IS NOT NULL GROUP BY 1
"""


def batched_sink_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buffers of 10 clicks that arrived; each landed file is a unit, and its last buffer may be shorter."""
    return _buffers(_click_stream(spark, data_dir), "batched-delivery", size=10)


# ---- streaming landings -----------------------------------------------------------------

def click_log_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the click stream as Parquet with an event-time column, quarantining rows without a
    user or url (with a reason); returns the landed clicks read back."""
    run = StreamRun(run_dir(spark, "click_log_to_parquet"))
    stream = read_table_stream(spark, data_dir, "click_events")
    valid = F.col("user").isNotNull() & F.col("url").isNotNull()
    reason = F.when(F.col("user").isNull(), F.lit("null_user")).otherwise(F.lit("null_url"))
    shaped = stream.withColumn("event_time", F.timestamp_millis("ts"))
    land = FS.land_with_quarantine(valid, reason, f"{run.output}/clicks", f"{run.output}/quarantine")
    q = (shaped.writeStream.foreachBatch(land).option("checkpointLocation", run.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{run.output}/clicks").select("user", "url", "ts", "event_time")


def click_log_rolling_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the click stream as 'user,url,ts' UTF-8 lines into rolling files; returns the
    lines written, read back."""
    run = StreamRun(run_dir(spark, "click_log_rolling_text"))
    stream = read_table_stream(spark, data_dir, "click_events")
    lines = stream.select(FS.delimited_line(["user", "url", "ts"]).alias("value"))
    FS.start_rolling_text(lines, run.output, run.checkpoint, available_now=True).awaitTermination()
    return spark.read.text(run.output, lineSep="\n")


# ---- change logs and catalog ------------------------------------------------------------

def _parse_date(c):
    return F.to_date(c, "yyyy-MM-dd")


SKU_FIELDS = {
    "name": lambda c: c,
    "category_id": lambda c: c.cast("bigint"),
    "from_date": _parse_date,
    "price": lambda c: c.cast("decimal(16,2)"),
}
USER_FIELDS = {"gender": lambda c: c, "birthday": _parse_date}


def change_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records of shop.sku_info, one per log position, classified, with their key."""
    return C.route_changes(read_table(spark, data_dir, "row_changes"), "shop", "sku_info", "sku_id")


CHANGE_ROUTING_SQL = """
SELECT db, tbl, seq, any_value(ts) AS ts,
       CASE any_value(op) WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END AS change_kind,
       CAST(json_extract(coalesce(any_value(after), any_value(before)), '$.sku_id') AS BIGINT) AS row_key,
       any_value(before) AS before, any_value(after) AS after
FROM row_changes WHERE db = 'shop' AND tbl = 'sku_info' AND op IN ('c', 'u', 'd') GROUP BY db, tbl, seq
"""


def _apply(spark, data_dir, table, key, fields, name):
    snapshot = read_table(spark, data_dir, table, [key, *fields])
    routed = C.route_changes(read_table(spark, data_dir, "row_changes"), "shop", table, key)
    merged = C.apply_changes(snapshot, routed, key, fields)
    out = run_dir(spark, name)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sku_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table brought up to date with its change log, written and read back."""
    return _apply(spark, data_dir, "sku_info", "sku_id", SKU_FIELDS, "sku_change_apply")


def user_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table brought up to date with its change log, written and read back."""
    return _apply(spark, data_dir, "user_info", "user_id", USER_FIELDS, "user_change_apply")


def catalog_table_roundtrip(spark: SparkSession, data_dir: str, database: str = "shop",
                            table: str = "shop_orders") -> DataFrame:
    """Drop, create and fill a managed catalog table from the orders, list and describe it in
    the catalog, and read it back: ``table_name, row_count, amount_total``.

    The database is created in the shared folder when it does not exist yet; re-running
    replaces the table, so its content never doubles.
    """
    orders = read_table(spark, data_dir, "order_info")
    location = run_dir(spark, f"catalog_{database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    name = f"{database}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({orders.schema.toDDL()}) USING parquet")
    orders.write.insertInto(name)
    listed = [t.name for t in spark.catalog.listTables(database)]
    if table not in listed:
        raise RuntimeError(f"table {name} missing from catalog")
    described = {c.name for c in spark.catalog.listColumns(table, database)}
    if described != set(orders.columns):
        raise RuntimeError(f"table {name} has columns {sorted(described)}")
    return spark.table(name).agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("total_amount").cast("decimal(38,2)").alias("amount_total"),
    )


CATALOG_TABLE_ROUNDTRIP_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS row_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount_total FROM order_info
"""


CLICK_URL_CELLS_SQL = """
WITH c AS (SELECT "user" AS row_key, ts AS version, max(url) AS value FROM click_events
           WHERE "user" IS NOT NULL AND url IS NOT NULL GROUP BY ALL)
SELECT row_key, 'info' AS family, 'url' AS qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY version DESC) AS r FROM c) WHERE r <= 5
"""

LAST_URL_PER_USER_KV_SQL = """
SELECT 'last_url' AS hash_name, "user" AS field, arg_max(url, (ts, url)) AS value
FROM click_events WHERE "user" IS NOT NULL AND url IS NOT NULL GROUP BY "user"
"""

CLICK_LOG_TO_TOPIC_SQL = """
SELECT NULL::VARCHAR AS key, coalesce("user", '') || ',' || coalesce(url, '') || ',' || ts::VARCHAR AS value FROM click_events
"""

CLICK_LOG_ROLLING_TEXT_SQL = """
SELECT coalesce("user", '') || ',' || coalesce(url, '') || ',' || ts::VARCHAR AS value FROM click_events
"""

CLICK_LOG_JDBC_APPEND_SQL = """
SELECT "user", url FROM click_events
"""

CLICK_LOG_TO_PARQUET_SQL = """
SELECT "user", url, ts, make_timestamp(ts * 1000) AS event_time FROM click_events WHERE "user" IS NOT NULL AND url IS NOT NULL
"""

WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(regexp_replace(text, '\\r$', ''), '\\r?\\n| ')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY word
"""
