"""Price history, basket, funnel and conversion reports and the sales fact table, as jobs of (spark, data_dir).

The SQL constants beside the jobs state the same results for an independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import sales as ops
from kestrel.session import run_dir
from kestrel.sinks.tables import report_into_table, write_by_day
from kestrel.sources.tables import read_table


def sku_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price of every product with the days on which it held, for as-of joins."""
    return ops.price_history(
        read_table(spark, data_dir, "sku_price_modify_detail", ["sku_id", "new_price", "change_date"]),
        read_table(spark, data_dir, "sku_info", ["sku_id", "price"]))


SKU_PRICE_HISTORY_SQL = """
SELECT DISTINCT c.sku_id, c.new_price AS price, c.change_date AS valid_from,
       (SELECT min(d.change_date) FROM sku_price_modify_detail d WHERE d.sku_id = c.sku_id AND d.change_date > c.change_date) AS valid_to
FROM sku_price_modify_detail c
UNION ALL
SELECT s.sku_id, s.price, NULL, (SELECT min(d.change_date) FROM sku_price_modify_detail d WHERE d.sku_id = s.sku_id) FROM sku_info s
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    return ops.bought_together(read_table(spark, data_dir, "order_detail", ["order_id", "sku_id"]))


BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT a.sku_id, b.sku_id AS other_sku_id, count(DISTINCT a.order_id) AS orders
           FROM order_detail a JOIN order_detail b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY orders DESC, other_sku_id) AS rn FROM p)
SELECT sku_id, rn, other_sku_id, orders,
       orders / (SELECT count(DISTINCT d.order_id) FROM order_detail d WHERE d.sku_id = r.sku_id) AS share
FROM r WHERE rn <= 5
"""


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per day who went from a product page to the cart and to payment within 15 minutes."""
    return ops.checkout_funnel(read_table(spark, data_dir, "click_events", ["user", "url", "ts"]))


CHECKOUT_FUNNEL_SQL = """
WITH p AS (SELECT DISTINCT "user", ts FROM click_events WHERE "user" IS NOT NULL AND starts_with(url, './prod')),
c AS (SELECT p."user", p.ts, min(e.ts) AS cart FROM p JOIN click_events e
      ON e."user" = p."user" AND starts_with(e.url, './cart') AND e.ts > p.ts AND e.ts < p.ts + 900000 GROUP BY ALL),
y AS (SELECT DISTINCT c."user", c.ts FROM c JOIN click_events e
      ON e."user" = c."user" AND starts_with(e.url, './pay') AND e.ts > c.cart AND e.ts < c.ts + 900000),
s AS (SELECT 1 AS step, "user", ts FROM p UNION ALL SELECT 2, "user", ts FROM c UNION ALL SELECT 3, "user", ts FROM y),
d AS (SELECT DISTINCT epoch_ms(ts)::DATE AS day FROM p)
SELECT d.day, k.step, k.page, count(DISTINCT s."user") AS users
FROM d CROSS JOIN (VALUES (1, 'product'), (2, 'cart'), (3, 'pay')) k(step, page)
LEFT JOIN s ON s.step = k.step AND epoch_ms(s.ts)::DATE = d.day GROUP BY ALL
"""

FIRST_VIEWS = """
SELECT s.sku_id, s.name, c.user, date_from_unix_date(CAST(floor(min(c.ts) / 86400000) AS INT)) AS first_day
FROM clicks c JOIN products s
  ON startswith(c.url, './prod?id=') AND substring_index(substring(c.url, 11), '&', 1) = CAST(s.sku_id AS STRING)
WHERE c.user IS NOT NULL GROUP BY s.sku_id, s.name, c.user
"""
LAST_PURCHASES = """
SELECT l.sku_id, concat('u', o.user_id) AS user, max(o.create_date) AS last_day
FROM orders o JOIN lines l ON l.order_id = o.order_id GROUP BY l.sku_id, o.user_id
"""
CONVERSION = """
SELECT v.sku_id, v.name, count(*) AS viewers, count_if(p.last_day >= v.first_day) AS buyers,
       count_if(p.last_day >= v.first_day) / count(*) AS rate
FROM first_views v LEFT JOIN last_purchases p ON p.sku_id = v.sku_id AND p.user = v.user GROUP BY v.sku_id, v.name
"""


def sql_conversion_report(spark: SparkSession, data_dir: str, report: str = CONVERSION, table: str = "product_conversion") -> DataFrame:
    """How many viewers of each product bought it later, as a SQL report kept in a catalog table."""
    inputs = {
        "clicks": read_table(spark, data_dir, "click_events", ["user", "url", "ts"]),
        "products": read_table(spark, data_dir, "sku_info", ["sku_id", "name"]),
        "orders": read_table(spark, data_dir, "order_info", ["order_id", "user_id", "create_date"]),
        "lines": read_table(spark, data_dir, "order_detail", ["order_id", "sku_id"]),
    }
    return report_into_table(spark, inputs, {"first_views": FIRST_VIEWS, "last_purchases": LAST_PURCHASES}, report, table)


SQL_CONVERSION_REPORT_SQL = """
WITH v AS (SELECT s.sku_id, s.name, c."user", epoch_ms(min(c.ts))::DATE AS day FROM click_events c JOIN sku_info s
           ON c.url = './prod?id=' || s.sku_id OR starts_with(c.url, './prod?id=' || s.sku_id || '&')
           WHERE c."user" IS NOT NULL GROUP BY ALL),
b AS (SELECT DISTINCT v.sku_id, v."user" FROM v JOIN order_info o ON v."user" = 'u' || o.user_id AND o.create_date >= v.day
      JOIN order_detail d ON d.order_id = o.order_id AND d.sku_id = v.sku_id)
SELECT v.sku_id, v.name, count(*) AS viewers, count(b."user") AS buyers, count(b."user") / count(*) AS rate
FROM v LEFT JOIN b ON b.sku_id = v.sku_id AND b."user" = v."user" GROUP BY ALL
"""


def load_sales(spark: SparkSession, data_dir: str, facts_dir: str, quarantine_dir: str, day: dt.date | None = None) -> None:
    """Fill the sales fact table and its quarantine, or replace one day in both."""
    lines = read_table(spark, data_dir, "order_detail")
    facts, bad = ops.split_sales(
        lines if day is None else lines.where(F.col("create_date") == F.lit(day)),
        read_table(spark, data_dir, "order_info", ["order_id", "user_id"]),
        read_table(spark, data_dir, "user_info", ["user_id", "gender"]),
        read_table(spark, data_dir, "sku_info", ["sku_id", "category_id"]))
    write_by_day(facts, facts_dir, "create_date", day)
    write_by_day(bad, quarantine_dir, "create_date", day)


def sales_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with buyer and product, stored by day; the last day is loaded a second time."""
    facts_dir, quarantine_dir = run_dir(spark, "sales-facts"), run_dir(spark, "sales-quarantine")
    load_sales(spark, data_dir, facts_dir, quarantine_dir)
    last = read_table(spark, data_dir, "order_detail", ["create_date"]).agg(F.max("create_date")).first()[0]
    if last is not None:
        load_sales(spark, data_dir, facts_dir, quarantine_dir, last)
    schema = ("order_detail_id long, order_id long, user_id long, gender string, sku_id long, category_id long, "
              "create_date date, units long, amount decimal(38,2)")
    columns = [part.split()[0] for part in schema.split(", ")]
    return spark.read.schema(schema).parquet(facts_dir).select(*columns)


SALES_FACT_LOAD_SQL = """
SELECT d.order_detail_id, d.order_id, o.user_id, u.gender, d.sku_id, s.category_id, d.create_date, d.sku_num AS units,
       CAST(d.price * d.sku_num AS DECIMAL(38,2)) AS amount
FROM order_detail d JOIN order_info o USING (order_id) LEFT JOIN user_info u ON u.user_id = o.user_id
LEFT JOIN sku_info s ON s.sku_id = d.sku_id WHERE d.price IS NOT NULL
"""
