"""Product and sales reports over the shop tables, as jobs of (spark, data_dir).

Each job reads only the columns it needs and returns a lazy DataFrame. The SQL constants
beside them state the same results in plain SQL over the tables as views; the tests run them
on an independent engine and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import commerce as ops
from kestrel.sources.tables import read_table

DETAIL = ["order_detail_id", "order_id", "sku_id", "create_date", "price", "sku_num"]
SKU = ["sku_id", "name", "category_id", "from_date", "price"]

# Monthly revenue targets per product for the streak report.
MONTHLY_TARGETS = {1000011: 21000, 1000005: 10000}


def _detail(spark, d, cols=("sku_id", "sku_num")):
    return read_table(spark, d, "order_detail", list(cols))


def _sku(spark, d, cols=("sku_id", "category_id")):
    return read_table(spark, d, "sku_info", list(cols))


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, min, mean and max of list price per category (null category is a group)."""
    return ops.category_price_summary(_sku(spark, data_dir, ["category_id", "price"]))


CATEGORY_PRICE_SUMMARY_SQL = """
SELECT category_id, count(*) AS products, CAST(sum(price) AS DECIMAL(38,2)) AS price_sum,
       min(price) AS price_min, CAST(avg(price) AS DOUBLE) AS price_mean, max(price) AS price_max
FROM sku_info GROUP BY category_id
"""


def longest_name_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest product name per category (code points), ties to the greatest name."""
    return ops.longest_name_per_category(_sku(spark, data_dir, ["category_id", "name"]))


LONGEST_NAME_PER_CATEGORY_SQL = """
SELECT category_id, arg_max(name, (length(name), name)) AS name, max(length(name))::INT AS name_length
FROM sku_info WHERE category_id IS NOT NULL GROUP BY category_id
"""


def category_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names of each category joined by ', ' in product-id order."""
    return ops.category_name_list(_sku(spark, data_dir, ["sku_id", "category_id", "name"]))


CATEGORY_NAME_LIST_SQL = """
SELECT category_id, string_agg(name, ', ' ORDER BY sku_id) AS names
FROM sku_info WHERE category_id IS NOT NULL GROUP BY category_id
"""


def daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: order lines, distinct orders and distinct products."""
    return ops.daily_distinct_counts(_detail(spark, data_dir, ["create_date", "order_id", "sku_id"]))


DAILY_DISTINCT_COUNTS_SQL = """
SELECT create_date, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT sku_id) AS products
FROM order_detail GROUP BY create_date
"""


def sku_mean_units_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per order line of each product as '###,###.00' text."""
    return ops.sku_mean_units_text(_detail(spark, data_dir))


SKU_MEAN_UNITS_TEXT_SQL = """
WITH m AS (
  SELECT sku_id, sum(sku_num)::HUGEINT * 100 AS s, count(sku_num)::HUGEINT AS n FROM order_detail GROUP BY sku_id
), r AS (
  SELECT sku_id, s // n AS q, s - (s // n) * n AS rem, n FROM m
), c AS (
  SELECT sku_id, q + CASE WHEN 2 * rem > n OR (2 * rem = n AND q % 2 = 1) THEN 1 ELSE 0 END AS cents FROM r
)
SELECT sku_id,
       CASE WHEN cents < 100 THEN '.' || lpad((cents % 100)::VARCHAR, 2, '0')
            ELSE format('{:,}', cents // 100) || '.' || lpad((cents % 100)::VARCHAR, 2, '0') END AS mean_units
FROM c
"""


def category_running_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running median list price per category in price order, ties included."""
    return ops.category_running_median(_sku(spark, data_dir, ["sku_id", "category_id", "price"]))


CATEGORY_RUNNING_MEDIAN_SQL = """
SELECT a.sku_id, a.category_id, a.price, quantile_cont(b.price::DOUBLE, 0.5) AS running_median
FROM sku_info a JOIN sku_info b ON a.category_id = b.category_id AND b.price <= a.price
WHERE a.category_id IS NOT NULL
GROUP BY a.sku_id, a.category_id, a.price
"""


def sku_units_moving_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per product with a moving sum over 4 sale days either side."""
    return ops.sku_units_moving_sum(_detail(spark, data_dir, ["sku_id", "create_date", "sku_num"]))


SKU_UNITS_MOVING_SUM_SQL = """
WITH d AS (SELECT sku_id, create_date, sum(sku_num) AS units FROM order_detail GROUP BY ALL)
SELECT sku_id, create_date, units,
       sum(units) OVER (PARTITION BY sku_id ORDER BY create_date ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING) AS moving_units
FROM d
"""


def category_middle_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The middle product row(s) by price in each category."""
    return ops.category_middle_prices(_sku(spark, data_dir, ["sku_id", "category_id", "price"]))


CATEGORY_MIDDLE_PRICES_SQL = """
WITH r AS (
  SELECT category_id, sku_id, price,
         row_number() OVER (PARTITION BY category_id ORDER BY price, sku_id) AS rn,
         count(*) OVER (PARTITION BY category_id) AS cnt
  FROM sku_info WHERE category_id IS NOT NULL)
SELECT category_id, sku_id, price::DECIMAL(16,2) AS price FROM r
WHERE rn = ceil(cnt / 2) OR rn = ceil((cnt + 1) / 2)
"""


def nth_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked second by units sold (dense rank); one null row if there is none."""
    return ops.nth_best_seller(_detail(spark, data_dir), n=2)


NTH_BEST_SELLER_SQL = """
WITH u AS (SELECT sku_id, sum(sku_num) AS units FROM order_detail GROUP BY sku_id),
r AS (SELECT sku_id, units FROM (SELECT *, dense_rank() OVER (ORDER BY units DESC) AS dr FROM u) WHERE dr = 2)
SELECT r.sku_id, r.units FROM (SELECT 1 AS one) o LEFT JOIN r ON true
"""


def category_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best seller(s) per category by units with the number of listed products."""
    return ops.category_best_seller(_detail(spark, data_dir), _sku(spark, data_dir))


CATEGORY_BEST_SELLER_SQL = """
WITH u AS (SELECT sku_id, sum(sku_num) AS units FROM order_detail GROUP BY sku_id),
c AS (SELECT u.sku_id, s.category_id, u.units FROM u JOIN sku_info s USING (sku_id) WHERE s.category_id IS NOT NULL),
l AS (SELECT category_id, count(*) AS listed FROM sku_info WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT c.category_id, c.sku_id, c.units, l.listed FROM c JOIN l USING (category_id)
WHERE c.units = (SELECT max(units) FROM c c2 WHERE c2.category_id = c.category_id)
"""


def above_category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose units beat the mean of sold products in their category."""
    return ops.above_category_average(_detail(spark, data_dir), _sku(spark, data_dir))


ABOVE_CATEGORY_AVERAGE_SQL = """
WITH u AS (SELECT sku_id, sum(sku_num) AS units FROM order_detail GROUP BY sku_id),
c AS (SELECT u.sku_id, s.category_id, u.units FROM u JOIN sku_info s USING (sku_id) WHERE s.category_id IS NOT NULL),
m AS (SELECT category_id, avg(units::DECIMAL(38,6)) AS mean_units, sum(units) AS s, count(*) AS n FROM c GROUP BY category_id)
SELECT c.sku_id, c.category_id, c.units, (m.s // m.n)::BIGINT AS avg_floor
FROM c JOIN m USING (category_id) WHERE c.units::HUGEINT * m.n > m.s
"""


def category_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three products by units in each category, ties kept."""
    return ops.category_top_sellers(_detail(spark, data_dir), _sku(spark, data_dir), n=3)


CATEGORY_TOP_SELLERS_SQL = """
WITH u AS (SELECT sku_id, sum(sku_num) AS units FROM order_detail GROUP BY sku_id),
c AS (SELECT u.sku_id, s.category_id, u.units FROM u JOIN sku_info s USING (sku_id) WHERE s.category_id IS NOT NULL)
SELECT category_id, sku_id, units, rk::INT AS rk FROM (
  SELECT *, rank() OVER (PARTITION BY category_id ORDER BY units DESC) AS rk FROM c) WHERE rk <= 3
"""


def category_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated median list price per category."""
    return ops.category_median_price(_sku(spark, data_dir, ["category_id", "price"]))


CATEGORY_MEDIAN_PRICE_SQL = """
SELECT category_id, quantile_cont(price::DOUBLE, 0.5) AS median_price
FROM sku_info WHERE category_id IS NOT NULL GROUP BY category_id
"""


def sales_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of products per sales band (cold, normal, hot) by units sold."""
    return ops.sales_bands(_detail(spark, data_dir))


SALES_BANDS_SQL = """
WITH u AS (SELECT sku_id, sum(sku_num) AS units FROM order_detail GROUP BY sku_id)
SELECT CASE WHEN units <= 5000 THEN 'cold' WHEN units >= 20000 THEN 'hot' ELSE 'normal' END AS band,
       count(*) AS products FROM u GROUP BY 1
"""


def first_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue of each product in its first calendar year of sales."""
    return ops.first_year_sales(_detail(spark, data_dir, ["sku_id", "create_date", "price", "sku_num"]))


FIRST_YEAR_SALES_SQL = """
WITH f AS (SELECT sku_id, min(year(create_date)) AS y FROM order_detail GROUP BY sku_id)
SELECT d.sku_id, f.y::INT AS first_year, sum(d.sku_num) AS units,
       CAST(sum(d.price * d.sku_num) AS DECIMAL(38,2)) AS amount
FROM order_detail d JOIN f ON d.sku_id = f.sku_id AND year(d.create_date) = f.y
GROUP BY d.sku_id, f.y
"""


def low_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products under 100 units in 2021 as of 2022-01-10, skipping recent listings."""
    return ops.low_sellers(
        _detail(spark, data_dir, ["sku_id", "create_date", "sku_num"]),
        _sku(spark, data_dir, ["sku_id", "name", "from_date"]),
    )


LOW_SELLERS_SQL = """
WITH u AS (SELECT sku_id, sum(sku_num) AS order_num FROM order_detail
           WHERE create_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' GROUP BY sku_id)
SELECT u.sku_id, s.name, u.order_num FROM u JOIN sku_info s USING (sku_id)
WHERE u.order_num < 100 AND DATE '2022-01-10' - s.from_date > 30
"""


def peak_sales_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's best day by units; the earliest wins ties."""
    return ops.peak_sales_day(_detail(spark, data_dir, ["sku_id", "create_date", "sku_num"]))


PEAK_SALES_DAY_SQL = """
WITH d AS (SELECT sku_id, create_date, sum(sku_num) AS units FROM order_detail GROUP BY ALL)
SELECT sku_id, create_date, units FROM (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY units DESC, create_date) AS rn FROM d) WHERE rn = 1
"""


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price on 2021-10-01."""
    return ops.price_as_of(
        _sku(spark, data_dir, ["sku_id", "price"]),
        read_table(spark, data_dir, "sku_price_modify_detail", ["sku_id", "new_price", "change_date"]),
        as_of="2021-10-01",
    )


PRICE_AS_OF_SQL = """
WITH c AS (SELECT * FROM sku_price_modify_detail WHERE change_date <= DATE '2021-10-01'),
l AS (SELECT DISTINCT c.sku_id, c.new_price FROM c
      WHERE c.change_date = (SELECT max(change_date) FROM c c2 WHERE c2.sku_id = c.sku_id))
SELECT s.sku_id, coalesce(l.new_price, s.price)::DECIMAL(16,2) AS price FROM sku_info s LEFT JOIN l USING (sku_id)
"""


def daily_product_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, units of product 1000011 minus units of product 1000005."""
    return ops.daily_product_difference(
        _detail(spark, data_dir, ["sku_id", "create_date", "sku_num"]), a=1000011, b=1000005
    )


DAILY_PRODUCT_DIFFERENCE_SQL = """
SELECT create_date, sum(CASE WHEN sku_id = 1000011 THEN sku_num ELSE -sku_num END) AS diff
FROM order_detail WHERE sku_id IN (1000011, 1000005) GROUP BY create_date
"""


def monthly_target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least two months in which a product's revenue beat its monthly target."""
    return ops.monthly_target_streaks(
        _detail(spark, data_dir, ["sku_id", "create_date", "price", "sku_num"]), MONTHLY_TARGETS, min_months=2
    )


MONTHLY_TARGET_STREAKS_SQL = """
WITH m AS (
  SELECT sku_id, year(create_date) * 12 + month(create_date) - 1 AS mi, sum(price * sku_num) AS rev
  FROM order_detail WHERE sku_id IN (1000011, 1000005) GROUP BY ALL),
q AS (SELECT * FROM m WHERE rev > CASE sku_id WHEN 1000011 THEN 21000 WHEN 1000005 THEN 10000 END),
g AS (SELECT *, mi - row_number() OVER (PARTITION BY sku_id ORDER BY mi) AS grp FROM q)
SELECT sku_id, make_date((min(mi) // 12)::INT, (min(mi) % 12 + 1)::INT, 1) AS start_month,
       make_date((max(mi) // 12)::INT, (max(mi) % 12 + 1)::INT, 1) AS end_month, count(*)::INT AS months
FROM g GROUP BY sku_id, grp HAVING count(*) >= 2
"""


def revenue_streak_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with daily revenue above 10,000 on three consecutive days."""
    return ops.revenue_streak_products(_detail(spark, data_dir, ["sku_id", "create_date", "price", "sku_num"]))


REVENUE_STREAK_PRODUCTS_SQL = """
WITH d AS (SELECT sku_id, create_date, sum(price * sku_num) AS rev FROM order_detail GROUP BY ALL HAVING sum(price * sku_num) > 10000)
SELECT DISTINCT a.sku_id FROM d a JOIN d b ON a.sku_id = b.sku_id AND b.create_date = a.create_date + 1
JOIN d c ON a.sku_id = c.sku_id AND c.create_date = a.create_date + 2
"""
