"""User, order and login reports over the shop tables, as jobs of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import users as ops
from kestrel.sources.tables import read_table

ORDERS = ["order_id", "user_id", "create_date", "total_amount"]

# Products a buyer must have bought, and products they must never have bought.
REQUIRED_SKUS = [1000011, 1000005]
EXCLUDED_SKUS = [1000007]


def _orders(spark, d, cols=ORDERS):
    return read_table(spark, d, "order_info", list(cols))


def _logins(spark, d, cols=("user_id", "login_ts")):
    return read_table(spark, d, "user_login_detail", list(cols))


def consecutive_order_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who ordered on three consecutive calendar days."""
    return ops.consecutive_order_users(_orders(spark, data_dir, ["user_id", "create_date"]), days=3)


CONSECUTIVE_ORDER_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, create_date FROM order_info)
SELECT DISTINCT a.user_id FROM d a JOIN d b ON a.user_id = b.user_id AND b.create_date = a.create_date + 1
JOIN d c ON a.user_id = c.user_id AND c.create_date = a.create_date + 2
"""


def cumulative_spend_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend per user and order date with the tier it reaches."""
    return ops.cumulative_spend_tier(_orders(spark, data_dir, ["user_id", "create_date", "total_amount"]))


CUMULATIVE_SPEND_TIER_SQL = """
WITH d AS (SELECT user_id, create_date, sum(total_amount) AS s FROM order_info GROUP BY ALL),
r AS (SELECT user_id, create_date, CAST(sum(s) OVER (PARTITION BY user_id ORDER BY create_date) AS DECIMAL(38,2)) AS sum_so_far FROM d)
SELECT user_id, create_date, sum_so_far,
  CASE WHEN sum_so_far IS NULL OR sum_so_far < 0 THEN ''
       WHEN sum_so_far >= 100000 THEN 'diamond' WHEN sum_so_far >= 80000 THEN 'platinum'
       WHEN sum_so_far >= 50000 THEN 'gold' WHEN sum_so_far >= 30000 THEN 'silver'
       WHEN sum_so_far >= 10000 THEN 'bronze' ELSE 'regular' END AS tier
FROM r
"""


def next_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers who ordered again the day after their first order."""
    return ops.next_day_retention(_orders(spark, data_dir, ["user_id", "create_date"]))


NEXT_DAY_RETENTION_SQL = """
WITH f AS (SELECT user_id, min(create_date) AS d FROM order_info GROUP BY user_id),
r AS (SELECT count(*) FILTER (WHERE EXISTS (SELECT 1 FROM order_info o WHERE o.user_id = f.user_id AND o.create_date = f.d + 1)) AS retained_users,
             count(*) AS all_users FROM f)
SELECT retained_users, all_users,
       CAST(round(CAST(retained_users AS DECIMAL(38,6)) * 100 / all_users, 1) AS DECIMAL(38,1))::VARCHAR || '%' AS percentage
FROM r
"""


def daily_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users counted on the date of their first login."""
    return ops.daily_new_users(_logins(spark, data_dir))


DAILY_NEW_USERS_SQL = """
SELECT CAST(f AS DATE) AS login_date, count(*) AS new_users
FROM (SELECT user_id, min(login_ts) AS f FROM user_login_detail GROUP BY user_id) GROUP BY 1
"""


def user_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first login date, login counts, and the 2021 order count and spend."""
    return ops.user_year_profile(
        _logins(spark, data_dir), _orders(spark, data_dir, ["user_id", "create_date", "total_amount"]), year=2021
    )


USER_YEAR_PROFILE_SQL = """
WITH l AS (SELECT user_id, min(CAST(login_ts AS DATE)) AS first_login_date, count(*) AS login_count,
                  count(*) FILTER (WHERE year(CAST(login_ts AS DATE)) = 2021) AS login_count_year
           FROM user_login_detail GROUP BY user_id),
o AS (SELECT user_id, count(*) AS order_count_year, CAST(sum(total_amount) AS DECIMAL(38,2)) AS order_amount_year
      FROM order_info WHERE year(create_date) = 2021 GROUP BY user_id)
SELECT * FROM l JOIN o USING (user_id)
"""


def first_order_immediate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users' first-day orders wanted for delivery on the order date."""
    return ops.first_order_immediate_rate(
        read_table(spark, data_dir, "delivery_info", ["user_id", "order_date", "custom_date"])
    )


FIRST_ORDER_IMMEDIATE_RATE_SQL = """
WITH f AS (SELECT user_id, min(order_date) AS d FROM delivery_info GROUP BY user_id)
SELECT CAST(round(CAST(sum(CASE WHEN custom_date = order_date THEN 1 ELSE 0 END) AS DECIMAL(38,6)) / count(*), 2) AS DECIMAL(16,2)) AS rate
FROM delivery_info x JOIN f ON x.user_id = f.user_id AND x.order_date = f.d
"""


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products a user's friends saved that the user has not saved."""
    return ops.friend_recommendations(
        read_table(spark, data_dir, "friendship_info", ["user1_id", "user2_id"]),
        read_table(spark, data_dir, "favor_info", ["user_id", "sku_id"]),
    )


FRIEND_RECOMMENDATIONS_SQL = """
SELECT DISTINCT f.user1_id AS user_id, v.sku_id FROM friendship_info f JOIN favor_info v ON v.user_id = f.user2_id
WHERE NOT EXISTS (SELECT 1 FROM favor_info m WHERE m.user_id = f.user1_id AND m.sku_id = v.sku_id)
"""


def login_streak_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive login days of at least two days."""
    return ops.login_streak_ranges(_logins(spark, data_dir), min_days=2)


LOGIN_STREAK_RANGES_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(login_ts AS DATE) AS d FROM user_login_detail),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INT) AS grp FROM d)
SELECT user_id, min(d) AS start_date, max(d) AS end_date, count(*)::INT AS days FROM g
GROUP BY user_id, grp HAVING count(*) >= 2
"""


def daily_spend_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend split into male and female buyer columns."""
    return ops.daily_spend_by_gender(
        _orders(spark, data_dir, ["user_id", "create_date", "total_amount"]),
        read_table(spark, data_dir, "user_info", ["user_id", "gender"]),
    )


DAILY_SPEND_BY_GENDER_SQL = """
SELECT create_date,
  CAST(coalesce(sum(total_amount) FILTER (WHERE gender = 'male'), 0) AS DECIMAL(38,2)) AS male,
  CAST(coalesce(sum(total_amount) FILTER (WHERE gender = 'female'), 0) AS DECIMAL(38,2)) AS female
FROM order_info JOIN user_info USING (user_id) GROUP BY create_date
"""


def trailing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-day trailing order total and its mean over days with orders."""
    return ops.trailing_sales(_orders(spark, data_dir, ["create_date", "total_amount"]), days=3)


TRAILING_SALES_SQL = """
WITH d AS (SELECT create_date, coalesce(sum(total_amount), 0) AS s FROM order_info GROUP BY create_date)
SELECT a.create_date, CAST(sum(b.s) AS DECIMAL(38,2)) AS sum_3d, CAST(sum(b.s) AS DOUBLE) / count(*) AS avg_3d
FROM d a JOIN d b ON b.create_date BETWEEN a.create_date - 2 AND a.create_date GROUP BY a.create_date
"""


def bought_all_but_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who bought products 1000011 and 1000005 but never product 1000007."""
    return ops.bought_all_but_none(
        _orders(spark, data_dir, ["order_id", "user_id"]),
        read_table(spark, data_dir, "order_detail", ["order_id", "sku_id"]),
        REQUIRED_SKUS, EXCLUDED_SKUS,
    )


BOUGHT_ALL_BUT_NONE_SQL = """
WITH b AS (SELECT DISTINCT o.user_id, d.sku_id FROM order_detail d JOIN order_info o USING (order_id))
SELECT user_id FROM b GROUP BY user_id
HAVING count(DISTINCT sku_id) FILTER (WHERE sku_id IN (1000011, 1000005)) = 2
   AND count(*) FILTER (WHERE sku_id = 1000007) = 0
"""


def orders_on_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders on each user's three most recent order dates."""
    return ops.orders_on_recent_days(_orders(spark, data_dir, ["order_id", "user_id", "create_date"]), n=3)


ORDERS_ON_RECENT_DAYS_SQL = """
SELECT order_id, user_id, create_date FROM (
  SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY create_date DESC) AS r FROM order_info) WHERE r <= 3
"""


def longest_login_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's largest gap in days between logins, the last up to 2022-07-01."""
    return ops.longest_login_gap(_logins(spark, data_dir), as_of="2022-07-01")


LONGEST_LOGIN_GAP_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(login_ts AS DATE) AS d FROM user_login_detail)
SELECT user_id, max(g)::INT AS max_gap FROM (
  SELECT user_id, coalesce(lead(d) OVER (PARTITION BY user_id ORDER BY d), DATE '2022-07-01') - d AS g FROM d)
GROUP BY user_id
"""


def concurrent_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who logged in from another IP while an earlier session was still open."""
    return ops.concurrent_logins(_logins(spark, data_dir, ["user_id", "ip_address", "login_ts", "logout_ts"]))


CONCURRENT_LOGINS_SQL = """
WITH s AS (SELECT user_id, regexp_replace(ip_address, '^\\s+|\\s+$', '', 'g') AS ip, login_ts, logout_ts
           FROM user_login_detail WHERE ip_address IS NOT NULL)
SELECT DISTINCT a.user_id FROM s a JOIN s b ON a.user_id = b.user_id AND a.ip <> b.ip
 AND a.login_ts <= b.login_ts AND (a.logout_ts IS NULL OR b.login_ts < a.logout_ts)
"""


def seven_day_streak_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with seven consecutive login days between 2021-10-01 and 2021-10-30."""
    return ops.streak_users(_logins(spark, data_dir), "2021-10-01", "2021-10-30", n=7)


SEVEN_DAY_STREAK_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(login_ts AS DATE) AS d FROM user_login_detail
           WHERE CAST(login_ts AS DATE) BETWEEN DATE '2021-10-01' AND DATE '2021-10-30'),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INT) AS grp FROM d)
SELECT DISTINCT user_id FROM g GROUP BY user_id, grp HAVING count(*) >= 7
"""


def top_orders_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest orders by amount, numbered."""
    return ops.top_orders_by_amount(_orders(spark, data_dir, ["order_id", "user_id", "total_amount"]), k=10)


TOP_ORDERS_BY_AMOUNT_SQL = """
SELECT row_number() OVER (ORDER BY total_amount DESC, order_id)::INT AS rn, order_id, user_id, total_amount
FROM order_info WHERE total_amount IS NOT NULL ORDER BY total_amount DESC, order_id LIMIT 10
"""


def top_orders_distinct_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest distinct order amounts, each with its smallest order id."""
    return ops.top_orders_distinct_amount(_orders(spark, data_dir), k=10)


TOP_ORDERS_DISTINCT_AMOUNT_SQL = """
WITH t AS (SELECT DISTINCT total_amount FROM order_info WHERE total_amount IS NOT NULL ORDER BY 1 DESC LIMIT 10)
SELECT o.total_amount, min(o.order_id) AS order_id, arg_min(o.user_id, o.order_id) AS user_id,
       arg_min(o.create_date, o.order_id) AS create_date
FROM order_info o JOIN t USING (total_amount) GROUP BY o.total_amount
"""
