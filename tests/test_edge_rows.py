"""Single rows that are easy to get wrong."""

from decimal import Decimal

from pyspark.sql import functions as F

from kestrel.operators import commerce, relational, text, users


def test_mean_price_is_not_cut(spark):
    df = spark.createDataFrame([(1, Decimal(p)) for p in ("1.00", "1.00", "2.00")], "category_id long, price decimal(16,2)")
    assert commerce.category_price_summary(df).first()["price_mean"] == 4 / 3


def test_login_without_length_counts_as_a_login(spark):
    rows = [(1, "a", "2021-01-01 10:00:00", "2021-01-01 12:00:00"), (1, "b", "2021-01-01 11:00:00", "2021-01-01 11:00:00"),
            (2, "a", "2021-01-01 10:00:00", "2021-01-01 10:00:00"), (2, "b", "2021-01-01 10:30:00", "2021-01-01 11:00:00")]
    df = spark.createDataFrame(rows, "user_id long, ip_address string, login_ts string, logout_ts string").withColumns(
        {c: F.col(c).cast("timestamp") for c in ("login_ts", "logout_ts")})
    assert [r.user_id for r in users.concurrent_logins(df).collect()] == [1]


def test_line_with_a_time_beyond_the_calendar(spark):
    df = spark.createDataFrame([("u1,./home,9223372036854775807",), ("u1,./home,x",)], "value string")
    got = text.parse_event_lines(df).orderBy("bad").collect()
    assert [(r.bad, r.ts, r.event_time) for r in got] == [(False, 2**63 - 1, None), (True, None, None)]


def test_each_part_has_a_partition_of_its_own(spark):
    df = relational.partition_by_expr(spark.range(100), 4, F.col("id"))
    assert {tuple(r) for r in df.select("part", F.spark_partition_id()).distinct().collect()} == {(i, i) for i in range(4)}
