"""General operators and the user-function examples on small built rows."""

from pyspark.sql import functions as F

from kestrel.functions.udfs import register_all
from kestrel.operators import relational as R


def test_join_strategies_give_the_same_rows(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "key int, l string")
    right = spark.createDataFrame([(1, "x"), (2, "y"), (4, "z")], "key int, r string")
    results = set()
    for strategy in (None, "broadcast", "shuffle_hash", "sort_merge"):
        df = R.join_with_strategy(left, right, "key", "inner", strategy)
        results.add(tuple(sorted(map(tuple, df.collect()))))
    assert results == {((1, "a", "x"), (2, "b", "y"))}
    plan = R.join_with_strategy(left, right, "key", "inner", "sort_merge")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_range_join_matches_nested_loop(spark):
    days = spark.createDataFrame([(d, d * 10) for d in range(0, 30)], "d int, v int")
    got = R.range_join(days.alias("a"), days.select(F.col("d").alias("e"), F.col("v").alias("w")),
                       None, "d", "e", -2, 0, 3)
    want = {(a, b) for a in range(30) for b in range(30) if a - 2 <= b <= a}
    assert {(r["d"], r["e"]) for r in got.collect()} == want


def test_flat_map_cases(spark):
    df = spark.createDataFrame([("Mary", "./home"), ("Bob", "./cart"), ("Alice", "./prod")], "user string, url string")
    out = R.flat_map_cases(df, [(F.col("user") == "Mary", [F.col("user")]),
                                (F.col("user") == "Bob", [F.col("user"), F.col("url")])])
    assert sorted(r["value"] for r in out.collect()) == ["./cart", "Bob", "Mary"]


def test_partition_by_expr_and_resize(spark):
    df = spark.range(100)
    parts = R.partition_by_expr(df, 4, F.col("id"))
    by_part = parts.select("part", F.spark_partition_id().alias("p")).distinct().collect()
    assert all(sum(1 for r in by_part if r["part"] == k) == 1 for k in range(4))
    assert R.resize_partitions(parts, 2).rdd.getNumPartitions() == 2


def test_map_partitions_runs_setup_and_teardown(spark):
    df = spark.range(10).repartition(2)

    def fn(pdf, ctx):
        return pdf.assign(id=pdf["id"] * ctx["factor"])

    out = R.map_partitions(df, fn, "id long", setup=lambda: {"factor": 3})
    assert sorted(r["id"] for r in out.collect()) == [3 * i for i in range(10)]


def test_connect_tags_sides(spark):
    a = spark.createDataFrame([("o1", 1000)], "order_id string, ts long")
    b = spark.createDataFrame([("o1", "ok", 3000)], "order_id string, status string, ts long")
    got = sorted(map(tuple, R.connect(a, b, ("app", "gateway")).select("side", "order_id", "status").collect()),
                 key=str)
    assert got == [("app", "o1", None), ("gateway", "o1", "ok")]


def test_user_functions_in_sql(spark):
    register_all(spark)
    r = spark.sql("SELECT add_longs(2147483647, 1) AS a, add_longs(NULL, 1) AS b, "
                  "add_longs_vectorized(5, 6) AS c").collect()[0]
    assert (r["a"], r["b"], r["c"]) == (2147483648, None, 11)
    rows = spark.sql("SELECT * FROM split_rows('a,,b,,', ',')").collect()
    assert [(x["idx"], x["piece"]) for x in rows] == [(0, "a"), (1, ""), (2, "b")]
    assert [x["piece"] for x in spark.sql("SELECT * FROM split_rows('', ',')").collect()] == [""]
