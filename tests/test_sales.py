"""Limits of the checkout funnel, one-day reloads and report tables, on small built rows."""

import datetime as dt

import pytest

from kestrel.operators.sales import checkout_funnel
from kestrel.sinks.tables import report_into_table, write_by_day

QUARTER = 900_000


def _funnel(spark, clicks):
    rows = checkout_funnel(spark.createDataFrame(clicks, "user string, url string, ts long")).collect()
    return {(r["day"], r["page"]): r["users"] for r in rows}


def test_funnel_needs_later_clicks_within_the_limit(spark):
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    midnight = 86_400_000
    got = _funnel(spark, [
        ("same time", "./prod?id=1", 5), ("same time", "./cart", 5),
        ("too late", "./prod?id=1", 10), ("too late", "./cart", 20), ("too late", "./pay", 10 + QUARTER),
        ("in time", "./prod?id=1", 10), ("in time", "./cart", 20), ("in time", "./pay", 9 + QUARTER),
        ("pay first", "./prod?id=1", 10), ("pay first", "./pay", 15), ("pay first", "./cart", 20),
        ("over midnight", "./prod?id=1", midnight - 1), ("over midnight", "./cart", midnight), ("over midnight", "./pay", midnight + 1),
        ("no product", "./cart", midnight + 5), (None, "./prod?id=1", midnight + 5), ("no url", None, 7),
    ])
    assert got == {(first, "product"): 5, (first, "cart"): 4, (first, "pay"): 2}
    assert second not in {day for day, _ in got}


def test_one_day_is_replaced_alone(spark, tmp_path):
    path, schema = str(tmp_path / "facts"), "day date, n int"
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    write_by_day(spark.createDataFrame([(one, 1), (one, 2), (two, 3)], schema), path, "day")
    write_by_day(spark.createDataFrame([(one, 9), (two, 4)], schema), path, "day", two)
    read = lambda: sorted((r["day"], r["n"]) for r in spark.read.schema(schema).parquet(path).collect())
    assert read() == [(one, 1), (one, 2), (two, 4)]
    write_by_day(spark.createDataFrame([], schema), path, "day", one)
    assert read() == [(two, 4)]


def test_second_report_replaces_the_first(spark):
    rows = spark.range(4)
    run = lambda: report_into_table(
        spark, {"numbers": rows}, {"even": "SELECT id FROM numbers WHERE id % 2 = 0"}, "SELECT sum(id) AS total FROM even", "even_total")
    try:
        run()
        assert [r["total"] for r in run().collect()] == [2]
        assert not spark.catalog.tableExists("numbers")
        with pytest.raises(Exception, match="missing_view"):
            report_into_table(spark, {"numbers": rows}, {}, "SELECT * FROM missing_view", "even_total")
        assert not spark.catalog.tableExists("numbers")
    finally:
        spark.sql("DROP TABLE IF EXISTS even_total")
