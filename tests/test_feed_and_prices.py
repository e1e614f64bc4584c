"""Streams that stop, restart and meet late rows, on rows made up for the test."""
from kestrel.plans.prices import click_price_shown
from tests.test_late_rows import CLICKS, land

CHANGES = "db string, tbl string, op string, seq long, ts long, before string, after string"


def test_late_price_changes_correct_earlier_clicks(spark, tmp_path):
    change = lambda op, seq, ts, sku, price=None: (
        "shop", "sku_info", op, seq, ts, f'{{"sku_id": {sku}}}' if op == "d" else None, None if op == "d" else f'{{"sku_id": {sku}, "price": {price}}}')
    spark.createDataFrame([(1, "x", 1, None, "9.50"), (2, "y", 1, None, "3.00")], "sku_id long, name string, category_id int, from_date date, price string").selectExpr(
        "sku_id", "cast(price as decimal(16,2)) price").write.parquet(str(tmp_path / "sku_info.parquet"))
    land(spark, tmp_path, "click_events", CLICKS, [
        [("u", "./prod?id=1", 100), (None, "./prod?id=1&from=a\nb", 300), ("u", "./prod?id=1x", 300), ("u", "./prod?id=7", 50), ("u", "./home", 1), ("u", None, 1)],
        [("w", "./prod?id=2", 400), ("w", "./prod?id=2", 400), ("w", "./prod?id=99999999999999999999", 4), ("late", "./prod?id=1", 10)]])
    land(spark, tmp_path, "row_changes", CHANGES, [
        [change("u", 5, 300, 1, "8.25"), change("d", 9, 390, 2), change("u", 4, 300, 1, "1.00")],
        [change("u", 2, 60, 1, "7.75"), change("u", 2, 60, 1, "7.75"), change("c", 10, 390, 2, "2.5"), ("other", "sku_info", "d", 3, 1, '{"sku_id": 1}', None)]])
    got = sorted((r.user or "", r.sku_id, r.ts, r.price and str(r.price)) for r in click_price_shown(spark, str(tmp_path)).collect())
    assert got == [("", 1, 300, "8.25"), ("late", 1, 10, "9.50"), ("u", 1, 100, "7.75"), ("u", 7, 50, None), ("w", 2, 400, "2.50"), ("w", 2, 400, "2.50")]
