"""App-log pattern streams, drained to completion, emit exactly the rows of the batch forms."""

import pytest

from kestrel.plans import events
from kestrel.sources.tables import read_with_position
from kestrel.streaming.runner import END_OF_INPUT_MS, drain
from tests.oracle import rows_of_spark

APP_SCHEMA = "user_id string, order_id string, event_type string, ip_address string, channel string, status string, ts long"


def _land_files(spark, folder, files):
    """Made-up app events, one file after the other in order of name and time."""
    for i, rows in enumerate(files):
        data = [("u", order, kind, None, None, None, ts) for order, kind, ts in rows]
        out = str(folder / f"part{i}")
        spark.createDataFrame(data, APP_SCHEMA).coalesce(1).write.parquet(out)
        (part,) = (folder / f"part{i}").glob("part-*.parquet")
        (folder / "app_events.parquet").mkdir(exist_ok=True)
        (folder / "app_events.parquet" / f"{i}.parquet").write_bytes(part.read_bytes())


@pytest.mark.parametrize("name", ["login_fail_alerts", "login_fail_triples", "action_rule_matches", "order_pay_timeout"])
def test_pattern_stream_equals_batch(spark, sf0001, name):
    batch = getattr(events, name)(spark, sf0001)
    stream = getattr(events, f"{name}_streaming")(spark, sf0001).select(*batch.columns)
    assert rows_of_spark(stream) == rows_of_spark(batch)


@pytest.mark.parametrize("name", ["order_click_interval_join", "payment_reconcile"])
def test_join_stream_equals_batch(spark, sf0001, name):
    batch = getattr(events, name)(spark, sf0001)
    stream = getattr(events, f"{name}_streaming")(spark, sf0001).select(*batch.columns)
    assert rows_of_spark(stream) == rows_of_spark(batch)


def test_payment_that_arrives_before_its_order(spark, tmp_path):
    _land_files(spark, tmp_path, [
        [("early", "pay", 2_000), ("never", "pay", 500)],
        [("early", "create", 1_000), ("never", "create", 1_000)],
        [("late", "create", 3_000), ("late", "pay", 903_000)],
    ])
    want = {("early", 2_000, "paid"), ("never", None, "timeout"), ("late", None, "timeout")}
    for job in (events.order_pay_timeout, events.order_pay_timeout_streaming):
        got = job(spark, str(tmp_path)).select("order_id", "pay_ts", "status").collect()
        assert len(got) == 3 and {tuple(r) for r in got} == want


def test_positions_run_on_over_files(spark, tmp_path):
    _land_files(spark, tmp_path, [[(f"{i}", "create", 10 * i + k) for k in range(5)] for i in range(3)])
    want = {(5 * i + k, 10 * i + k) for i in range(3) for k in range(5)}
    stream = drain(spark, "positions", str(tmp_path), "app_events", lambda s: s.select("pos", "ts"), position=True)
    for rows in (read_with_position(spark, str(tmp_path), "app_events", ["ts"]), stream.where(f"ts < {END_OF_INPUT_MS}")):
        got = rows.collect()
        assert len(got) == 15 and {tuple(r) for r in got} == want
