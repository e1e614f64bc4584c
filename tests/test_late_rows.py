"""Streams over several files with very late rows, which are made up for the test, give the rows of the batch form."""

import pytest

from kestrel.plans import events
from kestrel.sources.streams import read_table_stream
from kestrel.streaming import patterns
from kestrel.streaming.runner import StreamRun
from tests.oracle import rows_of_spark

HOUR = 3_600_000
START = 1_633_046_400_000
CLICKS = "user string, url string, ts long"
APP = "user_id string, order_id string, event_type string, ip_address string, channel string, status string, ts long"


def land(spark, folder, table, schema, files):
    for i, rows in enumerate(files):
        made = folder / f"{table}-{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(made))
        (part,) = made.glob("part-*.parquet")
        (folder / f"{table}.parquet").mkdir(exist_ok=True)
        (folder / f"{table}.parquet" / f"{i}.parquet").write_bytes(part.read_bytes())


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Four files: the third has rows up to 30 hours late, the last one follows a stretch of a session over a full hour."""
    folder = tmp_path_factory.mktemp("log")
    click = lambda user, k, ms: (user, f"./{k % 3}", START + ms)
    land(spark, folder, "click_events", CLICKS, [
        [click(f"u{k % 4}", k, k * 7_000) for k in range(40)] + [(None, "./x", START + 9), ("u1", None, START + 5)],
        [click("u1", k, 12 * HOUR - 40_000 + k * 8_000) for k in range(12)] + [click("u2", 1, 30 * HOUR)],
        [click("u1", 1, 3_000), click("u9", 2, 12 * HOUR + 1), click("u2", 1, 30 * HOUR - 9_000), click("u1", 1, 3_000)],
        [click("u2", 2, 30 * HOUR + 1), click("u1", 2, 12 * HOUR - 45_000)],
    ])
    order = lambda name, kind, ms: ("u", name, kind, None, None, None, START + ms)
    land(spark, folder, "app_events", APP, [
        [order("a", "create", 0), order("b", "create", HOUR - 1_000), order("c", "pay", HOUR - 2_000), order("d", "create", 50),
         order("e", "gateway_pay", 2 * HOUR + 1_000)],
        [order("z", "create", 40 * HOUR), order("d", "pay", 900_050)],
        [order("a", "pay", 60_000), order("b", "pay", HOUR + 5), order("c", "gateway_pay", HOUR + 2_000), order("a", "gateway_pay", 66_000), order("a", "pay", 60_000),
         order("e", "pay", 2 * HOUR - 1_000)],
    ])
    return str(folder)


PATTERNS = ["login_fail_triples", "login_fail_alerts", "action_rule_matches", "payment_history_join"]


def login_files():
    """Made-up events of three users over days; later files hold events that belong between, before and after the earlier ones."""
    row = lambda user, kind, ms, order=None: (user, order, kind, f"ip{ms % 7}", None, "ok", START + ms)
    fails = lambda user, times: [row(user, "login_fail", t) for t in times]
    return [
        fails("u1", [0, 30 * HOUR, 31 * HOUR]) + [row("u2", "login_success", 20 * 24 * HOUR), row("u1", "pay", 5, "a"), row(None, "login_fail", 1)],
        fails("u1", [80 * HOUR, 80 * HOUR, 200 * HOUR]) + fails("u3", [1, 1, 1]) + [row("u2", "create", 21 * 24 * HOUR), row("u2", "pay", 22 * 24 * HOUR, "b")],
        [row("u1", "login_success", 50 * HOUR), row("u1", "gateway_pay", 9 * HOUR, "a"), row("u1", "gateway_pay", 1, "a")] + fails("u1", [201 * HOUR]),
        fails("u1", [60 * HOUR, 2 * HOUR, 80 * HOUR]) + fails("u3", [0, 2]) + [row("u2", "other", 20 * 24 * HOUR + 5), row("u1", "pay", 5, "a")],
    ]


@pytest.mark.parametrize("name", PATTERNS)
def test_late_events_amend_patterns(spark, tmp_path, monkeypatch, name):
    read = lambda *a, **b: read_table_stream(*a, **{**b, "batch_bytes": 1})  # one file in each micro-batch
    monkeypatch.setattr(patterns, "read_table_stream", read)
    monkeypatch.setattr(events, "read_table_stream", read)
    land(spark, tmp_path, "app_events", APP, login_files())
    batch = getattr(events, name)(spark, str(tmp_path))
    streamed = getattr(events, f"{name}_streaming")(spark, str(tmp_path)).select(*batch.columns)
    want = rows_of_spark(batch)
    assert want and rows_of_spark(streamed) == want


def test_patterns_go_on_from_their_checkpoint(spark, tmp_path):
    run = StreamRun(str(tmp_path / "run"))
    for upto in (2, 4):
        made = tmp_path / f"made{upto}"
        made.mkdir()
        land(spark, made, "app_events", APP, login_files()[:upto])
        (tmp_path / "app_events.parquet").mkdir(exist_ok=True)
        for i in range(upto - 2, upto):
            (tmp_path / "app_events.parquet" / f"{i}.parquet").write_bytes((made / "app_events.parquet" / f"{i}.parquet").read_bytes())
        streamed = events.login_fail_alerts_streaming(spark, str(tmp_path), run)
        batch = events.login_fail_alerts(spark, str(tmp_path))
        assert rows_of_spark(streamed.select(*batch.columns)) == rows_of_spark(batch)
