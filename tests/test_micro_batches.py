"""Click streams take many small files in one micro-batch, and go on from one micro-batch to the next."""

import pytest

from kestrel.plans import events
from kestrel.sources import streams
from kestrel.sources.tables import read_table
from kestrel.streaming import runner
from tests.oracle import rows_of_spark
from tests.test_late_rows import APP, CLICKS, land


def test_creations_meet_only_clicks_of_their_time(spark, tmp_path, monkeypatch):
    """One made-up user with many clicks and creations, some at the edges of the bounds."""
    start = 1_633_046_400_000
    land(spark, tmp_path, "click_events", CLICKS, [[("u", f"./{k}", start + k * 5_000) for k in range(60)]])
    land(spark, tmp_path, "app_events", APP, [[("u", f"o{k}", "create", None, None, None, start + k * 17_000) for k in range(-1, 20)]])
    monkeypatch.setattr(runner, "drain_tables", lambda spark, name, folder, tables, build: build({t: read_table(spark, folder, t) for t in tables}))
    got = events.order_click_interval_join_streaming(spark, str(tmp_path))
    assert rows_of_spark(got) == rows_of_spark(events.order_click_interval_join(spark, str(tmp_path)))
    join = next(line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line)
    assert "near#" in join and "span#" in join
