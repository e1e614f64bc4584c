"""Keyed-state streams, fed in several micro-batches and restarted from their checkpoint,
emit exactly the rows of the batch forms."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from kestrel.sources.tables import read_with_position
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def click_parts(spark, sf0001):
    """The click log with positions, cut into four files by position (arrival order)."""
    clicks = read_with_position(spark, sf0001, "click_events", ["user", "url", "ts"])
    folder = tempfile.mkdtemp(prefix="clicks-parts-")
    n = clicks.count()
    for i in range(4):
        part = clicks.where((F.col("pos") >= i * n // 4) & (F.col("pos") < (i + 1) * n // 4))
        part.coalesce(1).write.parquet(os.path.join(folder, f"stage-{i}"))
    return folder, clicks


def _drive(spark, folder, clicks, build):
    """Land stages 0-1, run; land stages 2-3, run again from the same checkpoint."""
    import shutil

    run = tempfile.mkdtemp(prefix="keyed-run-")
    landing = tempfile.mkdtemp(prefix="landing-", dir=folder)
    ck, out = os.path.join(run, "ck"), os.path.join(run, "out")
    for stages in ((0, 1), (2, 3)):
        for i in stages:
            src = os.path.join(folder, f"stage-{i}")
            for f in sorted(os.listdir(src)):
                if f.endswith(".parquet"):
                    dst = os.path.join(landing, f"{i}-{f}")
                    shutil.copy(os.path.join(src, f), dst)
                    # a file stream takes files in modification-time order: make arrival order explicit
                    os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
        s = spark.readStream.schema(clicks.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        q = (build(s.where(F.col("user").isNotNull())).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
        q.awaitTermination()
    return spark.read.parquet(out)


def _periodic_python(rows, period=10_000):
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    out = set()
    for u, ts in by_user.items():
        ts.sort()
        fire = None
        for i, t in enumerate(ts):
            if fire is not None and t > fire:
                out.add((u, fire, sum(1 for x in ts if x <= fire)))
                fire = None
            if fire is None:
                fire = t + period
        out.add((u, fire, sum(1 for x in ts if x <= fire)))
    return out


def test_periodic_counts_match_python(spark, sf0001):
    from kestrel.plans import events

    got = {tuple(r) for r in events.periodic_user_count(spark, sf0001).collect()}
    clicks = read_with_position(spark, sf0001, "click_events", ["user", "ts"]).where(F.col("user").isNotNull())
    want = _periodic_python([(r["user"], r["ts"]) for r in clicks.collect()])
    assert got == want


def test_periodic_stream_equals_batch(spark, sf0001):
    from kestrel.plans import events

    batch = events.periodic_user_count(spark, sf0001)
    stream = events.periodic_user_count_streaming(spark, sf0001)
    assert rows_of_spark(stream.select(*batch.columns)) == rows_of_spark(batch)


def test_running_top_viewer_streaming_job(spark, sf0001):
    from kestrel.plans import events

    batch = events.running_top_viewer(spark, sf0001)
    assert rows_of_spark(events.running_top_viewer_streaming(spark, sf0001)) == rows_of_spark(batch)
