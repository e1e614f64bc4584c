"""Jobs driven by the clock, over a few made-up clicks that arrive in several files."""

import pytest
from pyspark.sql import functions as F

from kestrel.streaming.clocked import arrival_windows, counts_until_idle, notices_repeated_after
from kestrel.streaming.runner import StreamRun

FILES = [["a", "a", "b"], ["a"], ["b", "b", "c"], ["a"]]
TIMES = [1_000, 4_000, 9_000, 15_000]


@pytest.fixture
def clicks(spark, tmp_path):
    """One file in each micro-batch, in the order of ``FILES``."""
    for i, users in enumerate(FILES):
        spark.createDataFrame([(u,) for u in users], "user string").coalesce(1).write.mode("append").parquet(str(tmp_path / "clicks"))
    return spark.readStream.schema("user string").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "clicks"))


def test_counts_start_again_after_an_idle_time(clicks, tmp_path):
    times = iter(TIMES)
    got = counts_until_idle(clicks, StreamRun(str(tmp_path / "run")), "user", 8_500, lambda: next(times))
    assert {tuple(r) for r in got.collect()} == {("a", 1), ("b", 3), ("c", 1)}


def test_windows_by_time_of_arrival(clicks, tmp_path):
    times = iter(TIMES)
    got = arrival_windows(clicks, StreamRun(str(tmp_path / "run")), "user", 5_000, lambda: next(times))
    seconds = lambda name: F.unix_seconds(name)
    rows = {tuple(r) for r in got.select("kind", "user", seconds("window_start"), seconds("window_end"), "cnt").collect()}
    want = {("tumbling", "a", 0, 5, 3), ("tumbling", "b", 0, 5, 1), ("tumbling", "b", 5, 10, 2), ("tumbling", "c", 5, 10, 1), ("tumbling", "a", 15, 20, 1),
            ("sliding", "a", -5, 5, 3), ("sliding", "a", 0, 10, 3), ("sliding", "b", -5, 5, 1), ("sliding", "b", 0, 10, 3), ("sliding", "b", 5, 15, 2),
            ("sliding", "c", 0, 10, 1), ("sliding", "c", 5, 15, 1), ("sliding", "a", 10, 20, 1), ("sliding", "a", 15, 25, 1)}
    assert rows == want


def test_second_notice_comes_after_the_delay(clicks, tmp_path):
    run = StreamRun(str(tmp_path / "run"))
    for _ in range(2):  # the second call finds nothing new and repeats nothing
        got = notices_repeated_after(clicks, run, delay_ms=3_000).withColumn("batch", F.regexp_extract(F.input_file_name(), r"batch=(\d+)", 1))
        rows = got.groupBy("batch").pivot("kind", ["arrival", "delayed"]).agg(F.count("emitted_ms").alias("n"), F.max("emitted_ms").alias("at")).collect()
        assert sorted(r.arrival_n for r in rows) == [1, 1, 3, 3]
        assert all(r.arrival_n == r.delayed_n and r.delayed_at - r.arrival_at >= 3_000 for r in rows)
