"""Tasks stay small however packed the input is or however much a step expands it."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators import users as U
from kestrel.plans import movement
from tests.oracle import rows_of_spark

PIECES = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def clicks(spark, tmp_path):
    rows = spark.range(0, 95, 1, 1).select(
        F.concat(F.lit("u"), F.col("id") % 4).alias("user"), F.lit("./home").alias("url"), (1_633_046_400_000 + F.col("id") * 200_000).alias("ts"))
    rows.write.parquet(str(tmp_path / "click_events.parquet"))
    return str(tmp_path)


def test_delivered_files_have_bounded_size(spark, clicks, monkeypatch):
    monkeypatch.setattr(movement, "UNIT_ROWS", 20)
    units = movement.batched_sink_delivery(spark, clicks).groupBy("unit").agg(F.sum(F.size("rows")).alias("n"))
    assert sorted(r.n for r in units.collect()) == [15, 20, 20, 20, 20]


def test_saves_of_a_busy_friend_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(U, "MATCHES", 7)
    links = [(u, 0) for u in range(1, 12)] + [(0, 3), (3, 4), (3, 4), (5, 99)]
    saves = [(0, s) for s in range(9)] + [(3, 2), (3, 50), (4, 51), (4, 51), (7, 8)]
    got = U.friend_recommendations(spark.createDataFrame(links, "user1_id long, user2_id long"), spark.createDataFrame(saves, "user_id long, sku_id long"))
    want = {(u, s) for u, f in links for g, s in saves if f == g} - set(saves)
    assert rows_of_spark(got) == sorted(want)
