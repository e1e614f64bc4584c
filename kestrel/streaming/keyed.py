"""Streaming forms of the per-event running-state jobs, with keyed state in the state store.

Each function maps a click stream carrying ``pos`` (arrival position) to a stream of one
output row per input row, keeping a few numbers per user in state across micro-batches. A
micro-batch hands each user's new rows to a pandas function, which sorts them by position,
continues from the stored state and saves the new state; the checkpoint makes a restart resume
exactly where the last committed batch ended. A group is at most one micro-batch of one
user, so its size is bounded by the trigger's batch size, never by the log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

CLICK_OUT = "pos long, user string, url string, ts long"


def _rows(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(pdfs), ignore_index=True).sort_values("pos", kind="stable")


def running_count_stream(clicks: DataFrame) -> DataFrame:
    """``pos, user, url, ts, n`` with n = the user's rows so far."""

    def step(key, pdfs, state: GroupState):
        rows = _rows(pdfs)
        start = state.get[0] if state.exists else 0
        rows["n"] = start + pd.RangeIndex(1, len(rows) + 1)
        state.update((int(rows["n"].iloc[-1]),))
        yield rows[["pos", "user", "url", "ts", "n"]]

    return clicks.groupBy("user").applyInPandasWithState(
        step, f"{CLICK_OUT}, n long", "n long", "append", GroupStateTimeout.NoTimeout
    )


def running_max_first_stream(clicks: DataFrame) -> DataFrame:
    """``pos, user, url, max_ts``: running maximum of ts, url of the user's first row."""

    def step(key, pdfs, state: GroupState):
        rows = _rows(pdfs)
        if state.exists:
            first_url, best = state.get
        else:
            first_url, best = rows["url"].iloc[0], None
        running = rows["ts"].cummax()
        if best is not None:
            running = running.clip(lower=best)
        state.update((first_url, int(running.iloc[-1])))
        yield pd.DataFrame({"pos": rows["pos"], "user": rows["user"], "url": first_url, "max_ts": running})

    return clicks.groupBy("user").applyInPandasWithState(
        step, "pos long, user string, url string, max_ts long", "url string, best long", "append",
        GroupStateTimeout.NoTimeout,
    )


def count_changelog_stream(clicks: DataFrame) -> DataFrame:
    """``pos, op, user, cnt``: '+I' for a user's first row, then '-U' and '+U' per row."""

    def step(key, pdfs, state: GroupState):
        rows = _rows(pdfs)
        n = state.get[0] if state.exists else 0
        out = []
        for pos, user in zip(rows["pos"], rows["user"]):
            n += 1
            if n == 1:
                out.append((pos, "+I", user, 1))
            else:
                out.append((pos, "-U", user, n - 1))
                out.append((pos, "+U", user, n))
        state.update((n,))
        yield pd.DataFrame(out, columns=["pos", "op", "user", "cnt"])

    return clicks.groupBy("user").applyInPandasWithState(
        step, "pos long, op string, user string, cnt long", "n long", "append", GroupStateTimeout.NoTimeout
    )


def every_nth_mean_stream(clicks: DataFrame, n: int = 5) -> DataFrame:
    """``user, n, avg_ts`` at every n-th row of a user; sums kept as Python integers."""

    def step(key, pdfs, state: GroupState):
        rows = _rows(pdfs)
        count, total = (state.get[0], int(state.get[1])) if state.exists else (0, 0)
        out = []
        for ts in rows["ts"]:
            count += 1
            total += int(ts)
            if count % n == 0:
                out.append((key[0], count, total // count))
        state.update((count, str(total)))
        yield pd.DataFrame(out, columns=["user", "n", "avg_ts"])

    return clicks.groupBy("user").applyInPandasWithState(
        step, "user string, n long, avg_ts long", "n long, total string", "append", GroupStateTimeout.NoTimeout
    )


def periodic_count_stream(clicks: DataFrame, period_ms: int = 10_000) -> DataFrame:
    """Per user, a timer ``period_ms`` after an arming event emits the user's lifetime count.

    The stream must carry an event-time watermark on ``event_time``. Rows up to the watermark
    are consumed in time order: the first row arms a timer, rows up to the fire time are
    counted into it, and it fires once the watermark passes its time; the next later row
    re-arms. State holds the lifetime count, the armed time and rows not yet behind the
    watermark.
    """

    def step(key, pdfs, state: GroupState):
        if state.exists:
            count, fire, pending = state.get
            pending = list(pending or [])
        else:
            count, fire, pending = 0, None, []
        for pdf in pdfs:
            pending.extend(int(t) for t in pdf["ts"])
        wm = state.getCurrentWatermarkMs()
        pending.sort()
        out = []
        keep = []
        for t in pending:
            if fire is not None and t > fire and fire < wm:
                out.append((key[0], fire, count))
                fire = None
            if t >= wm:
                keep.append(t)
                continue
            count += 1
            if fire is None:
                fire = t + period_ms
        if fire is not None and fire < wm:
            out.append((key[0], fire, count))
            fire = None
        state.update((count, fire, keep))
        nxt = [x for x in ([fire] + keep[:1]) if x is not None]
        if nxt:
            state.setTimeoutTimestamp(max(min(nxt) + 1, wm + 1))
        yield pd.DataFrame(out, columns=["user", "fire_ts", "cnt"])

    return clicks.groupBy("user").applyInPandasWithState(
        step, "user string, fire_ts long, cnt long", "count long, fire long, pending array<long>", "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def leader_batch_writer(output: str, leaders: str):
    """A ``foreachBatch`` function continuing the running leader across micro-batches.

    Each micro-batch (rows with ``pos, user, n`` from ``running_count_stream``) is scanned with
    the bucketed global running maximum of (n, pos, user), seeded by the leader after the
    previous batch, which is kept as a one-row table per batch id. Both outputs of a batch are
    written under ``batch=<id>`` in overwrite mode, so a replayed batch replaces itself.
    """
    from pyspark.errors import AnalysisException
    from pyspark.sql import functions as F

    from kestrel.operators.running import Running, keyed_running

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seed = None
        try:
            prev = spark.read.parquet(leaders).where(F.col("batch") < batch_id).orderBy(F.desc("batch")).limit(1)
            rows = prev.collect()
            seed = rows[0] if rows else None
        except AnalysisException:
            seed = None  # no batch has committed a leader yet
        best = F.struct(F.col("n").alias("c"), F.col("pos").alias("p"), F.col("user").alias("k"))
        scanned = keyed_running(batch.select("pos", "user", "n"), [], "pos", [Running("_lead", "max", best)])
        if seed is not None:
            carried = F.struct(F.lit(seed["c"]).alias("c"), F.lit(seed["p"]).alias("p"), F.lit(seed["k"]).alias("k"))
            scanned = scanned.withColumn("_lead", F.greatest(F.col("_lead"), carried))
        result = scanned.select("pos", F.col("_lead.k").alias("leader"), F.col("_lead.c").alias("leader_cnt"),
                                F.col("_lead").alias("_l")).cache()
        result.drop("_l").write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        last = result.agg(F.max("_l").alias("m")).select("m.c", "m.p", "m.k")
        last.where(F.col("c").isNotNull()).write.mode("overwrite").parquet(f"{leaders}/batch={batch_id}")
        result.unpersist()

    return write
