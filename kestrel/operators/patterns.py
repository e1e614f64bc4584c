"""Sequence patterns and time-bounded joins over app and click event logs.

Events of one key are ordered by (ts, arrival position). Each pattern is expressed with
running aggregates and equi-joins on (key, event number) or (key, time bucket), never with a
window over a whole key or with all pairs of a key's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.running import Running, keyed_running, shifted

# Time buckets of running aggregates over time: at most one day of one key per task.
DAY_MS = 86_400_000


def distinct_events(events: DataFrame, pos: str = "pos") -> DataFrame:
    """Collapse exactly repeated rows to one, keeping the first arrival's position."""
    cols = [c for c in events.columns if c != pos]
    return events.groupBy(*cols).agg(F.min(pos).alias(pos))


def number_events(events: DataFrame, key: str, ts: str = "ts", pos: str = "pos", rn: str = "rn") -> DataFrame:
    """Number each key's events 1, 2, ... in (ts, pos) order, bucketed by day."""
    return keyed_running(events, [key], [ts, pos], [Running(rn, "count")],
                         bucket=F.floor(F.col(ts) / F.lit(DAY_MS)))


def consecutive_run_position(events: DataFrame, key: str, is_step: Column, ts: str = "ts",
                             pos: str = "pos") -> DataFrame:
    """Add ``rn`` and ``run_pos``: how many events in a row, ending here, satisfy ``is_step``.

    ``run_pos`` is 0 for an event that does not satisfy it.
    """
    flagged = events.withColumn("_step", is_step)
    numbered = number_events(flagged, key, ts, pos)
    with_reset = keyed_running(
        numbered, [key], [ts, pos],
        [Running("_last_break", "max", F.when(~F.col("_step"), F.col("rn")))],
        bucket=F.floor(F.col(ts) / F.lit(DAY_MS)),
    )
    return with_reset.withColumn(
        "run_pos",
        F.when(F.col("_step"), F.col("rn") - F.coalesce(F.col("_last_break"), F.lit(0))).otherwise(F.lit(0)),
    ).drop("_step", "_last_break")


def match_consecutive(events: DataFrame, key: str, is_step: Column, length: int, ts: str = "ts",
                      pos: str = "pos") -> DataFrame:
    """Every ``length`` adjacent events of a key that all satisfy ``is_step`` (overlaps allowed).

    Returns ``key, ts_1 .. ts_length``: one row per match, in order.
    """
    runs = consecutive_run_position(events, key, is_step, ts, pos).select(key, "rn", ts, "run_pos")
    ends = runs.where(F.col("run_pos") >= length)
    out = ends
    for back in range(1, length):
        prev = runs.select(key, (F.col("rn") + back).alias("rn"), F.col(ts).alias(f"_ts_{back}"))
        out = out.join(prev, [key, "rn"])
    cols = [F.col(f"_ts_{back}").alias(f"ts_{length - back}") for back in range(length - 1, 0, -1)]
    return out.select(key, *cols, F.col(ts).alias(f"ts_{length}"))


def fail_streak_alerts(events: DataFrame, key: str, is_fail: Column, threshold: int = 3, ts: str = "ts",
                       pos: str = "pos") -> DataFrame:
    """Events that raise an alert under a failure-count state machine.

    The state counts failures in a row and any other event resets it to 0; a failure seen in
    state ``threshold - 1`` alerts and keeps the state, so every further failure alerts too.
    That is exactly: the event fails and ends a run of at least ``threshold`` failures.
    """
    runs = consecutive_run_position(events, key, is_fail, ts, pos)
    return runs.where(F.col("run_pos") >= threshold)


def rule_in_force(rules: DataFrame, start: str = "effective_from") -> DataFrame:
    """Turn a rule table with start times into validity ranges ``[start, until)``."""
    from pyspark.sql import Window

    w = Window.orderBy(start)
    return rules.withColumn("_until", F.lead(start).over(w))


def match_rule_pairs(events: DataFrame, rules: DataFrame, key: str, action: str, ts: str = "ts",
                     pos: str = "pos") -> DataFrame:
    """Events whose (previous action, action) equals the rule in force at the event's time.

    ``rules`` holds ``first, second, effective_from`` (epoch ms); at a time only the rule with
    the latest start at or before it applies. The rule table is small and fixed in size, so it
    is broadcast. The previous action comes from an equi-join on (key, event number - 1).
    """
    numbered = number_events(events, key, ts, pos)
    paired = shifted(numbered, [key], "rn", 1, [action], "prev_")
    ranges = rule_in_force(rules)
    cond = (F.col(ts) >= F.col("effective_from")) & (F.col("_until").isNull() | (F.col(ts) < F.col("_until")))
    with_rule = paired.join(F.broadcast(ranges), cond)
    return with_rule.where(
        (F.col(f"prev_{action}") == F.col("first")) & (F.col(action) == F.col("second"))
    ).select(key, ts, F.col(f"prev_{action}").alias("prev_action"), F.col(action).alias("action"))


def next_event_within(starts: DataFrame, follows: DataFrame, key: str, ts: str, within_ms: int,
                      carry: list[str]) -> DataFrame:
    """For each start event, the first follow-up of the same key at or after it, if within reach.

    An as-of lookup done as one running minimum over the union of both sides in descending time
    (ties included), so no start is ever paired with every follow-up of its key. Returns
    ``key, carry..., start_ts, follow_ts, status`` with status 'paid' or 'timeout'.
    """
    a = starts.select(key, *carry, F.col(ts).alias("_t"), F.lit(True).alias("_start"))
    b = follows.select(key, *[F.lit(None).cast(starts.schema[c].dataType).alias(c) for c in carry],
                       F.col(ts).alias("_t"), F.lit(False).alias("_start"))
    both = a.unionByName(b).withColumn("_neg", -F.col("_t"))
    nxt = keyed_running(
        both, [key], "_neg", [Running("_next", "min", F.when(~F.col("_start"), F.col("_t")))],
        bucket=F.floor(F.col("_neg") / F.lit(DAY_MS)), frame="range",
    )
    hit = F.col("_next").isNotNull() & (F.col("_next") - F.col("_t") < within_ms)
    return nxt.where(F.col("_start")).select(
        key, *carry, F.col("_t").alias("start_ts"),
        F.when(hit, F.col("_next")).alias("follow_ts"),
        F.when(hit, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
    )


def _bucketed_pairs(left: DataFrame, right: DataFrame, lkey: str, rkey: str, lts: str, rts: str,
                    lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys and ``l.ts + lower <= r.ts <= l.ts + upper``.

    Both sides are cut into time buckets of the bound's width; a left row is copied to the
    few buckets its range touches, and the join is an equi-join on (key, bucket) plus the
    exact bound, so a busy key is spread over its buckets instead of pairing all its rows.
    """
    width = max(upper_ms - lower_ms, 1)
    lb = F.sequence(F.floor((F.col(lts) + lower_ms) / width), F.floor((F.col(lts) + upper_ms) / width))
    l2 = left.withColumn("_b", F.explode(lb))
    r2 = right.withColumn("_b", F.floor(F.col(rts) / width))
    cond = (
        (l2[lkey] == r2[rkey]) & (l2["_b"] == r2["_b"])
        & (r2[rts] >= l2[lts] + lower_ms) & (r2[rts] <= l2[lts] + upper_ms)
    )
    return l2.join(r2, cond).drop("_b")


def interval_join(left: DataFrame, right: DataFrame, lkey: str, rkey: str, lts: str, rts: str,
                  lower_ms: int, upper_ms: int) -> DataFrame:
    """Interval join: equal keys and ``left.ts + lower <= right.ts <= left.ts + upper``."""
    return _bucketed_pairs(left, right, lkey, rkey, lts, rts, lower_ms, upper_ms)


def reconcile(app: DataFrame, provider: DataFrame, key: str, tolerance_ms: int) -> DataFrame:
    """Pair both sides by key within ``tolerance_ms``; report each unmatched row on its own.

    ``app`` and ``provider`` carry ``key``, ``ts`` and a unique ``rid``. Returns
    ``key, app_ts, gateway_ts, status`` with 'matched', 'missing_gateway' or 'missing_app'.
    """
    a = app.select(key, F.col("ts").alias("app_ts"), F.col("rid").alias("app_rid"))
    g = provider.select(F.col(key).alias("_gkey"), F.col("ts").alias("gateway_ts"), F.col("rid").alias("gw_rid"))
    pairs = _bucketed_pairs(a, g, key, "_gkey", "app_ts", "gateway_ts", -tolerance_ms, tolerance_ms)
    matched = pairs.select(key, "app_ts", "gateway_ts", F.lit("matched").alias("status"))
    lonely_app = a.join(pairs.select("app_rid").distinct(), "app_rid", "left_anti").select(
        key, "app_ts", F.lit(None).cast("bigint").alias("gateway_ts"), F.lit("missing_gateway").alias("status")
    )
    lonely_gw = g.join(pairs.select("gw_rid").distinct(), "gw_rid", "left_anti").select(
        F.col("_gkey").alias(key), F.lit(None).cast("bigint").alias("app_ts"), "gateway_ts",
        F.lit("missing_app").alias("status"),
    )
    return matched.unionByName(lonely_app).unionByName(lonely_gw)
