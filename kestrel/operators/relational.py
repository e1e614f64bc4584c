"""General relational operators: join strategies, range joins, case-driven flat maps,
caller-chosen partitioning, per-partition maps and tagged unions of differently typed inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join strategy names and the hint each one sets on the right side.
JOIN_HINTS = {
    "broadcast": "broadcast",
    "shuffle_hash": "shuffle_hash",
    "sort_merge": "merge",
    "nested_loop": "shuffle_replicate_nl",
}


def join_with_strategy(left: DataFrame, right: DataFrame, on, how: str = "inner", strategy: str | None = None) -> DataFrame:
    """Join with an optional strategy hint; without one the planner and adaptive execution decide.

    Only hint ``broadcast`` for a right side whose size is known to be small.
    """
    if strategy:
        right = right.hint(JOIN_HINTS[strategy])
    return left.join(right, on, how)


def range_join(left: DataFrame, right: DataFrame, key: str | None, lcol: str, rcol: str,
               lower: int, upper: int, bucket: int) -> DataFrame:
    """Pairs with ``left.lcol + lower <= right.rcol <= left.lcol + upper`` (and equal ``key``).

    Both sides are cut into buckets of ``bucket`` units; each left row is copied to the buckets
    its range covers, so the join is an equi-join on (key, bucket) plus the exact bound instead
    of a nested loop.
    """
    lb = F.sequence(F.floor((F.col(lcol) + lower) / bucket), F.floor((F.col(lcol) + upper) / bucket))
    l2 = left.withColumn("_b", F.explode(lb))
    r2 = right.withColumn("_rb", F.floor(F.col(rcol) / bucket))
    cond = (l2["_b"] == r2["_rb"]) & (r2[rcol] >= l2[lcol] + lower) & (r2[rcol] <= l2[lcol] + upper)
    if key:
        cond = cond & (l2[key] == r2[key])
    return l2.join(r2, cond).drop("_b", "_rb")


def flat_map_cases(df: DataFrame, cases: list[tuple[Column, list[Column]]], default: list[Column] | None = None,
                   name: str = "value") -> DataFrame:
    """Zero or more output values per row: the first matching case's list, else ``default``."""
    expr = F.array(*(default or [])) if default else F.array().cast("array<string>")
    for cond, values in reversed(cases):
        expr = F.when(cond, F.array(*values)).otherwise(expr)
    return df.select("*", F.explode(expr).alias(name))


def partition_by_expr(df: DataFrame, n: int, expr: Column) -> DataFrame:
    """Put each row into the partition ``pmod(expr, n)`` chosen by the caller.

    The number is also returned as ``part`` for consumers that group by it.
    """
    part = F.pmod(expr, F.lit(n)).cast("int")
    return df.withColumn("part", part).repartitionById(n, F.col("part"))


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame, dict], pd.DataFrame], schema: str,
                   setup: Callable[[], dict] | None = None, teardown: Callable[[dict], None] | None = None) -> DataFrame:
    """Map each partition's Arrow batches with per-task setup and teardown.

    ``setup`` runs once per task (open a client, load a model) and its context is passed to
    ``fn`` with every batch; ``teardown`` always runs at the end of the task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = setup() if setup else {}
        try:
            for b in batches:
                yield fn(b, ctx)
        finally:
            if teardown:
                teardown(ctx)

    return df.mapInPandas(run, schema)


def resize_partitions(df: DataFrame, n: int, shuffle: bool = False) -> DataFrame:
    """Change the partition count without changing rows; without a shuffle it can only shrink."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def connect(left: DataFrame, right: DataFrame, tags: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Union two differently typed inputs into one, each row tagged with its side in ``side``."""
    return left.withColumn("side", F.lit(tags[0])).unionByName(
        right.withColumn("side", F.lit(tags[1])), allowMissingColumns=True
    )
