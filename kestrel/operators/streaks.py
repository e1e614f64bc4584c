"""Runs of consecutive periods (days, months) per key.

A run is a maximal set of consecutive integer periods. With distinct periods ordered per key,
``period - row_number`` is constant inside a run and changes between runs, so one grouping
finds every run. The row number is taken over distinct periods of one key, which a calendar
bounds (a few thousand days), whatever the number of raw rows behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(df: DataFrame, keys: list[str], period: str) -> DataFrame:
    """Maximal runs of consecutive integer ``period`` values per key.

    Returns ``keys, run_start, run_end, run_length``. Duplicate periods count once.
    """
    distinct = df.select(*keys, period).where(F.col(period).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(period)
    grouped = distinct.withColumn("_grp", F.col(period) - F.row_number().over(w))
    return grouped.groupBy(*keys, "_grp").agg(
        F.min(period).alias("run_start"),
        F.max(period).alias("run_end"),
        F.count(F.lit(1)).alias("run_length"),
    ).drop("_grp")


def date_runs(df: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """Runs of consecutive calendar days: ``keys, start_date, end_date, days``."""
    runs = consecutive_runs(df.select(*keys, F.unix_date(F.col(date_col)).alias("_day")), keys, "_day")
    return runs.select(
        *keys,
        F.date_from_unix_date("run_start").alias("start_date"),
        F.date_from_unix_date("run_end").alias("end_date"),
        F.col("run_length").cast("int").alias("days"),
    )


def month_index(date_col: str | Column) -> Column:
    """Months since year 0, so that December and the next January are adjacent."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(c) * 12 + F.month(c) - 1


def month_start_from_index(idx: str | Column) -> Column:
    c = F.col(idx) if isinstance(idx, str) else idx
    return F.make_date(F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))


def flagged_runs(df: DataFrame, keys: list[str], order: str, flag: str) -> DataFrame:
    """Runs of adjacent rows whose ``flag`` is 1, in ``order`` per key.

    A run starts on its first flagged row, never on an absent one. For flagged rows
    ``row_number - flagged_row_number`` is constant within a run. Returns
    ``keys, run_first, run_last, run_length`` where first and last are ``order`` values.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    numbered = df.withColumn("_rn", F.row_number().over(w))
    flagged = numbered.where(F.col(flag) == 1)
    wf = Window.partitionBy(*keys).orderBy(order)
    grouped = flagged.withColumn("_grp", F.col("_rn") - F.row_number().over(wf))
    return grouped.groupBy(*keys, "_grp").agg(
        F.min(order).alias("run_first"),
        F.max(order).alias("run_last"),
        F.count(F.lit(1)).alias("run_length"),
    ).drop("_grp")


def longest_runs(runs: DataFrame, keys: list[str], length: str = "run_length") -> DataFrame:
    """Keep each key's runs of greatest length, all of them on a tie."""
    best = F.max(length).over(Window.partitionBy(*keys))
    return runs.withColumn("_best", best).where(F.col(length) == F.col("_best")).drop("_best")


def longest_and_current_run(df: DataFrame, keys: list[str], order: str, flag: str) -> DataFrame:
    """Per key the longest run of flagged rows and the run that ends on its last row (0 if that is an absence).

    Returns ``keys, longest_length, current_length``. The absences so far number the stretches between
    them, so that one pass over a key's rows finds both.
    """
    present = F.coalesce(F.col(flag) == 1, F.lit(False))
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = df.withColumn("_absences", F.count(F.when(~present, 1)).over(so_far)).groupBy(*keys, "_absences").agg(
        F.count(F.when(present, 1)).alias("_days"))
    return stretches.groupBy(*keys).agg(
        F.max("_days").alias("longest_length"), F.max_by("_days", "_absences").alias("current_length"))
