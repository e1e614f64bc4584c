"""Tables filled by SQL reports, and tables stored by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_dir


def report_into_table(
    spark: SparkSession, inputs: dict[str, DataFrame], steps: dict[str, str], report: str, table: str
) -> DataFrame:
    """Run a SQL report over named inputs and put its rows into ``table`` in place of those there.

    ``steps`` are queries whose results later ones may use by name, in order. The table is created
    when missing. The names exist as views only while the report runs; one that is taken is an error.
    """
    made = []
    try:
        for name, rows in inputs.items():
            rows.createTempView(name)
            made.append(name)
        for name, query in steps.items():
            spark.sql(query).createTempView(name)
            made.append(name)
        result = spark.sql(report)
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE {table} ({result.schema.toDDL()}) USING parquet LOCATION '{run_dir(spark, 'report-table')}'")
        result.write.insertInto(table, overwrite=True)
    finally:
        for name in made:
            spark.catalog.dropTempView(name)
    return spark.table(table)


def write_by_day(rows: DataFrame, path: str, day_col: str, day: dt.date | None = None) -> None:
    """Store ``rows`` in one folder per day; with ``day``, replace that day's rows only.

    A day without rows becomes empty. Large days are written by several tasks.
    """
    if day is None:
        rows.hint("rebalance", day_col).write.mode("overwrite").partitionBy(day_col).parquet(path)
    else:
        rows.where(F.col(day_col) == F.lit(day)).drop(day_col).write.mode("overwrite").parquet(f"{path}/{day_col}={day}")
