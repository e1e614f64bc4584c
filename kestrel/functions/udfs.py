"""User functions for SQL: one example of each kind Spark offers.

Native expressions are used wherever one exists; these are for callers who need their own
code in SQL. ``add_longs`` is a scalar function, ``add_longs_vectorized`` the same as an
Arrow-batched pandas function, and ``split_rows`` a table function emitting one row per piece.
Each getter builds the function object when a session exists.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf, udf, udtf


def _add(a, b):
    """Sum of two integers as a 64-bit integer; null if either is null."""
    if a is None or b is None:
        return None
    return int(a) + int(b)


def _add_batches(a: pd.Series, b: pd.Series) -> pd.Series:
    return a.astype("Int64") + b.astype("Int64")


class SplitRows:
    """One row per piece of a text split by a regular expression: inner empty pieces kept,
    trailing empty pieces dropped, an empty text gives one empty piece."""

    def eval(self, text: str, pattern: str):
        if text is None:
            return
        pieces = re.split(pattern, text)
        if text != "":
            while pieces and pieces[-1] == "":
                pieces.pop()
        for i, p in enumerate(pieces):
            yield i, p


def add_longs():
    return udf(_add, "long")


def add_longs_vectorized():
    return pandas_udf(_add_batches, "long")


def split_rows():
    return udtf(SplitRows, returnType="idx int, piece string")


def register_all(spark: SparkSession) -> None:
    """Register the functions for SQL as add_longs, add_longs_vectorized and split_rows."""
    spark.udf.register("add_longs", add_longs())
    spark.udf.register("add_longs_vectorized", add_longs_vectorized())
    spark.udtf.register("split_rows", split_rows())
