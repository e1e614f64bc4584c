"""Exact numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_div_2dp(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even at two decimals, as decimal(38,2), exactly.

    Works in integers: q = floor(100 num / den) and the remainder decide the rounding.
    """
    scaled = num.cast("decimal(38,0)") * F.lit(100)
    d = den.cast("decimal(38,0)")
    q = F.floor(scaled / d)
    r = scaled - q * d
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return (rounded.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")


def format_grouped_2dp(value: Column) -> Column:
    """Text in the pattern ``###,###.00``: grouping commas, two decimals, no leading zero.

    ``value`` must already carry exactly two decimals; 1234.5 gives '1,234.50', 0.5 '.50'.
    """
    return F.call_function("format_number", value, F.lit("###,###.00"))
