"""Compare a Spark result with the same result computed by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "user_info", "sku_info", "sku_price_modify_detail", "order_info", "order_detail", "delivery_info",
    "user_login_detail", "friendship_info", "favor_info", "click_events", "app_events", "row_changes", "click_feed",
    "documents",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    for t in ("click_events", "app_events"):
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(
                f"CREATE VIEW {t}_pos AS SELECT file_row_number AS pos, * EXCLUDE (file_row_number) "
                f"FROM read_parquet('{p}', file_row_number = true)"
            )
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_df, con, sql, allow_empty=False):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if not allow_empty:
        assert want, "oracle returned no rows"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} != duckdb {w}"
