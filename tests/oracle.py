"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    """Column names and rows of ``sql`` over views named after the Parquet files in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    return v


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 9, nan_is_null: bool = False):
    names, expected = duckdb_rows(sql, data_dir)
    assert names == df.columns, (names, df.columns)
    got = Counter(rows_of_spark(df, digits))
    want = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if nan_is_null:
        got = Counter({tuple(None if x == "NaN" else x for x in k): n for k, n in got.items()})
        want = Counter({tuple(None if x == "NaN" else x for x in k): n for k, n in want.items()})
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )
