"""Order-insensitive comparison of a Spark result with a DuckDB statement
over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_frame(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _canon(v, digits):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _canon(tuple(v), digits)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rtol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rtol, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, data_dir: str, sql: str, rtol: float = 1e-6, digits: int = 9):
    """The rows of ``df`` equal the rows of ``sql``, as bags, with floats
    compared to a relative tolerance and columns compared by position."""
    expected, names = duck_frame(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert len(df.columns) == len(names), (df.columns, names)
    assert len(got) == len(expected), f"rows: got {len(got)}, expected {len(expected)}"
    g = sorted((tuple(_canon(x, digits) for x in r) for r in got), key=_sort_key)
    e = sorted((tuple(_canon(x, digits) for x in r) for r in expected), key=_sort_key)
    for i, (a, b) in enumerate(zip(g, e)):
        assert _close(a, b, rtol), f"row {i} differs:\n got      {a}\n expected {b}"
