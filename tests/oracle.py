"""Compare a Spark result with the same question asked of DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _sort_key(row, digits: int):
    return tuple((1, "") if v is None else (0, str(v)) for v in (_norm(x, digits - 2) for x in row))


def _close(a, b, digits: int) -> bool:
    a, b = _norm(a, 12), _norm(b, 12)
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=10 ** -digits)
    return a == b


def _close_when_sorted(got, want, digits: int) -> bool:
    """Rows equal up to float noise: sort on coarsely rounded values, compare pairwise."""
    if len(got) != len(want):
        return False
    g = sorted(got, key=lambda r: _sort_key(r, digits))
    w = sorted(want, key=lambda r: _sort_key(r, digits))
    return all(len(x) == len(y) and all(_close(a, b, digits) for a, b in zip(x, y)) for x, y in zip(g, w))


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 6, ordered: bool = False) -> int:
    """Assert equal columns and equal multisets (or sequences) of rows; return the row count."""
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got]
        w = [tuple(_norm(v, digits) for v in r) for r in want]
        assert g == w
    else:
        g, w = normalise(got, digits), normalise(want, digits)
        if g != w and _close_when_sorted(got, want, digits):
            return len(got)
        if g != w:
            extra = list((g - w).items())[:5]
            missing = list((w - g).items())[:5]
            raise AssertionError(f"{len(got)} vs {len(want)} rows; only in spark {extra}; only in duckdb {missing}")
    return len(got)
