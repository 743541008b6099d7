"""Comparing Spark results with reference rows, order-free and float-tolerant."""

from __future__ import annotations

import datetime as dt
import math

FLOAT_TOL = 1e-9


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _is_float(v):
    return isinstance(v, float)


def _sort_key(row):
    out = []
    for v in row:
        if _is_float(v):
            out.append((2, round(v, 6) if not math.isnan(v) else 0.0))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if _is_float(a) or _is_float(b):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= FLOAT_TOL * max(1.0, abs(a), abs(b))
    return a == b


def rows_match(actual, expected):
    """Return a list of differences (empty when the row multisets agree)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(a) != len(e):
        return [f"row count {len(a)} != {len(e)}"]
    diffs = []
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_close(x, y) for x, y in zip(ra, re_)):
            diffs.append(f"{ra} != {re_}")
            if len(diffs) > 5:
                break
    return diffs


def duckdb_rows(sql: str, tables_dir: str, names=("locations", "feeds", "fetches", "weather_rows", "air_rows")):
    import duckdb

    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
