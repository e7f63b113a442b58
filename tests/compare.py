"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v, digits) for v in row) for row in cur.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, con, sql: str, digits: int = 6, ignore_cols=()):
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    if ignore_cols:
        keep = [i for i, c in enumerate(s_cols) if c not in ignore_cols]
        s_rows = [tuple(r[i] for i in keep) for r in s_rows]
        d_rows = [tuple(r[i] for i in keep) for r in d_rows]
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        s_set, d_set = set(s_sorted), set(d_sorted)
        only_s = [r for r in s_sorted if r not in d_set][:5]
        only_d = [r for r in d_sorted if r not in s_set][:5]
        raise AssertionError(
            f"rows differ: spark={len(s_rows)} duck={len(d_rows)}\n"
            f"columns={s_cols}\nonly spark: {only_s}\nonly duck: {only_d}")
    return len(s_rows)
