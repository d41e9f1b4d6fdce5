"""Helpers to compare Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize_rows(rows, columns):
    """Rows as sorted tuples of comparable values (decimals as floats, dates as ISO text)."""
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def diff(got, expected, columns, limit=3):
    """Empty string when equal as multisets, else a short description of the difference."""
    g = normalize_rows(got, columns)
    e = normalize_rows(expected, columns)
    if g == e:
        return ""
    from collections import Counter

    cg, ce = Counter(g), Counter(e)
    only_g = list((cg - ce).elements())[:limit]
    only_e = list((ce - cg).elements())[:limit]
    return f"rows {len(g)} vs {len(e)}; only in result: {only_g}; only in expected: {only_e}"
