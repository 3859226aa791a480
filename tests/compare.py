"""Order-insensitive comparison of Spark rows with reference SQL rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return [(0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (2, str(v))
            for v in row]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql: str, tol: float = 1e-9) -> None:
    """``df`` and the SQL result hold the same rows (any order) and column names."""
    res = con.execute(sql)
    expected = res.fetchall()
    expected_cols = [d[0] for d in res.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols]
    got = sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(x, y, tol) for x, y in zip(g, w)), f"\n got  {g}\n want {w}"
