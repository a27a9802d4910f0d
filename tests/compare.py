"""Row comparison that tolerates float rounding and ignores row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.6g}")
        if isinstance(x, tuple):
            return (2, tuple(k(y) for y in x))
        return (3, repr(x))
    return tuple(k(x) for x in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    left = [norm(tuple(r)) for r in actual]
    right = [norm(tuple(r)) for r in expected]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert same_value(a, b), f"row {i} differs:\n  spark  {a}\n  duckdb {b}"
