"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_rel, rel: float = 1e-9) -> None:
    """Same column names, same row count, and the same rows as multisets (floats within ``rel``)."""
    cols = spark_df.columns
    duck_cols = [d[0] for d in duck_rel.description]
    assert cols == duck_cols, f"columns differ:\n spark {cols}\n duck  {duck_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rel.fetchall()), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duck {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row differs:\n spark {a}\n duck  {b}"
