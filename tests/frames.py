"""Comparison of two result frames (pandas) row by row, after sorting by key."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def mismatches(left: pd.DataFrame, right: pd.DataFrame, key: list[str] | None,
               rtol: float = 1e-9, atol: float = 1e-9, json_cols: tuple[str, ...] = (),
               limit: int = 5) -> list[str]:
    """Differences between two frames with the same columns; [] when equal."""
    problems: list[str] = []
    cols = list(left.columns)
    if sorted(cols) != sorted(right.columns):
        return [f"columns differ: {cols} vs {list(right.columns)}"]
    right = right[cols]
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    sort_cols = key or cols

    def prepared(df):
        rows = [[_norm(v) for v in r] for r in df.itertuples(index=False, name=None)]
        for r in rows:
            for i, c in enumerate(cols):
                if c in json_cols and r[i] is not None:
                    r[i] = json.loads(r[i])
        idx = [cols.index(c) for c in sort_cols]
        return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, (list, dict)) else str(x)) for x in (r[i] for i in idx)))

    a, b = prepared(left), prepared(right)
    for ra, rb in zip(a, b):
        for i, c in enumerate(cols):
            if not _close(ra[i], rb[i], rtol, atol):
                problems.append(f"{c}: {ra[i]!r} vs {rb[i]!r} in row {ra[:3]}")
                break
        if len(problems) >= limit:
            break
    return problems
