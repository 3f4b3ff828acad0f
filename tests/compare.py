"""Multiset comparison of query results with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def canon(value):
    """One comparable form per value: numbers stay numbers, instants become UTC text."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.strftime("%Y-%m-%d")
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (np.floating,)):
        return float(value)
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (dict, list, tuple, np.ndarray)):
        return str(value)
    return value


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return (1, f"{round(float(value), 5):020.5f}")
    return (2, str(value))


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(canon(v) for v in r) for r in frame.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return str(a) == str(b)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as bags of rows (column order matters, row order does not)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    left, right = rows_of(actual), rows_of(expected)
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
