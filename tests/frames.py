"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def norm_value(v):
    """A comparable form: dates as ISO text, numbers as floats, NaN and NaT as None."""
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if v is pd.NaT:
            return None
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts.hour == ts.minute == ts.second == ts.microsecond == 0:
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer, float, np.floating, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    return v


def _coarse(x):
    if isinstance(x, float):
        return ("n", float(f"{x:.6g}"))
    if isinstance(x, tuple):
        return ("t", tuple(_coarse(y) for y in x))
    return ("v" if x is not None else "z", repr(x))


def norm_rows(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for r in df.itertuples(index=False):
        rows.append(tuple(norm_value(None if (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)) else v)
                          for v in r))
    return sorted(rows, key=lambda r: tuple(_coarse(x) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        a = [tuple(norm_value(v) for v in r) for r in got.itertuples(index=False)]
        b = [tuple(norm_value(v) for v in r) for r in expected.itertuples(index=False)]
    else:
        a, b = norm_rows(got), norm_rows(expected)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ; first pairs (result, expected): {bad[:3]}")
