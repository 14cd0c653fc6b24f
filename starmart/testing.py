"""Comparison helpers for tests: order-free equality of result tables."""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, int):
        return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        row = []
        for v in rec:
            try:
                if v is not None and not isinstance(v, (str, bytes, list, tuple, dict, np.ndarray)) and pd.isna(v):
                    v = None
            except (TypeError, ValueError):
                pass
            v = _norm(v)
            if isinstance(v, float) and v.is_integer():
                v = int(v)
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def rows_equal(got: pd.DataFrame, want: pd.DataFrame, check_names: bool = True) -> tuple[bool, str]:
    """Multiset equality of two result tables (column order by name)."""
    if check_names and list(got.columns) != list(want.columns):
        return False, f"columns {list(got.columns)} != {list(want.columns)}"
    a = sorted(_rows(got), key=_key)
    b = sorted(_rows(want), key=_key)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"len {len(a)} vs {len(b)}; only got: {only_a}; only want: {only_b}"


def assert_rows_equal(got: pd.DataFrame, want: pd.DataFrame) -> None:
    ok, msg = rows_equal(got, want)
    assert ok, msg
