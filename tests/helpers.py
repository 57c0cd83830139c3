"""Comparing a Spark DataFrame with a pandas frame as unordered bags of rows."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_l}\nonly in reference ({sum((b - a).values())}): {only_r}"
