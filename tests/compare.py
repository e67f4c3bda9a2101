"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(x) for x in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def assert_same(spark_df, duck_pdf: pd.DataFrame, rel: float = 1e-6):
    """Same columns, same rows (any order), floats equal to ``rel``."""
    s = spark_df.toPandas()
    assert list(s.columns) == list(duck_pdf.columns), (list(s.columns), list(duck_pdf.columns))
    a, b = rows_of(s), rows_of(duck_pdf)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and (
                    isinstance(x, float) or isinstance(y, float)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
