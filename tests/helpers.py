"""Comparison helpers for tests: order-insensitive, tolerant of float noise."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd

from bugscope.schema import RAW_BUG_SCHEMA


def norm_value(v, digits: int = 6):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return v.strftime("%Y-%m-%d") if (v.hour, v.minute, v.second) == (0, 0, 0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else round(f, digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm_value(x, digits) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    return sorted((tuple(repr(norm_value(v, digits)) for v in r)
                   for r in pdf.astype(object).itertuples(index=False)))


def bug_frame(spark, rows):
    """A raw bug table from tuples in column order (dates as text)."""
    return spark.createDataFrame(rows, RAW_BUG_SCHEMA)
