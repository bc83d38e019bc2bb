"""Comparing a Spark result with an expected pandas frame as multisets."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame


def normalise(frame: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = frame[columns].copy()
    for c in columns:
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object and out[c].map(
                lambda v: v is None or isinstance(v, dt.date)).all() and out[c].notna().any():
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out.sort_values(columns, na_position="first").reset_index(drop=True)


def assert_same_rows(actual: DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    columns = list(actual.columns)
    assert list(expected.columns) == columns, (columns, list(expected.columns))
    got = normalise(actual.toPandas(), columns)
    want = normalise(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=rtol)
