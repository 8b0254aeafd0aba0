"""Compare a Spark job's output with its reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def data_dir(scale: str) -> str:
    """Folder of the stored tables at one scale, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, base: str) -> pd.DataFrame:
    """Run ``sql`` with every Parquet table under ``base`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = pd.to_datetime(out[col]).dt.tz_localize(None).astype("datetime64[us]").astype(str)
        elif out[col].dtype == object:
            out[col] = out[col].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                                    else str(v))
    return out


def assert_same_rows(spark_df: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats within ``rtol``."""
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    assert len(spark_df) == len(expected), (len(spark_df), len(expected))
    a, b = _normalise(spark_df), _normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    keys = [c for c in a.columns if c not in floats]
    if keys:
        a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
        b = b.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    else:
        a = a.sort_values(floats).reset_index(drop=True)
        b = b.sort_values(floats).reset_index(drop=True)
    for col in keys:
        left = a[col].astype(object).where(a[col].notna(), None).tolist()
        right = b[col].astype(object).where(b[col].notna(), None).tolist()
        if left != right:
            bad = next(i for i, (x, y) in enumerate(zip(left, right)) if x != y)
            raise AssertionError(f"column {col} differs at row {bad}: {left[bad]!r} != {right[bad]!r}")
    for col in floats:
        x = pd.to_numeric(a[col], errors="coerce").to_numpy(dtype=float)
        y = pd.to_numeric(b[col], errors="coerce").to_numpy(dtype=float)
        ok = np.isclose(x, y, rtol=rtol, atol=1e-9, equal_nan=True) | (np.isinf(x) & (x == y))
        if not ok.all():
            bad = int(np.argmin(ok))
            raise AssertionError(f"column {col} differs at row {bad}: {x[bad]!r} != {y[bad]!r}\n{a.iloc[bad]}")
