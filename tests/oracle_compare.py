"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "as_tuple"):
            out[c] = s.astype(float)
        elif s.dtype == object and len(s.dropna()) and type(s.dropna().iloc[0]).__name__ == "date":
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same(spark_df: pd.DataFrame, ref: pd.DataFrame, key: list[str], rtol: float = 1e-7,
                atol: float = 1e-9) -> None:
    a, b = _norm(spark_df), _norm(ref)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    a = a.sort_values(key, kind="mergesort").reset_index(drop=True)
    b = b.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            bad = ~np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert not bad.any(), f"column {c}: {np.where(bad)[0][:5]} {xv[bad][:5]} vs {yv[bad][:5]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            if xs != ys:
                diff = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q][:5]
                raise AssertionError(f"column {c}: rows {diff}: {[xs[i] for i in diff]} vs {[ys[i] for i in diff]}")
