"""Comparing a Spark result with a DuckDB statement of it, order-insensitively."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("quote_batches", "fetch_manifest", "watchlist", "technical_archive")


def run_duckdb(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _is_float(s: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(s)


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> None:
    """Same columns and rows, floats within tolerance, NaN and NULL the same."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"rows: {len(actual)} != {len(expected)}"
    float_cols = [c for c in actual.columns if _is_float(actual[c]) or _is_float(expected[c])]
    def list_like(c):
        return any(isinstance(v, (list, np.ndarray)) for v in actual[c].head(20))

    key_cols = [c for c in actual.columns if c not in float_cols and not list_like(c)]

    def rounded(v):
        v = _norm_value(v)
        return f"{v:.6e}" if isinstance(v, float) else v

    def rows(df):
        recs = [tuple(_norm_value(v) for v in r[: len(key_cols)]) + tuple(rounded(v) for v in r[len(key_cols):])
                for r in df[key_cols + float_cols].itertuples(index=False)]
        order = sorted(range(len(recs)), key=lambda i: _sort_key(recs[i]))
        return df.iloc[order].reset_index(drop=True)

    a, e = rows(actual), rows(expected)
    for c in actual.columns:
        av, ev = a[c].tolist(), e[c].tolist()
        for i, (x, y) in enumerate(zip(av, ev)):
            x, y = _norm_value(x) if not isinstance(x, (list, np.ndarray)) else list(x), \
                _norm_value(y) if not isinstance(y, (list, np.ndarray)) else list(y)
            if isinstance(x, list) or isinstance(y, list):
                assert x is not None and y is not None and len(x) == len(y), (c, i, x, y)
                for p, q in zip(x, y):
                    assert _close(p, q, rtol, atol), (c, i, x, y)
                continue
            assert _close(x, y, rtol, atol), f"column {c} row {i}: {x!r} != {y!r}\n{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}"


def _close(x, y, rtol, atol) -> bool:
    x, y = _norm_value(x), _norm_value(y)
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        x, y = float(x), float(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rtol, abs_tol=atol)
    return x == y
