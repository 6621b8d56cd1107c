"""Compare a Spark DataFrame with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import contextlib
import io
import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("crop_elements", "price_current", "price_archive", "climate_lines", "area_codes", "catalog_pages")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """Scalars as they are; arrays, lists and structs as the repr of plain Python values."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return repr([_plain(x) if isinstance(x, (np.ndarray, list, tuple, dict)) else x for x in v])
    if isinstance(v, dict):
        return repr({k: _plain(x) if isinstance(x, (np.ndarray, list, tuple, dict)) else x for k, x in v.items()})
    return v


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for column in out.columns:
        series = out[column]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            out[column] = series.dt.tz_convert("UTC").dt.tz_localize(None)
            series = out[column]
        if pd.api.types.is_datetime64_any_dtype(series):
            out[column] = series.astype("datetime64[us]").astype(str)
        elif series.dtype == object:
            out[column] = series.map(_plain)
        elif pd.api.types.is_bool_dtype(series):
            out[column] = series.astype(object)
        elif pd.api.types.is_integer_dtype(series):
            out[column] = series.astype("float64")
        elif pd.api.types.is_float_dtype(series):
            out[column] = series.astype("float64")
    return out


def _sort_key(frame: pd.DataFrame) -> pd.DataFrame:
    keyed = frame.copy()
    for column in keyed.columns:
        series = keyed[column]
        if pd.api.types.is_float_dtype(series):
            keyed[column] = series.map(lambda v: "~" if v is None or math.isnan(v) else f"{v:.6e}" if v != 0 else "0")
        else:
            keyed[column] = series.map(lambda v: "~" if v is None else str(v))
    return keyed


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9,
                     ordered: bool = False) -> None:
    """Equal as multisets of rows (or as sequences when ``ordered``), floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    a, e = _normalise(actual), _normalise(expected)
    if not ordered:
        a = a.iloc[_sort_key(a).sort_values(list(a.columns)).index.map(a.index.get_loc)].reset_index(drop=True)
        e = e.iloc[_sort_key(e).sort_values(list(e.columns)).index.map(e.index.get_loc)].reset_index(drop=True)
    for column in a.columns:
        left, right = a[column], e[column]
        if pd.api.types.is_float_dtype(left) and pd.api.types.is_float_dtype(right):
            both_nan = left.isna() & right.isna()
            close = np.isclose(left.fillna(0), right.fillna(0), rtol=rtol, atol=atol)
            bad = ~(both_nan | (close & (left.isna() == right.isna())))
            assert not bad.any(), f"column {column}: {pd.DataFrame({'actual': left[bad], 'expected': right[bad]}).head()}"
        else:
            lv = [None if (isinstance(v, float) and math.isnan(v)) else v for v in left]
            rv = [None if (isinstance(v, float) and math.isnan(v)) else v for v in right]
            bad = [i for i, (x, y) in enumerate(zip(lv, rv)) if x != y]
            assert not bad, f"column {column}: first differences {[(lv[i], rv[i]) for i in bad[:5]]}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def sql_rows(con, sql: str) -> pd.DataFrame:
    return con.execute(sql).df()


def plan(df) -> str:
    """The physical plan as Spark prints it."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()
