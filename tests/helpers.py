"""Where the tables are, and comparison of Spark results with DuckDB statements over them."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["stations", "capacity", "capacity_late", "feed_polls", "feeds", "etl_requests"]


def data_dir(name: str) -> str:
    """A folder of tables under the test data root, e.g. ``sf0.01`` or ``odd``."""
    return os.path.join(DATA_ROOT, name)


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(base_dir: str, sql: str) -> pd.DataFrame:
    con = duck(base_dir)
    frame = con.execute(sql).df()
    return _normalise(frame)


def spark_rows(df) -> pd.DataFrame:
    return _normalise(df.toPandas())


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]")
    return out


def _cell(v):
    if v is None:
        return ("",)
    if getattr(v, "ndim", 0):
        v = v.tolist()
    if isinstance(v, bool) or type(v).__name__ in ("bool", "bool_"):
        return ("b", bool(v))
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy" and hasattr(v, "dtype") and v.dtype.kind in "iuf":
        v = float(v)
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return ("l", tuple(_cell(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("t", v.to_datetime64().astype("datetime64[us]").astype("int64"))
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return ("t", pd.Timestamp(v).to_datetime64().astype("datetime64[us]").astype("int64"))
    if isinstance(v, datetime.datetime):
        return ("t", pd.Timestamp(v).to_datetime64().astype("datetime64[us]").astype("int64"))
    if v is pd.NaT:
        return ("",)
    return ("v", str(v) if not isinstance(v, (int, bool)) else v)


def as_bag(frame: pd.DataFrame, columns=None) -> list:
    columns = columns or list(frame.columns)
    rows = []
    for rec in frame[columns].itertuples(index=False, name=None):
        rows.append(tuple(_cell(None if (not isinstance(x, (list,)) and not hasattr(x, "tolist") and pd.isna(x)) else x)
                          for x in rec))
    return rows


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = as_bag(actual), as_bag(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=repr), sorted(e, key=repr)
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            for cx, cy in zip(x, y):
                if cx[0] == "f" and cy[0] == "f" and abs(cx[1] - cy[1]) <= tol * max(1.0, abs(cy[1])):
                    continue
                assert cx == cy, f"row {i}: {x} != {y}"
