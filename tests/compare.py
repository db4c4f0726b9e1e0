"""Row comparison of a Spark result with a DuckDB result."""

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(root: str):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, np.ndarray):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def close(a, b, rel=1e-9, abs_tol=0.0) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(rel * max(1.0, abs(a), abs(b)), abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame):
    return sorted((tuple(norm(v) for v in r) for r in df.astype(object).itertuples(index=False)),
                  key=repr)


def mismatches(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel=1e-9, abs_tol=None):
    """Rows that differ after sorting both sides; row counts must agree.
    ``abs_tol`` maps a column name to an absolute tolerance for it."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    tol = [(abs_tol or {}).get(c, 0.0) for c in spark_pdf.columns]
    a, b = rows_of(spark_pdf), rows_of(duck_pdf)
    assert len(a) == len(b), (len(a), len(b))
    return [(x, y) for x, y in zip(a, b)
            if not all(close(u, v, rel, t) for u, v, t in zip(x, y, tol))]
