"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("txn_lines", "csv_drops", "score_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        # DuckDB hands dates to pandas as midnight timestamps.
        v = pd.Timestamp(v)
    return v


def frames_equal(got: pd.DataFrame, exp: pd.DataFrame, keys: list[str] | None = None, rel: float = 1e-9,
                 abs_tol: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when equal), rows matched by ``keys``."""
    problems = []
    if list(got.columns) != list(exp.columns):
        return [f"columns differ: {list(got.columns)} vs {list(exp.columns)}"]
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
        return problems
    cols = keys or list(got.columns)
    g = got.sort_values(cols, na_position="first").reset_index(drop=True)
    e = exp.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), e[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                if a is not None or b is not None:
                    problems.append(f"{c}[{i}]: {a!r} vs {b!r}")
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{c}[{i}]: {a!r} vs {b!r}")
            elif a != b:
                problems.append(f"{c}[{i}]: {a!r} vs {b!r}")
            if len(problems) > 10:
                return problems
    return problems
