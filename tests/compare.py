"""Comparing a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("country_days", "feed_lines", "locations", "watch_lists")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if v is pd.NaT:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    pdf = pd.DataFrame([tuple(r) for r in df.collect()], columns=cols)
    return cols, rows_of(pdf, cols)


def assert_same(df, sql: str, tables_dir: str) -> int:
    """Asserts the Spark DataFrame and the SQL give the same multiset of rows."""
    cols, got = spark_rows(df)
    expected_pdf = run_sql(tables_dir, sql)
    assert list(expected_pdf.columns) == cols, (list(expected_pdf.columns), cols)
    want = rows_of(expected_pdf, cols)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
    return len(got)
