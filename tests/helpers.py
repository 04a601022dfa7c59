"""Shared test utilities: DuckDB over the same parquet tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

DOMAIN_TABLES = ("test", "student", "question", "choice", "test_assignment", "answer", "session_log",
                 "user_session_log", "visit_messages")


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in DOMAIN_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm_value(x):
    if x is None:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        return round(x, 6)
    if isinstance(x, dt.datetime) and not isinstance(x, pd.Timestamp):
        return x.replace(tzinfo=None) if x.tzinfo is None else x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(x, dt.date) and not isinstance(x, dt.datetime):
        return dt.datetime(x.year, x.month, x.day)
    if isinstance(x, pd.Timestamp):
        if x is pd.NaT:
            return None
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.to_pydatetime()
    if hasattr(x, "item") and not isinstance(x, (list, tuple)):
        try:
            return _norm_value(x.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(x, (list, tuple)) or hasattr(x, "tolist"):
        return tuple(_norm_value(y) for y in (x.tolist() if hasattr(x, "tolist") else x))
    return x


def normalise(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) if not (isinstance(v, float) and math.isnan(v)) else None
                          for v in rec))
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return list(pdf.columns), normalise(pdf, list(pdf.columns))


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    pdf = con.execute(sql).fetchdf()
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return normalise(pdf, columns)


def assert_same(df, con, sql: str):
    columns, got = spark_rows(df)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != duckdb {w}"
