"""Comparing a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = (
    "condition_occurrence",
    "procedure_occurrence",
    "cb_search_person",
    "ancestry_preds",
    "concept",
    "concept_ancestor",
    "concept_relationship",
    "phenotype_sheet",
    "phenotype_jsonl",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([list(r) for r in rows], columns=cols) if rows else pd.DataFrame(columns=cols)
    return cols, rows_of(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    data = rel.fetchall()
    pdf = pd.DataFrame([list(r) for r in data], columns=cols) if data else pd.DataFrame(columns=cols)
    return cols, rows_of(pdf)


def same_value(a, b) -> bool:
    """Equal, or two numbers that only rounding to nine places sets apart."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.1e-9)


def assert_same(df, con, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert len(a) == len(b) and all(map(same_value, a, b)), (a, b)
