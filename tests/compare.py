"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("patient", "guest", "registration", "visit", "chief_complaint", "visit_note",
          "diagnosis", "observation", "charge_order", "lab_result", "imaging_result",
          "medication", "setting_parameter", "supplier", "part", "events")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, comparable form of nested Spark or DuckDB values."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 9))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return Counter(norm(r) for r in df.collect())


def duck_rows(con, sql):
    return Counter(norm(r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, label=""):
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())}\n"
                             f"only in Spark: {extra}\nonly in SQL: {missing}")
