"""Helpers to compare a Spark result with DuckDB SQL over the same parquet folder."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return normalise([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def sql_rows(folder: str, sql: str, columns=None):
    con = duck(folder)
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        data = [tuple(r[i] for i in idx) for r in data]
    return normalise(data)


def assert_same(spark_df, folder: str, sql: str, columns=None, rel_tol: float = 1e-6):
    got = spark_rows(spark_df, columns)
    want = sql_rows(folder, sql, columns or spark_df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
