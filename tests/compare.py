"""Helpers that compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("citations", "feed_pages", "export_chunks")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, data_dir: str, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in s_rows]
        b = [tuple(_norm(v) for v in r) for r in d_rows]
    else:
        a, b = normalised(s_rows), normalised(d_rows)
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark  {x}\n duckdb {y}"
