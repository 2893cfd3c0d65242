"""Approximate jobs stay within their error bounds of the exact answers."""

import math

import duckdb
import pytest

from gradeline.plans import quality
from gradeline.plans.quality import RAW_COLUMNS


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW citations AS SELECT * FROM '{data_dir}/citations.parquet'")
    return con.sql(sql).fetchall()


def test_profile_distincts(spark, odd_dir):
    cols = [c for c in RAW_COLUMNS if c != "location"]
    exact = _duck(odd_dir, "SELECT " + ", ".join(f"count(DISTINCT {c})" for c in cols) + " FROM citations")[0]
    got = {r.column_name: r.approx_distinct for r in quality.approx_profile_distincts(spark, odd_dir).collect()}
    assert len(got) == 30
    for c, e in zip(cols, exact):
        assert abs(got[c] - e) <= 0.05 * e, c
