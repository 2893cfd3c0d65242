"""Silver jobs: the cleaned, deduplicated citation table and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeline.operators.cleaning import (
    BOROUGH_UNKNOWN_TOKENS,
    NAME_NULL_TOKENS,
    SILVER_COLUMNS,
    UNKNOWN_BOROUGH,
    ZIPCODE_NULL_TOKENS,
)
from gradeline.plans import duckdb_sql as q
from gradeline.plans.layers import silver
from gradeline.session import job_path
from gradeline.sources.tables import write_and_reload

_TEXT_COLUMNS = [c for c in SILVER_COLUMNS if c not in ("row_id", "location")]
_VALUE_COLUMNS = [c for c in SILVER_COLUMNS if c != "row_id"]


def cleaned_select(columns=SILVER_COLUMNS) -> str:
    """DuckDB select list applying the value rules to ``columns`` (NA tokens
    already nulled); columns without a rule pass through."""
    rules = {
        "dba": q.null_if_in(q.strip("dba"), NAME_NULL_TOKENS),
        "cuisine_description": q.null_if_in(q.strip("cuisine_description"), NAME_NULL_TOKENS),
        "zipcode": q.null_if_in(q.strip("zipcode"), ZIPCODE_NULL_TOKENS),
        "boro": (f"CASE WHEN upper({q.strip('boro')}) IS NULL OR upper({q.strip('boro')}) IN "
                 f"({q.sql_list(BOROUGH_UNKNOWN_TOKENS)}) THEN '{UNKNOWN_BOROUGH}' ELSE upper({q.strip('boro')}) END"),
        "inspection_date": (f"CASE WHEN CAST({q.timestamp('inspection_date')} AS DATE) <> DATE '1900-01-01' "
                            f"THEN {q.timestamp('inspection_date')} END"),
        "grade_date": q.timestamp("grade_date"),
        "record_date": q.timestamp("record_date"),
        "score": q.integral("score"),
        "critical_flag": q.title_words(q.strip("critical_flag")),
    }
    return ", ".join(f"{rules.get(c, c)} AS {c}" for c in columns)


def na_select(columns, nested=("location",)) -> str:
    """DuckDB select list nulling NA tokens in the text ``columns``."""
    return ", ".join(c if c in nested else f"{q.na(c)} AS {c}" for c in columns)


# DuckDB CTEs: na (NA tokens nulled), cleaned (value rules), silver (deduplicated).
SILVER_CTES = (
    "na AS (SELECT row_id, "
    + ", ".join(f"{q.na(c)} AS {c}" for c in _TEXT_COLUMNS)
    + ", location FROM citations), "
    + f"cleaned AS (SELECT {cleaned_select()} FROM na), "
    + "silver AS (SELECT min(row_id) AS row_id, " + ", ".join(_VALUE_COLUMNS)
    + " FROM cleaned GROUP BY " + ", ".join(_VALUE_COLUMNS) + ")"
)

SILVER_BUILD_SQL = f"WITH {SILVER_CTES} SELECT {', '.join(SILVER_COLUMNS)} FROM silver"


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw citations, write Silver as Parquet
    (replacing the previous version) and return the written table."""
    return write_and_reload(silver(spark, data_dir), job_path(spark, "silver_build", data_dir, "citations"))
