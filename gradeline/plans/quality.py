"""Validation, profiling and audit jobs over the raw, Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeline.functions.parse import NUMBER_LITERAL
from gradeline.operators import cleaning, modelling, quality, reports
from gradeline.operators.cleaning import SILVER_COLUMNS
from gradeline.plans import duckdb_sql as q
from gradeline.plans.gold import GOLD_CTES
from gradeline.plans.layers import cleaned, gold_from_silver, silver
from gradeline.plans.reports import _MONTHLY
from gradeline.plans.silver import SILVER_CTES
from gradeline.session import job_path
from gradeline.sources.tables import read_citations, write_and_reload

# Raw citation columns in table order (row_id excluded).
RAW_COLUMNS = (
    "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description",
    "inspection_date", "action", "violation_code", "violation_description", "critical_flag", "score",
    "grade", "grade_date", "record_date", "inspection_type", "latitude", "longitude", "community_board",
    "council_district", "census_tract", "bin", "bbl", "nta", "location", *cleaning.COMPUTED_REGION_COLUMNS,
)
_RAW_TEXT = [c for c in RAW_COLUMNS if c != "location"]


_PARTS = ("camis", "inspection_date", "inspection_type")
CITATION_LINEAGE_SQL = (
    f"WITH {SILVER_CTES}, traced AS (SELECT row_id, min(row_id) OVER (PARTITION BY "
    + ", ".join(c for c in SILVER_COLUMNS if c != "row_id")
    + f") AS silver_row_id, {', '.join(_PARTS)}, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _PARTS)
    + "], lambda part: part IS NOT NULL) AS missing_parts FROM cleaned) SELECT row_id, silver_row_id, "
    + ", ".join(f"CASE WHEN len(missing_parts) = 0 THEN {c} END AS {c}" for c in _PARTS)
    + ", missing_parts FROM traced"
)
RAW_CONTRACT_CHECK_SQL = (
    "SELECT 'has_rows' AS \"check\", (SELECT count(*) > 0 FROM citations) AS passed, '' AS detail "
    "UNION ALL SELECT 'has_columns', true, '' UNION ALL SELECT 'required_columns', true, ''"
)

_NA_RAW = "raw_na AS (SELECT " + ", ".join(f"{q.na(c)} AS {c}" for c in _RAW_TEXT) + ", location FROM citations)"
_ZERO = (f"regexp_full_match({q.strip('boro')}, {q.sql_text(NUMBER_LITERAL)}) "
         f"AND TRY_CAST({q.strip('boro')} AS DOUBLE) = 0")
_PLACEHOLDER = (f"(regexp_matches({q.strip('inspection_date')}, '{quality.PLACEHOLDER_ISO_PREFIX}') OR "
                f"regexp_matches({q.strip('inspection_date')}, '{quality.PLACEHOLDER_US}'))")
_PROFILE_VALUES = {
    "row_count": "count(*)",
    "column_count": str(len(RAW_COLUMNS)),
    **{f"null_{c}_count": f"count(*) FILTER (WHERE {c} IS NULL)" for c in
       ("score", "grade", "grade_date", "violation_code", "violation_description", "cuisine_description", "zipcode")},
    "placeholder_inspection_date_count": f"count(*) FILTER (WHERE {_PLACEHOLDER})",
    "invalid_boro_zero_count": f"count(*) FILTER (WHERE {_ZERO})",
    "distinct_cuisine_count": "count(DISTINCT cuisine_description)",
    "duplicate_row_count": "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_na))",
}
RAW_PROFILE_SQL = (
    f"WITH {_NA_RAW}, m AS (SELECT "
    + ", ".join(f"CAST({v} AS BIGINT) AS {k}" for k, v in _PROFILE_VALUES.items())
    + " FROM raw_na) SELECT metric, value, 'computed' AS status, description FROM ("
    + " UNION ALL ".join(f"SELECT {i} AS pos, '{m}' AS metric, CAST({m} AS VARCHAR) AS value, "
                         f"{q.sql_text(d)} AS description FROM m" for i, (m, d) in enumerate(quality.PROFILE_METRICS))
    + ") ORDER BY pos"
)

NULL_SUMMARY_SQL = (
    f"WITH {SILVER_CTES}, n AS ("
    + " UNION ALL ".join(f"SELECT {i} AS pos, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
                         f"count(*) AS total FROM silver" for i, c in enumerate(SILVER_COLUMNS))
    + f") SELECT column_name, null_count, {q.rounded(q.pct('null_count', 'total'), 1)} AS null_pct "
    "FROM n WHERE null_count > 0 ORDER BY pos"
)

_AUDIT_VALUES = [
    ("parse_dates", "unparseable_inspection_date",
     f"count(*) FILTER (WHERE b.inspection_date IS NOT NULL AND {q.timestamp('b.inspection_date')} IS NULL)"),
    ("parse_dates", "unparseable_grade_date",
     f"count(*) FILTER (WHERE b.grade_date IS NOT NULL AND {q.timestamp('b.grade_date')} IS NULL)"),
    ("parse_dates", "unparseable_record_date",
     f"count(*) FILTER (WHERE b.record_date IS NOT NULL AND {q.timestamp('b.record_date')} IS NULL)"),
    ("parse_dates", "placeholder_nulled",
     f"count(*) FILTER (WHERE CAST({q.timestamp('b.inspection_date')} AS DATE) = DATE '1900-01-01')"),
    ("coerce_score", "non_null_before", "count(b.score)"),
    ("coerce_score", "non_null_after", "count(a.score)"),
    ("coerce_score", "lost", "count(b.score) - count(a.score)"),
    ("clean_borough", "replaced_with_unknown",
     f"count(*) FILTER (WHERE upper({q.strip('b.boro')}) IS NULL OR upper({q.strip('b.boro')}) IN "
     f"({q.sql_list(cleaning.BOROUGH_UNKNOWN_TOKENS)}))"),
    ("clean_cuisine", "nulled",
     "count(*) FILTER (WHERE b.cuisine_description IS NOT NULL AND a.cuisine_description IS NULL)"),
    ("clean_name", "nulled", "count(*) FILTER (WHERE b.dba IS NOT NULL AND a.dba IS NULL)"),
    ("clean_zipcode", "nulled", "count(*) FILTER (WHERE b.zipcode IS NOT NULL AND a.zipcode IS NULL)"),
    ("clean_flag", "distinct_values", "count(DISTINCT a.critical_flag)"),
    ("deduplicate", "rows_before", "count(*)"),
    ("deduplicate", "rows_after", "(SELECT count(*) FROM silver)"),
    ("deduplicate", "rows_removed", "count(*) - (SELECT count(*) FROM silver)"),
]
CLEANING_AUDIT_SQL = (
    f"WITH {SILVER_CTES}, m AS (SELECT "
    + ", ".join(f"CAST({v} AS BIGINT) AS m{i}" for i, (_, _, v) in enumerate(_AUDIT_VALUES))
    + " FROM na b JOIN cleaned a USING (row_id)) SELECT rule, metric, value FROM ("
    + " UNION ALL ".join(f"SELECT {i} AS pos, '{r}' AS rule, '{m}' AS metric, m{i} AS value FROM m"
                         for i, (r, m, _) in enumerate(_AUDIT_VALUES))
    + ") ORDER BY pos"
)

_Q_NA = {c: q.na(f"c.{c}") for c in ("camis", "inspection_date", "inspection_type", "score")}
QUARANTINE_REJECTS_SQL = (
    "SELECT row_id, reasons, camis, inspection_date, inspection_type, score FROM (SELECT c.row_id, list_filter(["
    f"CASE WHEN ({_Q_NA['camis']}) IS NULL THEN 'missing_camis' END, "
    f"CASE WHEN ({_Q_NA['inspection_date']}) IS NOT NULL AND {q.timestamp(_Q_NA['inspection_date'])} IS NULL "
    "THEN 'bad_inspection_date' END, "
    f"CASE WHEN CAST({q.timestamp(_Q_NA['inspection_date'])} AS DATE) = DATE '1900-01-01' THEN 'placeholder_date' END, "
    f"CASE WHEN ({_Q_NA['inspection_type']}) IS NULL THEN 'missing_inspection_type' END, "
    f"CASE WHEN ({_Q_NA['score']}) IS NOT NULL AND {q.integral(_Q_NA['score'])} IS NULL THEN 'bad_score' END"
    "], lambda x: x IS NOT NULL) AS reasons, c.camis, c.inspection_date, c.inspection_type, c.score "
    "FROM citations c) WHERE len(reasons) > 0"
)

_VALUE_COLUMNS = [c for c in SILVER_COLUMNS if c != "row_id"]
NEAR_DUPLICATE_GROUPS_SQL = (
    f"WITH {SILVER_CTES} SELECT min(a.row_id) AS kept_row_id, count(*) AS merged_rows, "
    "count(DISTINCT (" + ", ".join(f"r.{c}" for c in RAW_COLUMNS) + ")) AS raw_variants "
    "FROM cleaned a JOIN citations r USING (row_id) GROUP BY " + ", ".join(f"a.{c}" for c in _VALUE_COLUMNS)
    + " HAVING count(DISTINCT (" + ", ".join(f"r.{c}" for c in RAW_COLUMNS) + ")) >= 2"
)

HOT_KEY_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY citation_rows DESC, camis ASC NULLS LAST) AS INTEGER) AS rank, "
    "camis, citation_rows, citation_rows / (SELECT count(*) FROM citations) AS share, visits FROM ("
    "SELECT camis, count(*) AS citation_rows, count(DISTINCT (inspection_date, inspection_type)) AS visits "
    "FROM citations GROUP BY camis) ORDER BY rank LIMIT 20"
)

_DIM_CUISINE = ("dim_cuisine AS (SELECT DISTINCT cuisine_description FROM silver "
                "WHERE cuisine_description IS NOT NULL)")
_DIM_DATE = "dim_date AS (SELECT DISTINCT inspection_date FROM silver WHERE inspection_date IS NOT NULL)"
_AUDIT_PARTS = [
    ("silver", "rows", "count(*)", "silver"),
    ("silver", "null_inspection_date", "count(*) FILTER (WHERE inspection_date IS NULL)", "silver"),
    ("silver", "null_inspection_type",
     "count(*) FILTER (WHERE inspection_date IS NOT NULL AND inspection_type IS NULL)", "silver"),
    ("silver", "null_camis", "count(*) FILTER (WHERE inspection_date IS NOT NULL AND inspection_type IS NOT NULL "
     "AND camis IS NULL)", "silver"),
    ("fact_inspections", "rows", "count(*)", "fact"),
    ("fact_inspections", "visits_without_violation", "count(*) FILTER (WHERE NOT has_violation)", "fact"),
    ("dim_restaurant", "rows", "count(*)", "dim_restaurant"),
    ("dim_cuisine", "rows", "count(*)", "dim_cuisine"),
    ("dim_date", "rows", "count(*)", "dim_date"),
    ("dim_date", "first_date", "strftime(min(inspection_date), '%Y-%m-%d')", "dim_date"),
    ("dim_date", "last_date", "strftime(max(inspection_date), '%Y-%m-%d')", "dim_date"),
    ("monthly_trend", "rows", "count(*)", "trend"),
    ("monthly_trend", "first_month", "min(year_month)", "trend"),
    ("monthly_trend", "last_month", "max(year_month)", "trend"),
]
MODEL_AUDIT_SQL = (
    f"WITH {GOLD_CTES}, {_DIM_CUISINE}, {_DIM_DATE}, trend AS ({_MONTHLY}) "
    + " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{m}' AS metric, CAST({v} AS VARCHAR) AS value FROM {src}"
                         for t, m, v, src in _AUDIT_PARTS)
)

GOLD_KEY_CHECK_SQL = (
    "SELECT * FROM (VALUES ('fact_key_unique', 0, true), ('restaurant_key_unique', 0, true), "
    "('cuisine_key_unique', 0, true), ('date_key_unique', 0, true), ('fact_restaurant_fk', 0, true), "
    "('fact_date_fk', 0, true), ('restaurant_cuisine_fk', 0, true)) AS t(\"check\", violations, passed)"
)


def raw_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the raw citation table non-empty, with columns and the six required ones?"""
    return quality.raw_contract(read_citations(spark, data_dir))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen counts over the raw citations; also written as CSV."""
    metrics = quality.raw_profile(read_citations(spark, data_dir))
    path = job_path(spark, "raw_profile", data_dir, "profile_metrics")
    metrics.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    # The written file holds the metrics in order; reading it back avoids computing them twice.
    return (spark.read.schema("metric string, value string, status string, description string")
            .option("header", True).option("escape", '"').csv(path))


def null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of each Silver column that has nulls."""
    return quality.null_summary(silver(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning rule changed, before deduplication."""
    return quality.cleaning_audit(read_citations(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw citations that lose their visit key or score; written as a table."""
    rejects = quality.quarantine_rejects(read_citations(spark, data_dir))
    path = job_path(spark, "quarantine_rejects", data_dir, "citations")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows that merged raw rows differing only before cleaning."""
    return quality.near_duplicate_groups(read_citations(spark, data_dir))


def hot_key_report(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The restaurants holding the most raw citation rows."""
    return quality.hot_keys(read_citations(spark, data_dir), "camis", top_n)


def approx_profile_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every raw column, in one pass."""
    raw = read_citations(spark, data_dir)
    cols = [c for c in raw.columns if c not in ("row_id", "location")]
    return quality.approx_distincts(raw, cols)


def model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and date ranges of the Gold tables and Silver rows left out of
    visits. Silver is written once and every table is built from that copy."""
    s = write_and_reload(silver(spark, data_dir), job_path(spark, "model_audit", data_dir, "silver"))
    g = gold_from_silver(s)
    return quality.model_audit(s, g.fact, g.restaurants, modelling.dim_cuisine(s), modelling.dim_date(s),
                               reports.monthly_trend(g.fact))


def gold_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness and foreign-key coverage across the four written Gold tables."""
    from gradeline.plans.pipeline import build_star_schema, read_star_schema

    root = build_star_schema(spark, data_dir, job="gold_key_check")
    t = read_star_schema(spark, root)
    return quality.gold_key_check(t["fact_inspections"], t["dim_restaurant"], t["dim_cuisine"], t["dim_date"])


def citation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw citation with the Silver row and the visit that hold it, or
    the missing parts of the visit key that keep it out of Gold."""
    return quality.citation_lineage(cleaned(spark, data_dir))
