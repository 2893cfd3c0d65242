"""Jobs over the CSV forms of the data: the CSV download chunks, Silver
built from them, and the CSV raw layer round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.functions import na_to_null
from gradeline.operators import cleaning, quality
from gradeline.plans import duckdb_sql as q
from gradeline.plans.quality import RAW_COLUMNS
from gradeline.session import job_path
from gradeline.sources import csv_layer, export_csv
from gradeline.sources.tables import read_citations, read_table, write_and_reload

_RAW_TEXT = [c for c in RAW_COLUMNS if c != "location"]
RAW_CSV_ROUNDTRIP_SQL = (
    "SELECT row_id, " + ", ".join(f"{q.na(c)} AS {c}" if c != "location" else
                                  "CAST(to_json(location) AS VARCHAR) AS location" for c in RAW_COLUMNS)
    + " FROM citations"
)


def export_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV download chunks into one all-text raw table."""
    return export_csv.parse_export_chunks(read_table(spark, data_dir, "export_chunks"))


def silver_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, deduplicated Silver table built from the CSV download; written.

    (file_name, line_no) takes the place of row_id: of rows equal in every
    other column, the one from the smallest file name and line is kept.
    """
    rows = export_csv.parse_export_chunks(read_table(spark, data_dir, "export_chunks"))
    cleaned = cleaning.apply_value_rules(rows)
    kept = cleaning.deduplicate(cleaned, ("file_name", "line_no"))
    return write_and_reload(kept, job_path(spark, "silver_from_export", data_dir, "silver"))


def raw_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw citations as the CSV raw layer and read them back as text.

    Values come back byte for byte, except NA-token values (null), row_id
    (a bigint again) and location (JSON text of the point).
    """
    raw = read_citations(spark, data_dir)
    path = csv_layer.write_raw_csv(raw, job_path(spark, "raw_csv_roundtrip", data_dir, "citations_csv"))
    text = csv_layer.read_raw_csv(spark, path, raw.columns)
    return text.select([F.col(c).cast("bigint").alias(c) if c == "row_id" else na_to_null(F.col(c)).alias(c)
                        for c in raw.columns])


def typed_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CSV raw layer with each column's type inferred from all its values."""
    raw = read_citations(spark, data_dir).drop("row_id")
    path = csv_layer.write_raw_csv(raw, job_path(spark, "typed_csv_profile", data_dir, "citations_csv"))
    return quality.typed_profile(csv_layer.read_raw_csv_inferred(spark, path, raw.columns))
