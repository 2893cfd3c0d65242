"""End-to-end jobs: write the layers, publish reports, copy layers, and run
the five stages (ingest, profile, silver, gold, expose) as one refresh.

Each stage writes its output and the next stage reads the written files, so
lineage is cut at every layer and a lost executor is recovered from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gradeline.operators import cleaning, modelling, quality, reports
from gradeline.plans.layers import Gold
from gradeline.session import job_path
from gradeline.sources import csv_layer
from gradeline.sources.tables import read_citations, table_path, write_and_reload, write_parquet

GOLD_TABLES = ("fact_inspections", "dim_restaurant", "dim_cuisine", "dim_date")
REPORTS = ("borough_summary", "cuisine_summary", "worst_restaurants", "rolling_trend", "cuisine_risk_top15")


def write_star_schema(silver_df: DataFrame, root: str, count: str | None = None):
    """Build the four Gold tables from one Silver table and write each below
    ``root``; return ``root``, or the rows written to table ``count``."""
    tables = {
        "fact_inspections": modelling.fact_inspections(silver_df),
        "dim_restaurant": modelling.dim_restaurant(modelling.recent_records(silver_df)),
        "dim_cuisine": modelling.dim_cuisine(silver_df),
        "dim_date": modelling.dim_date(silver_df),
    }
    for name, df in tables.items():
        write_parquet(df, f"{root}/{name}")
    # Parquet keeps row counts in its footers, so counting a written table is cheap.
    return root if count is None else silver_df.sparkSession.read.parquet(f"{root}/{count}").count()


def read_star_schema(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root}/{name}") for name in GOLD_TABLES}


def build_star_schema(spark: SparkSession, data_dir: str, job: str = "star_schema") -> str:
    """Write Silver, then the Gold tables from that written Silver; return the Gold root."""
    silver_df = write_and_reload(cleaning.build_silver(read_citations(spark, data_dir)),
                                 job_path(spark, job, data_dir, "silver"))
    return write_star_schema(silver_df, job_path(spark, job, data_dir, "gold"))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the four Gold tables from one Silver version; return the fact."""
    root = build_star_schema(spark, data_dir)
    return read_star_schema(spark, root)["fact_inspections"]


def report_tables(fact: DataFrame, restaurants: DataFrame) -> dict[str, DataFrame]:
    """The published reports over one Gold version, with their default settings."""
    visits = Gold(fact, restaurants).visits
    cuisines = reports.cuisine_summary(visits)
    return {
        "borough_summary": reports.borough_summary(visits),
        "cuisine_summary": cuisines,
        "worst_restaurants": reports.worst_restaurants(visits),
        "rolling_trend": reports.rolling_trend(reports.monthly_trend(fact)),
        "cuisine_risk_top15": reports.cuisine_risk_top(cuisines, 15),
    }


def publish_reports(fact: DataFrame, restaurants: DataFrame, root: str, count: bool = False) -> dict:
    """Write each report as one CSV file below ``root``; return their paths
    (or, with ``count``, the rows written to each)."""
    spark = fact.sparkSession
    out = {}
    for name, df in report_tables(fact, restaurants).items():
        path = csv_layer.write_report_csv(df, f"{root}/{name}.csv")
        out[name] = (spark.read.option("header", True).option("multiLine", True).csv(path).count()
                     if count else path)
    return out


def report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, publish the report CSV files, and return the borough summary."""
    gold = read_star_schema(spark, build_star_schema(spark, data_dir, job="report_publish"))
    publish_reports(gold["fact_inspections"], gold["dim_restaurant"], job_path(spark, "report_publish", data_dir, "reports"))
    return reports.borough_summary(Gold(gold["fact_inspections"], gold["dim_restaurant"]).visits)


def publish_layer(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a Parquet layer to a second storage root, replacing the target.

    The copy is a distributed read and write, so both roots end up holding
    the same rows, column names and types.
    """
    write_parquet(spark.read.parquet(source), target)
    return spark.read.parquet(target)


def layer_publish(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    """Build Silver, then copy it to a second root and return the copy."""
    source = job_path(spark, "layer_publish", data_dir, "silver")
    write_parquet(cleaning.build_silver(read_citations(spark, data_dir)), source)
    target_root = target_root or job_path(spark, "layer_publish", data_dir, "published")
    return publish_layer(spark, source, f"{target_root.rstrip('/')}/silver")


_STAGE_SCHEMA = StructType([
    StructField("stage", StringType(), False),
    StructField("status", StringType(), False),
    StructField("rows_written", LongType(), True),
])
STAGES = ("ingest", "profile", "silver", "gold", "expose")


@dataclass
class StageResult:
    stage: str
    status: str
    rows_written: int | None = None


class RefreshFailed(RuntimeError):
    """A refresh stage failed; ``report`` holds every stage's outcome."""

    def __init__(self, message: str, report: list[StageResult]):
        super().__init__(message)
        self.report = report


def run_refresh(spark: SparkSession, raw: DataFrame, root: str, raw_rows: int | None = None) -> list[StageResult]:
    """Run the five stages in order below ``root``; stop at the first failure.
    ``raw_rows``, when known, is the row count of ``raw``.

    ingest writes the raw CSV layer; profile writes the raw profile; silver
    cleans the raw layer into Parquet; gold writes the star schema; expose
    publishes the reports. Every stage reads what the previous one wrote and
    replaces its own outputs, so a rerun on the same input is identical.
    """
    raw_columns = list(raw.columns)
    paths = {
        "raw": f"{root}/raw/citations_csv", "parsed": f"{root}/raw/citations", "profile": f"{root}/profile/profile_metrics",
        "silver": f"{root}/silver/citations", "gold": f"{root}/gold", "reports": f"{root}/reports",
    }

    parsed: list[DataFrame] = []

    def read_raw() -> DataFrame:
        # The profile and Silver stages both read the raw layer: it is parsed once and stored.
        if not parsed:
            text = csv_layer.read_raw_csv(spark, paths["raw"], raw_columns)
            parsed.append(write_and_reload(csv_layer.restore_types(text, raw.schema), paths["parsed"]))
        return parsed[0]

    def ingest() -> int:
        csv_layer.write_raw_csv(raw, paths["raw"])
        # The writer keeps every row, so the source's row count is the count written.
        return raw_rows if raw_rows is not None else raw.count()

    def profile() -> int:
        metrics = quality.raw_profile(read_raw())
        metrics.coalesce(1).write.mode("overwrite").option("header", True).csv(paths["profile"])
        return spark.read.option("header", True).csv(paths["profile"]).count()

    def gold() -> int:
        return write_star_schema(spark.read.parquet(paths["silver"]), paths["gold"], count="fact_inspections")

    def expose() -> int:
        tables = read_star_schema(spark, paths["gold"])
        counts = publish_reports(tables["fact_inspections"], tables["dim_restaurant"], paths["reports"], count=True)
        return sum(counts[n] for n in ("borough_summary", "cuisine_summary", "worst_restaurants"))

    def silver() -> int:
        write_parquet(cleaning.build_silver(read_raw()), paths["silver"])
        return spark.read.parquet(paths["silver"]).count()

    steps = dict(zip(STAGES, (ingest, profile, silver, gold, expose)))
    results: list[StageResult] = []
    failed: tuple[str, Exception] | None = None
    for name, step in steps.items():
        if failed is not None:
            results.append(StageResult(name, "skipped"))
            continue
        try:
            results.append(StageResult(name, "succeeded", step()))
        except Exception as exc:
            failed = (name, exc)
            results.append(StageResult(name, "failed"))
    if failed is not None:
        raise RefreshFailed(f"refresh failed at stage {failed[0]}: {failed[1]}", results) from failed[1]
    return results


def daily_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five stages end to end on the current snapshot and report each."""
    root = job_path(spark, "daily_full_refresh", data_dir)
    try:
        # Parquet footers give the source row count without reading the rows.
        rows = spark.read.parquet(table_path(data_dir, "citations")).count()
        results = run_refresh(spark, read_citations(spark, data_dir), root, raw_rows=rows)
    except RefreshFailed as failure:
        _stage_table(spark, failure.report).coalesce(1).write.mode("overwrite").parquet(f"{root}/stage_report")
        raise
    report = _stage_table(spark, results)
    report.coalesce(1).write.mode("overwrite").parquet(f"{root}/stage_report")
    return spark.read.parquet(f"{root}/stage_report")


def _stage_table(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    rows = [(r.stage, r.status, r.rows_written) for r in results]
    return spark.createDataFrame(rows, _STAGE_SCHEMA)

