"""Jobs over the daily incremental feed: page audit, ingest (plain and
resumable), feed-quality reports, and the merge into Silver and Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.operators import merge, modelling, reports
from gradeline.operators.cleaning import SILVER_COLUMNS
from gradeline.operators.hashes import split_by_keys
from gradeline.operators.modelling import RESTAURANT_ATTRIBUTES
from gradeline.plans import duckdb_sql as q
from gradeline.plans.layers import Gold, silver
from gradeline.plans.reports import _MIX
from gradeline.plans.silver import SILVER_CTES, cleaned_select, na_select
from gradeline.session import job_path
from gradeline.sources import feed
from gradeline.sources.tables import WorkTables, path_exists, read_table, write_and_reload, write_parquet

_FIELDS = feed.FEED_FIELDS
_TEXT_FIELDS = [f for f in _FIELDS if f != "location"]
_KIND = ("CASE WHEN status <> 200 THEN 'http_error' WHEN NOT json_valid(body) THEN 'invalid_json' "
         "WHEN json_type(body) <> 'ARRAY' THEN 'not_array' ELSE 'valid' END")
_LOCATION = ("CASE WHEN json_type(elem, '$.location') = 'OBJECT' THEN {'type': json_extract_string(elem, "
             "'$.location.type'), 'coordinates': CAST(json_extract(elem, '$.location.coordinates') AS DOUBLE[])} END")
# DuckDB CTEs: fetches (classified), usable (first valid fetch per page), records (one row per object).
FEED_CTES = (
    f"fetches AS (SELECT *, {_KIND} AS kind FROM feed_pages), "
    "usable AS (SELECT * FROM fetches WHERE kind = 'valid' QUALIFY row_number() OVER "
    "(PARTITION BY increment_date, request_offset ORDER BY fetched_at, page_id) = 1), "
    "elems AS (SELECT increment_date, request_offset, CAST(pos AS INTEGER) AS record_pos, "
    "json_extract(body, '$[' || pos || ']') AS elem FROM (SELECT *, unnest(range(CAST(json_array_length(body) "
    "AS BIGINT))) AS pos FROM usable)), "
    "objects AS (SELECT * FROM elems WHERE json_type(elem) = 'OBJECT'), "
    "records AS (SELECT increment_date, request_offset, record_pos, "
    + ", ".join(f"json_extract_string(elem, '$.{c}') AS {c}" for c in _TEXT_FIELDS)
    + f", {_LOCATION} AS location FROM objects)"
)
_FEED_CLEAN_CTES = (
    FEED_CTES + ", feed_na AS (SELECT increment_date, request_offset, record_pos, " + na_select(_FIELDS)
    + " FROM records), feed_clean AS (SELECT increment_date, request_offset, record_pos, "
    + cleaned_select(_FIELDS) + " FROM feed_na)"
)

FEED_PAGE_AUDIT_SQL = (
    f"WITH {FEED_CTES}, ranked AS (SELECT *, row_number() OVER (PARTITION BY increment_date, request_offset, kind "
    "ORDER BY fetched_at, page_id) AS rk FROM fetches), o AS (SELECT *, CASE WHEN kind = 'valid' AND rk = 1 THEN "
    "'used' WHEN kind = 'valid' THEN 'repeat' ELSE kind END AS outcome FROM ranked) "
    "SELECT page_id, increment_date, request_offset, outcome, CASE WHEN kind = 'valid' THEN "
    "CAST(json_array_length(body) AS INTEGER) END AS record_count, CASE WHEN outcome = 'used' THEN "
    "json_array_length(body) < page_size END AS short_page FROM o"
)
FEED_INGEST_SQL = f"WITH {FEED_CTES} SELECT * FROM records"
SCHEMA_DRIFT_REPORT_SQL = (
    f"WITH {FEED_CTES}, k AS (SELECT DISTINCT increment_date, request_offset, record_pos, unnest(json_keys(elem)) "
    "AS key_name FROM objects), seen AS (SELECT key_name, count(*) AS n FROM k GROUP BY key_name), "
    f"wanted AS (SELECT unnest([{q.sql_list(_FIELDS)}]) AS key_name) SELECT key_name, "
    "CAST(coalesce(n, 0) AS BIGINT) AS records_with_key, CAST((SELECT count(*) FROM objects) - coalesce(n, 0) AS BIGINT) "
    "AS records_without_key, CASE WHEN w.key_name IS NOT NULL THEN 'expected' ELSE 'unexpected' END AS status "
    "FROM wanted w FULL OUTER JOIN seen s USING (key_name)"
)
LATE_ARRIVAL_REPORT_SQL = (
    f"WITH {_FEED_CLEAN_CTES}, l AS (SELECT increment_date, CASE WHEN inspection_date IS NOT NULL THEN "
    "date_diff('day', CAST(inspection_date AS DATE), increment_date) END AS late FROM feed_clean) "
    "SELECT increment_date, count(*) AS records, count(late) AS dated_records, "
    "count(*) FILTER (WHERE late > 28) AS late_records, CAST(max(late) AS INTEGER) AS max_lateness_days "
    "FROM l GROUP BY increment_date"
)
_KEY = ", ".join(merge.CITATION_KEY)
_ORDER = "(increment_date, request_offset, record_pos)"
FEED_CORRECTIONS_LOG_SQL = (
    f"WITH {_FEED_CLEAN_CTES} SELECT {_KEY}, count(*) AS deliveries, "
    "count(DISTINCT score) + max(CASE WHEN score IS NULL THEN 1 ELSE 0 END) AS distinct_scores, "
    f"arg_min(score, {_ORDER}) AS first_score, arg_max(score, {_ORDER}) AS last_score, "
    f"max(increment_date) AS last_increment_date FROM feed_clean GROUP BY {_KEY} "
    "HAVING count(*) > 1 AND count(DISTINCT score) + max(CASE WHEN score IS NULL THEN 1 ELSE 0 END) > 1"
)
_VALUE_COLUMNS = [c for c in SILVER_COLUMNS if c != "row_id"]
_NULL_SAFE = " AND ".join(f"s.{k} IS NOT DISTINCT FROM b.{k}" for k in merge.CITATION_KEY)
MERGED_CTES = (
    f"{SILVER_CTES}, {_FEED_CLEAN_CTES}, "
    f"best AS (SELECT * FROM feed_clean QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY "
    "record_date IS NOT NULL DESC, record_date DESC, increment_date DESC, request_offset DESC, record_pos DESC) = 1), "
    f"merged AS (SELECT s.*, 'snapshot' AS source, CAST(NULL AS DATE) AS increment_date, "
    "CAST(NULL AS BIGINT) AS request_offset, CAST(NULL AS INTEGER) AS record_pos FROM silver s "
    f"WHERE NOT EXISTS (SELECT 1 FROM best b WHERE {_NULL_SAFE}) UNION ALL SELECT CAST(NULL AS BIGINT) AS row_id, "
    + ", ".join(_VALUE_COLUMNS) + ", 'feed' AS source, increment_date, request_offset, record_pos FROM best)"
)
SILVER_UPSERT_FROM_FEED_SQL = f"WITH {MERGED_CTES} SELECT * FROM merged"
_MERGED_ORDER = ("(source = 'feed', coalesce(row_id, 0), coalesce(increment_date, DATE '0001-01-01'), "
                 "coalesce(request_offset, 0), coalesce(record_pos, 0))")
_MERGED_RECENCY = ("(record_date IS NOT NULL, coalesce(record_date, TIMESTAMP '0001-01-01'), "
                   "-(CASE WHEN source = 'feed' THEN 1 ELSE 0 END), -coalesce(row_id, 0), "
                   "-coalesce(epoch_ms(increment_date), 0), -coalesce(request_offset, 0), -coalesce(record_pos, 0))")
REFRESHED_GOLD_CTES = (
    MERGED_CTES
    + ", rfact AS (SELECT camis, inspection_date, inspection_type, "
    + ", ".join(f"arg_min({c}, {_MERGED_ORDER}) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                for c in ("action", "score", "grade", "grade_date"))
    + ", count(violation_code) AS violation_count, count(*) FILTER (WHERE critical_flag = 'Critical') "
    "AS critical_violation_count, count(violation_code) > 0 AS has_violation FROM merged WHERE camis IS NOT NULL "
    "AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL GROUP BY camis, inspection_date, inspection_type)"
    + ", rdim AS (SELECT camis, "
    + ", ".join(f"arg_max({a}, {_MERGED_RECENCY}) FILTER (WHERE {a} IS NOT NULL) AS {a}" for a in RESTAURANT_ATTRIBUTES)
    + " FROM merged WHERE camis IS NOT NULL GROUP BY camis)"
    + ", rvisits AS (SELECT f.*, d.dba, d.boro, d.cuisine_description FROM rfact f LEFT JOIN rdim d USING (camis))"
)
GOLD_REFRESH_AFTER_MERGE_SQL = f"WITH {REFRESHED_GOLD_CTES} SELECT * FROM rfact"
_OUTCOMES = (*modelling.VISIT_FIELDS, "violation_count", "critical_violation_count", "has_violation")
_BEFORE_AND_AFTER = ("score", "grade", "violation_count")
VISIT_CHANGE_LOG_SQL = (
    f"WITH {REFRESHED_GOLD_CTES}, fact AS (SELECT camis, inspection_date, inspection_type, "
    + ", ".join(f"arg_min({c}, row_id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _OUTCOMES[:4])
    + ", count(violation_code) AS violation_count, count(*) FILTER (WHERE critical_flag = 'Critical') "
    "AS critical_violation_count, count(violation_code) > 0 AS has_violation FROM silver WHERE camis IS NOT NULL "
    "AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL GROUP BY camis, inspection_date, inspection_type), "
    "pairs AS (SELECT r.camis, r.inspection_date, r.inspection_type, f.camis IS NULL AS added, "
    + ", ".join(f"f.{c} AS old_{c}, r.{c} AS new_{c}" for c in _BEFORE_AND_AFTER)
    + ", list_filter(["
    + ", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in _OUTCOMES)
    + "], lambda c: c IS NOT NULL) AS differing FROM rfact r LEFT JOIN fact f USING (camis, inspection_date, "
    "inspection_type)) SELECT camis, inspection_date, inspection_type, CASE WHEN added THEN 'added' ELSE 'changed' END "
    "AS change, CASE WHEN added THEN [] ELSE differing END AS changed_columns, "
    + ", ".join(f"old_{c}, new_{c}" for c in _BEFORE_AND_AFTER)
    + " FROM pairs WHERE added OR len(differing) > 0"
)
ROLLING_WINDOW_RETENTION_SQL = (
    f"WITH {MERGED_CTES} SELECT * FROM merged WHERE inspection_date IS NULL OR CAST(inspection_date AS DATE) >= "
    "(SELECT CAST(max(CAST(inspection_date AS DATE)) - INTERVAL 3 YEAR AS DATE) FROM merged)"
)
_BOROUGH_LIST = q.sql_list(reports.BOROUGHS)
REPORTS_REFRESH_AFTER_MERGE_SQL = (
    f"WITH {REFRESHED_GOLD_CTES} SELECT boro, {_MIX} FROM rvisits WHERE score IS NOT NULL AND boro IN "
    f"({_BOROUGH_LIST}) GROUP BY boro ORDER BY list_position([{_BOROUGH_LIST}], boro)"
)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def feed_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every fetch of the feed and show which fetch each page was read from."""
    return feed.classify_fetches(_pages(spark, data_dir))


def ingest_feed(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Read the usable fetches into raw citation rows, check the required
    columns, write the raw table and the list of pages without a usable fetch,
    and return the written raw table. Each body is parsed once."""
    objects = WorkTables(spark, "feed-ingest").store(feed.record_objects(feed.usable_fetches(pages)), "objects")
    feed.require_feed_columns(objects)
    feed.pages_without_usable_fetch(pages).write.mode("overwrite").parquet(f"{root}/unusable_pages")
    return write_and_reload(objects.drop("_keys"), f"{root}/citations")


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily feed's usable pages as raw citation rows (written, overwriting)."""
    return ingest_feed(spark, _pages(spark, data_dir), job_path(spark, "feed_ingest", data_dir))


def resumable_feed_ingest(spark: SparkSession, pages: DataFrame, table: str) -> DataFrame:
    """Ingest the feed into ``table`` so that a stop at any moment and a
    restart end with exactly the rows of one uninterrupted ingest.

    The table holds one row per page, with all its records in an array. A
    page's data and the mark that it is done are thus the same row: whichever
    files a stopped run left behind, they hold whole pages, and the next run
    appends just the pages that are missing. Each task puts its file in place
    as soon as it is done, so a stop loses only the tasks then running.
    """
    usable = feed.usable_fetches(pages)
    if path_exists(spark, table):
        schema = feed.page_records(usable).schema
        done = spark.read.schema(schema).parquet(table).select(*feed.PAGE_KEY)
        usable = usable.join(done, on=list(feed.PAGE_KEY), how="left_anti")
    else:
        feed.require_feed_columns(feed.record_objects(usable))
    feed.page_records(usable).write.mode("append").option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(table)
    return feed.records_of_pages(spark.read.schema(feed.page_records(usable).schema).parquet(table))


def feed_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resumable feed ingest: append only the pages not yet in the table."""
    table = job_path(spark, "feed_resume", data_dir, "pages")
    return resumable_feed_ingest(spark, _pages(spark, data_dir), table)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of each expected or unexpected key across feed records."""
    return merge.key_drift(feed.record_objects(feed.usable_fetches(_pages(spark, data_dir))))


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_days: int = 28) -> DataFrame:
    """Per feed day, how many records describe visits far older than the delivery."""
    return merge.late_arrivals(feed.feed_records(_pages(spark, data_dir)), late_after_days)


def feed_corrections_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations delivered more than once with a changed score."""
    cleaned = merge.clean_feed_records(feed.feed_records(_pages(spark, data_dir)))
    return merge.corrections_log(cleaned)


def merged_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with the feed merged in (lazy)."""
    updates = merge.clean_feed_records(feed.feed_records(_pages(spark, data_dir)))
    return merge.upsert_citations(silver(spark, data_dir), updates)


def silver_upsert_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned feed into Silver, newest version per citation; written."""
    return write_and_reload(merged_silver(spark, data_dir), job_path(spark, "silver_upsert", data_dir, "silver"))


def refresh_gold(merged: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the four Gold tables over a merged Silver table and return them."""
    spark = merged.sparkSession
    tables = {
        "fact_inspections": modelling.fact_inspections(merged, order=merge.merged_order()),
        "dim_restaurant": modelling.dim_restaurant(
            modelling.recent_records(merged), ties=merge.merged_tie_columns()),
        "dim_cuisine": modelling.dim_cuisine(merged),
        "dim_date": modelling.dim_date(merged),
    }
    for name, df in tables.items():
        write_parquet(df, f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in tables}


def gold_refresh_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from Silver merged with the feed; return the visit fact."""
    merged = write_and_reload(merged_silver(spark, data_dir), job_path(spark, "gold_refresh", data_dir, "silver"))
    return refresh_gold(merged, job_path(spark, "gold_refresh", data_dir, "gold"))["fact_inspections"]


def reports_refresh_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the reports from Gold refreshed with the feed; return the borough summary."""
    from gradeline.plans.pipeline import publish_reports

    merged = write_and_reload(merged_silver(spark, data_dir), job_path(spark, "reports_refresh", data_dir, "silver"))
    tables = refresh_gold(merged, job_path(spark, "reports_refresh", data_dir, "gold"))
    publish_reports(tables["fact_inspections"], tables["dim_restaurant"], job_path(spark, "reports_refresh", data_dir, "reports"))
    return reports.borough_summary(Gold(tables["fact_inspections"], tables["dim_restaurant"]).visits)


def visit_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that the feed added to the visit fact or changed in it.

    Only visits that the feed mentions can differ, so both facts are built
    from the citations of those alone.
    """
    tables = WorkTables(spark, "visit-changes")
    updates = tables.store(merge.clean_feed_records(feed.feed_records(_pages(spark, data_dir))), "updates")
    key = list(modelling.VISIT_KEY)
    visits = updates.select(key).distinct()
    _, candidates = split_by_keys(silver(spark, data_dir), visits)
    mentioned = tables.store(candidates.join(visits, key, "left_semi"), "citations")
    before = modelling.fact_inspections(mentioned)
    after = modelling.fact_inspections(merge.upsert_citations(mentioned, updates), order=merge.merged_order())
    changes = merge.visit_changes(before, after, key)
    return changes.select(*key, "change", "changed_columns", *[
        F.col(f"{side}.{c}").alias(f"{side[1:]}_{c}") for c in _BEFORE_AND_AFTER for side in ("_old", "_new")])


def rolling_window_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged Silver table without citations older than the source's three years; written."""
    merged = WorkTables(spark, "retention").store(merged_silver(spark, data_dir), "merged")
    return write_and_reload(merge.retain_window(merged), job_path(spark, "rolling_retention", data_dir, "silver"))
