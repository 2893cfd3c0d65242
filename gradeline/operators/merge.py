"""Merging the incremental feed into Silver, and feed-quality reports.

A citation is identified by (camis, inspection_date, inspection_type,
violation_code) after cleaning, with nulls equal. The feed can deliver the
same citation several times; the newest delivered version wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeline.operators import cleaning
from gradeline.operators.hashes import split_by_keys
from gradeline.sources.feed import DELIVERY_ORDER, FEED_FIELDS, delivery_order
from gradeline.sources.tables import WorkTables

CITATION_KEY = ("camis", "inspection_date", "inspection_type", "violation_code")
SNAPSHOT, FEED = "snapshot", "feed"


def clean_feed_records(records: DataFrame) -> DataFrame:
    """Apply the Silver value rules to feed records (no deduplication)."""
    return cleaning.apply_value_rules(cleaning.apply_na_tokens(records))


def _key_match(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_citations(base: DataFrame, updates: DataFrame, key: Sequence[str] = CITATION_KEY) -> DataFrame:
    """Replace every base row whose key the updates carry with the single
    newest update for that key; keep other base rows unchanged.

    Newest means latest record_date (null last), then latest delivery
    position. The newest update per key is chosen with a grouping aggregate
    (partial per task) and stored. Base rows are dropped with a null-safe anti
    join, which adaptive execution can split when one key is very large; rows
    whose key has no update's hash stay out of it, so most are never shuffled.
    Applying the same updates again gives the same table.
    """
    silver_cols = [c for c in cleaning.SILVER_COLUMNS if c in base.columns]
    value_cols = [c for c in silver_cols if c != "row_id"]
    newest = F.struct(F.col("record_date").isNotNull(), F.col("record_date"), *[F.col(c) for c in DELIVERY_ORDER])
    payload = F.struct(*[F.col(c) for c in value_cols if c not in key], *[F.col(c) for c in DELIVERY_ORDER])
    best = (updates.groupBy(*key).agg(F.max_by(payload, newest).alias("_u"))
            .select(*key, "_u.*"))
    best = WorkTables(base.sparkSession, "upsert").store(best, "newest")
    feed_rows = best.select(
        F.lit(None).cast("bigint").alias("row_id"), *value_cols,
        F.lit(FEED).alias("source"), *DELIVERY_ORDER)
    keys = best.select(*key)
    untouched, others = split_by_keys(base, keys)
    kept = untouched.unionByName(others.join(keys, on=_key_match(others, keys, key), how="left_anti"))
    snapshot_rows = kept.select(
        *silver_cols, F.lit(SNAPSHOT).alias("source"),
        F.lit(None).cast("date").alias("increment_date"), F.lit(None).cast("bigint").alias("request_offset"),
        F.lit(None).cast("int").alias("record_pos"))
    return snapshot_rows.unionByName(feed_rows)


def merged_order() -> Column:
    """Row order of a merged Silver table: snapshot rows by row_id, then feed
    rows by delivery position."""
    return F.struct((F.col("source") == FEED).alias("_feed"), F.col("row_id"), *[F.col(c) for c in DELIVERY_ORDER])


def merged_tie_columns() -> list[Column]:
    """The same order as numeric columns, for restaurant recency ties."""
    return [F.when(F.col("source") == FEED, 1).otherwise(0), F.col("row_id"), F.unix_date("increment_date"),
            F.col("request_offset"), F.col("record_pos")]


def corrections_log(cleaned: DataFrame, key: Sequence[str] = CITATION_KEY) -> DataFrame:
    """Citations delivered more than once whose cleaned score changed, with
    the first and last delivered scores (null counts as a value)."""
    order = delivery_order()
    return (cleaned.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 (F.count_distinct("score") + F.max(F.col("score").isNull().cast("int"))).alias("distinct_scores"),
                 F.min_by("score", order).alias("first_score"),
                 F.max_by("score", order).alias("last_score"),
                 F.max("increment_date").alias("last_increment_date"))
            .where((F.col("deliveries") > 1) & (F.col("distinct_scores") > 1)))


def late_arrivals(records: DataFrame, late_after_days: int = 28) -> DataFrame:
    """Per feed day: records, records with a usable inspection date, records
    describing visits more than ``late_after_days`` days before the delivery,
    and the largest such lateness."""
    date = cleaning.clean_inspection_date(F.col("inspection_date"))
    lateness = F.date_diff(F.col("increment_date"), F.to_date(date))
    return (records.select("increment_date", F.when(date.isNotNull(), lateness).alias("_late"))
            .groupBy("increment_date")
            .agg(F.count(F.lit(1)).alias("records"), F.count("_late").alias("dated_records"),
                 F.count_if(F.col("_late") > late_after_days).alias("late_records"),
                 F.max("_late").cast("int").alias("max_lateness_days")))


def key_drift(objects: DataFrame, expected: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Presence of every expected or observed key across feed objects."""
    spark = objects.sparkSession
    total = objects.agg(F.count(F.lit(1)))
    seen = (objects.select(F.explode(F.array_distinct("_keys")).alias("key_name"))
            .groupBy("key_name").agg(F.count(F.lit(1)).alias("records_with_key")))
    wanted = spark.createDataFrame([(k,) for k in expected], "key_name string")
    joined = wanted.withColumn("_expected", F.lit(True)).join(seen, "key_name", "full_outer")
    with_key = F.coalesce(F.col("records_with_key"), F.lit(0)).cast("bigint")
    return joined.select(
        "key_name", with_key.alias("records_with_key"),
        (total.scalar() - with_key).cast("bigint").alias("records_without_key"),
        F.when(F.col("_expected"), F.lit("expected")).otherwise(F.lit("unexpected")).alias("status"))


def visit_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values.

    Both tables have the same columns and one row per ``key``, which is never
    null. Nulls equal each other. ``changed_columns`` names the columns that
    differ, in table order, and is empty for added rows.
    """
    values = [c for c in after.columns if c not in key]
    old = before.select(*key, F.struct(*values).alias("_old"))
    both = after.select(*key, F.struct(*values).alias("_new")).join(old, list(key), "left")
    differs = F.filter(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in values]), lambda c: c.isNotNull())
    added = F.col("_old").isNull()
    return both.select(
        *key, F.when(added, "added").otherwise("changed").alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(differs).alias("changed_columns"), "_old", "_new"
    ).where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def retain_window(rows: DataFrame, years: int = 3, window_end: date | None = None) -> DataFrame:
    """Rows inspected in the ``years`` up to ``window_end``, and rows without a date.

    The window ends with the latest inspection by default and starts on the same
    day of an earlier year (28 February for the 29th), so rows kept once are kept
    again.
    """
    day = F.to_date("inspection_date")
    end = F.lit(window_end) if window_end else rows.agg(F.max(day)).scalar()
    return rows.where(F.col("inspection_date").isNull() | (day >= F.add_months(end, -12 * years)))
