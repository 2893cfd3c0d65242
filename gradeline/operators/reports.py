"""Report operators over visits.

Each report filters scored visits, aggregates once and orders the small
result. Means weight every visit once. Top-k reports rank on the unrounded
mean, cut, then round, and break ties on the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions import percent, round_half_even

# The five boroughs, in report order.
BOROUGHS = ("MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "STATEN ISLAND")


def scored(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("score").isNotNull())


def grade_mix_aggregates() -> list[Column]:
    """Mean score, visit count and exact-case A/B/C grade counts."""
    return [
        F.avg("score").alias("_mean"),
        F.count(F.lit(1)).alias("total_inspections"),
        F.count_if(F.col("grade") == "A").alias("grade_A_count"),
        F.count_if(F.col("grade") == "B").alias("grade_B_count"),
        F.count_if(F.col("grade") == "C").alias("grade_C_count"),
    ]


def grade_mix_columns(keys: Sequence[str]) -> list[Column]:
    return [
        *[F.col(k) for k in keys],
        round_half_even(F.col("_mean"), 2).alias("avg_score"),
        F.col("total_inspections"),
        F.col("grade_A_count"),
        F.col("grade_B_count"),
        F.col("grade_C_count"),
        round_half_even(percent(F.col("grade_A_count"), F.col("total_inspections")), 1).alias("grade_A_pct"),
    ]


def borough_summary(visits: DataFrame, boroughs: Sequence[str] = BOROUGHS) -> DataFrame:
    """Mean score and grade mix per named borough, in the given borough order.

    ``grade_A_pct`` divides by all scored visits, ungraded ones included.
    """
    order = F.array_position(F.array(*[F.lit(b) for b in boroughs]), F.col("boro"))
    return (scored(visits).where(F.col("boro").isin(list(boroughs)))
            .groupBy("boro").agg(*grade_mix_aggregates())
            .orderBy(order)
            .select(grade_mix_columns(["boro"])))


def area_summary(visits: DataFrame, key: str, min_visits: int) -> DataFrame:
    """Grade mix per value of ``key`` with at least ``min_visits`` scored
    visits, worst (highest unrounded mean) first, ties by key."""
    return (scored(visits).where(F.col(key).isNotNull())
            .groupBy(key).agg(*grade_mix_aggregates())
            .where(F.col("total_inspections") >= min_visits)
            .orderBy(F.col("_mean").desc(), F.col(key).asc())
            .select(grade_mix_columns([key])))


def cuisine_summary(visits: DataFrame, min_visits: int = 50, top_n: int = 20) -> DataFrame:
    """The ``top_n`` cuisines with the worst mean score among those with at
    least ``min_visits`` scored visits, with critical citations per 100 visits
    (which can exceed 100)."""
    return (scored(visits).where(F.col("cuisine_description").isNotNull())
            .groupBy("cuisine_description")
            .agg(F.avg("score").alias("_mean"),
                 F.count(F.lit(1)).alias("total_inspections"),
                 F.sum("critical_violation_count").cast("bigint").alias("critical_violation_count"))
            .where(F.col("total_inspections") >= min_visits)
            .orderBy(F.col("_mean").desc(), F.col("cuisine_description").asc())
            .limit(top_n)
            .select("cuisine_description",
                    round_half_even(F.col("_mean"), 2).alias("avg_score"),
                    "total_inspections", "critical_violation_count",
                    round_half_even(percent(F.col("critical_violation_count"), F.col("total_inspections")), 1)
                    .alias("critical_rate_pct")))


def worst_restaurants(visits: DataFrame, min_visits: int = 3, top_n: int = 20) -> DataFrame:
    """The ``top_n`` restaurants with the worst mean score among those with at
    least ``min_visits`` scored visits; a restaurant without a current name,
    borough or cuisine is left out."""
    keys = ["camis", "dba", "boro", "cuisine_description"]
    kept = scored(visits)
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return (kept.groupBy(*keys)
            .agg(F.avg("score").alias("_mean"),
                 F.count(F.lit(1)).alias("inspection_count"),
                 F.max("score").alias("max_score"))
            .where(F.col("inspection_count") >= min_visits)
            .orderBy(F.col("_mean").desc(), F.col("camis").asc())
            .limit(top_n)
            .select(*keys, round_half_even(F.col("_mean"), 2).alias("avg_score"),
                    "inspection_count", "max_score"))


def month_start(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def monthly_trend(visits: DataFrame, min_visits: int = 10) -> DataFrame:
    """Mean score per calendar month with at least ``min_visits`` scored
    visits, ascending; no gap filling."""
    return (scored(visits)
            .groupBy(month_start("inspection_date").alias("year_month_dt"))
            .agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("inspection_count"))
            .where(F.col("inspection_count") >= min_visits)
            .orderBy("year_month_dt")
            .select(F.date_format("year_month_dt", "yyyy-MM").alias("year_month"),
                    "avg_score", "inspection_count", "year_month_dt"))


def rolling_mean(values: str, order: str, partition: Sequence[str] = (), rows: int = 12,
                 min_rows: int = 6) -> Column:
    """Mean of ``values`` over the current row and up to ``rows - 1`` rows
    before it; null while fewer than ``min_rows`` rows are in the window.
    It counts rows, not calendar months."""
    w = Window.orderBy(order).rowsBetween(-(rows - 1), 0)
    if partition:
        w = Window.partitionBy(*partition).orderBy(order).rowsBetween(-(rows - 1), 0)
    return F.when(F.count(F.col(values)).over(w) >= min_rows, F.avg(F.col(values)).over(w))


def rolling_trend(trend: DataFrame, rows: int = 12, min_rows: int = 6) -> DataFrame:
    """Add ``rolling_avg`` to a monthly trend.

    The window is global, which is safe because the trend holds one row per
    calendar month: its size is bounded by the date range, not the data.
    """
    return (trend.withColumn("rolling_avg", rolling_mean("avg_score", "year_month", rows=rows, min_rows=min_rows))
            .orderBy("year_month"))


def cuisine_risk_top(summary: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` rows of a cuisine summary, re-sorted by rounded mean
    ascending, ties by cuisine."""
    return summary.limit(n).orderBy(F.col("avg_score").asc(), F.col("cuisine_description").asc())
