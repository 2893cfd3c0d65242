"""Report jobs over visits: borough, cuisine and restaurant rankings and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeline.operators import reports
from gradeline.plans import duckdb_sql as q
from gradeline.plans.gold import GOLD_CTES
from gradeline.plans.layers import gold, outcomes

_BOROUGH_LIST = q.sql_list(reports.BOROUGHS)
_A_COUNT = "count(*) FILTER (WHERE grade = 'A')"
_MIX = (f"{q.rounded('avg(score)', 2)} AS avg_score, count(*) AS total_inspections, "
        "count(*) FILTER (WHERE grade = 'A') AS grade_A_count, "
        "count(*) FILTER (WHERE grade = 'B') AS grade_B_count, "
        "count(*) FILTER (WHERE grade = 'C') AS grade_C_count, "
        f"{q.rounded(q.pct(_A_COUNT, 'count(*)'), 1)} AS grade_A_pct")

BOROUGH_SUMMARY_SQL = (
    f"WITH {GOLD_CTES} SELECT boro, {_MIX} FROM visits WHERE score IS NOT NULL AND boro IN ({_BOROUGH_LIST}) "
    f"GROUP BY boro ORDER BY list_position([{_BOROUGH_LIST}], boro)"
)
CUISINE_SUMMARY_SQL = (
    f"WITH {GOLD_CTES} SELECT cuisine_description, {q.rounded('avg(score)', 2)} AS avg_score, "
    "count(*) AS total_inspections, CAST(sum(critical_violation_count) AS BIGINT) AS critical_violation_count, "
    f"{q.rounded(q.pct('sum(critical_violation_count)', 'count(*)'), 1)} AS critical_rate_pct "
    "FROM visits WHERE score IS NOT NULL AND cuisine_description IS NOT NULL GROUP BY cuisine_description "
    "HAVING count(*) >= 50 ORDER BY avg(score) DESC, cuisine_description LIMIT 20"
)
WORST_RESTAURANTS_SQL = (
    f"WITH {GOLD_CTES} SELECT camis, dba, boro, cuisine_description, {q.rounded('avg(score)', 2)} AS avg_score, "
    "count(*) AS inspection_count, max(score) AS max_score FROM visits WHERE score IS NOT NULL AND camis IS NOT NULL "
    "AND dba IS NOT NULL AND boro IS NOT NULL AND cuisine_description IS NOT NULL "
    "GROUP BY camis, dba, boro, cuisine_description HAVING count(*) >= 3 ORDER BY avg(score) DESC, camis LIMIT 20"
)
_MONTHLY = (
    "SELECT strftime(date_trunc('month', inspection_date), '%Y-%m') AS year_month, avg(score) AS avg_score, "
    "count(*) AS inspection_count, CAST(date_trunc('month', inspection_date) AS DATE) AS year_month_dt "
    "FROM fact WHERE score IS NOT NULL GROUP BY 1, 4 HAVING count(*) >= 10"
)
MONTHLY_TREND_SQL = f"WITH {GOLD_CTES} {_MONTHLY} ORDER BY year_month"
ROLLING_TREND_SQL = (
    f"WITH {GOLD_CTES}, trend AS ({_MONTHLY}) SELECT *, CASE WHEN count(avg_score) OVER w >= 6 "
    "THEN avg(avg_score) OVER w END AS rolling_avg FROM trend "
    "WINDOW w AS (ORDER BY year_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) ORDER BY year_month"
)
CUISINE_RISK_TOP15_SQL = (
    f"SELECT * FROM ({CUISINE_SUMMARY_SQL.replace('LIMIT 20', 'LIMIT 15')}) "
    "ORDER BY avg_score, cuisine_description"
)


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and grade mix for each of the five boroughs, in fixed order."""
    return reports.borough_summary(outcomes(spark, data_dir).visits)


def cuisine_summary(spark: SparkSession, data_dir: str, min_visits: int = 50, top_n: int = 20) -> DataFrame:
    """The worst-scoring cuisines with enough visits, with critical citation rates."""
    return reports.cuisine_summary(gold(spark, data_dir).visits, min_visits, top_n)


def worst_restaurants(spark: SparkSession, data_dir: str, min_visits: int = 3, top_n: int = 20) -> DataFrame:
    """The worst-scoring restaurants with enough scored visits."""
    return reports.worst_restaurants(outcomes(spark, data_dir).visits, min_visits, top_n)


def monthly_trend(spark: SparkSession, data_dir: str, min_visits: int = 10) -> DataFrame:
    """Mean score per calendar month with enough scored visits."""
    return reports.monthly_trend(outcomes(spark, data_dir).fact, min_visits)


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trend with a twelve-row rolling mean."""
    return reports.rolling_trend(monthly_trend(spark, data_dir))


def cuisine_risk_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 15 cuisines of the cuisine summary, by rounded mean ascending."""
    return reports.cuisine_risk_top(cuisine_summary(spark, data_dir), 15)
