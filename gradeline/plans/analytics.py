"""Analysis jobs over visits, restaurants and Silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeline.operators import analytics, learning, links, modelling, reports, sequences
from gradeline.plans import duckdb_sql as q
from gradeline.plans.gold import GOLD_CTES
from gradeline.plans.layers import cleaned, gold, outcomes, silver
from gradeline.plans.reports import _MIX
from gradeline.session import job_path

_BOROUGHS = reports.BOROUGHS
_BOROUGH_LIST = q.sql_list(_BOROUGHS)
_YM = "strftime(date_trunc('month', inspection_date), '%Y-%m')"

CUISINE_BOROUGH_MATRIX_SQL = (
    f"WITH {GOLD_CTES} SELECT cuisine_description, "
    + ", ".join(f"avg(score) FILTER (WHERE boro = '{b}') AS {b.lower().replace(' ', '_')}" for b in _BOROUGHS)
    + ", avg(score) AS all_boroughs, count(*) AS total_inspections FROM visits "
    "WHERE score IS NOT NULL AND cuisine_description IS NOT NULL GROUP BY cuisine_description"
)
CRITICAL_RATE_BY_BOROUGH_MONTH_SQL = (
    f"WITH {GOLD_CTES} SELECT boro, {_YM} AS year_month, count(*) AS visits, "
    "CAST(sum(critical_violation_count) AS BIGINT) AS critical_citations, "
    "CAST(sum(critical_violation_count) AS DOUBLE) / count(*) * 100 AS critical_rate_pct "
    "FROM visits WHERE score IS NOT NULL GROUP BY boro, year_month"
)
RESTAURANT_SCORE_HISTORY_SQL = (
    f"WITH {GOLD_CTES} SELECT camis, inspection_date, inspection_type, CAST(row_number() OVER w AS INTEGER) AS visit_no, "
    "score, lag(score) OVER w AS previous_score, score - lag(score) OVER w AS score_change, "
    "CAST(date_diff('day', CAST(lag(inspection_date) OVER w AS DATE), CAST(inspection_date AS DATE)) AS INTEGER) "
    "AS days_since_previous FROM fact WHERE score IS NOT NULL "
    "WINDOW w AS (PARTITION BY camis ORDER BY inspection_date, inspection_type)"
)
REPEAT_CRITICAL_RESTAURANTS_SQL = (
    f"WITH {GOLD_CTES}, f AS (SELECT camis, inspection_date, critical_violation_count >= 1 AS crit, "
    "row_number() OVER (PARTITION BY camis ORDER BY inspection_date, inspection_type) AS pos, "
    "row_number() OVER (PARTITION BY camis, critical_violation_count >= 1 ORDER BY inspection_date, inspection_type) "
    "AS fpos FROM fact), runs AS (SELECT camis, pos - fpos AS island, count(*) AS len, min(pos) AS start_pos, "
    "arg_min(inspection_date, pos) AS s, arg_max(inspection_date, pos) AS e FROM f WHERE crit GROUP BY camis, island), "
    "best AS (SELECT camis, arg_min((len, s, e), (-len, start_pos)) AS b, sum(len) AS cv FROM runs GROUP BY camis) "
    "SELECT camis, CAST(b[1] AS INTEGER) AS longest_streak, b[2] AS streak_start, b[3] AS streak_end, "
    "CAST(cv AS BIGINT) AS critical_visits FROM best WHERE b[1] >= 2"
)
INSPECTION_TYPE_SUMMARY_SQL = (
    f"WITH {GOLD_CTES} SELECT inspection_type, count(*) AS visits, count(score) AS scored_visits, "
    "avg(score) AS avg_score, CAST(count(*) FILTER (WHERE has_violation) AS DOUBLE) / count(*) AS violation_share, "
    "CAST(sum(critical_violation_count) AS BIGINT) AS critical_citations FROM fact GROUP BY inspection_type"
)
VISIT_GAP_SUMMARY_SQL = (
    f"WITH {GOLD_CTES}, d AS (SELECT DISTINCT camis, boro, CAST(inspection_date AS DATE) AS day FROM visits), "
    "g AS (SELECT camis, boro, date_diff('day', lag(day) OVER (PARTITION BY camis ORDER BY day), day) AS gap FROM d) "
    "SELECT boro, count(DISTINCT camis) AS restaurants, count(*) AS gaps, avg(gap) AS mean_gap_days, "
    "CAST(max(gap) AS INTEGER) AS max_gap_days, CAST(min(gap) AS INTEGER) AS min_gap_days "
    "FROM g WHERE gap IS NOT NULL GROUP BY boro"
)
_TRACKED = ", ".join(sequences.TRACKED_ATTRIBUTES)
RESTAURANT_ATTRIBUTE_HISTORY_SQL = (
    f"WITH {GOLD_CTES}, r AS (SELECT camis, record_date, row_id, ({_TRACKED}) AS t FROM silver "
    "WHERE camis IS NOT NULL AND record_date IS NOT NULL), "
    "c AS (SELECT *, lag(t) OVER (PARTITION BY camis ORDER BY record_date, row_id) AS p FROM r), "
    "s AS (SELECT * FROM c WHERE p IS NULL OR p IS DISTINCT FROM t) "
    "SELECT camis, CAST(row_number() OVER w AS INTEGER) AS version_no, record_date AS valid_from, "
    "lead(record_date) OVER w AS valid_to, lead(record_date) OVER w IS NULL AS is_current, "
    + ", ".join(f"t[{i + 1}] AS {c}" for i, c in enumerate(sequences.TRACKED_ATTRIBUTES))
    + " FROM s WINDOW w AS (PARTITION BY camis ORDER BY record_date, row_id)"
)
RESTAURANT_CHANGES_SQL = (
    f"WITH {GOLD_CTES}, c AS (SELECT camis, count(DISTINCT dba) AS dba_values, "
    "count(DISTINCT cuisine_description) AS cuisine_values, count(DISTINCT phone) AS phone_values "
    "FROM silver WHERE camis IS NOT NULL GROUP BY camis) SELECT c.*, d.dba AS current_dba FROM c "
    "LEFT JOIN dim_restaurant d USING (camis) WHERE dba_values > 1 OR cuisine_values > 1 OR phone_values > 1"
)
_SCORECARD = (
    "SELECT d.camis, d.dba, d.boro, d.cuisine_description, count(f.camis) AS visits, count(f.score) AS scored_visits, "
    "avg(f.score) AS avg_score, "
    "arg_max(f.score, (f.inspection_date, f.inspection_type)) FILTER (WHERE f.score IS NOT NULL) AS latest_score, "
    "arg_max(f.grade, (f.inspection_date, f.inspection_type)) FILTER (WHERE f.grade IS NOT NULL) AS latest_grade, "
    "arg_max(f.inspection_date, (f.inspection_date, f.inspection_type)) FILTER (WHERE f.grade IS NOT NULL) "
    "AS latest_grade_date, CAST(coalesce(sum(f.critical_violation_count), 0) AS BIGINT) AS critical_citations "
    "FROM dim_restaurant d LEFT JOIN fact f USING (camis) GROUP BY d.camis, d.dba, d.boro, d.cuisine_description"
)
RESTAURANT_SCORECARD_SQL = f"WITH {GOLD_CTES} {_SCORECARD}"
CURRENT_GRADE_DISTRIBUTION_SQL = (
    f"WITH {GOLD_CTES}, card AS ({_SCORECARD}) SELECT boro, latest_grade, count(*) AS restaurants, "
    "CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY boro) AS share FROM card "
    "WHERE latest_grade IS NOT NULL GROUP BY boro, latest_grade"
)
SCORE_DISTRIBUTION_SQL = (
    f"WITH {GOLD_CTES} SELECT boro, CAST(floor(score / 10) * 10 AS BIGINT) AS bucket_start, count(*) AS visits, "
    "CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY boro) AS share FROM visits "
    "WHERE score IS NOT NULL GROUP BY boro, bucket_start"
)
_A_PCT = q.rounded(q.pct("count(*) FILTER (WHERE grade = 'A')", "count(*)"), 1)
ZIPCODE_SUMMARY_SQL = (
    f"WITH {GOLD_CTES} SELECT zipcode, {q.rounded('avg(score)', 2)} AS avg_score, count(*) AS total_inspections, "
    f"{_A_PCT} AS grade_A_pct FROM visits WHERE score IS NOT NULL AND zipcode IS NOT NULL GROUP BY zipcode "
    "HAVING count(*) >= 20 ORDER BY avg(score) DESC, zipcode"
)
NEIGHBOURHOOD_SUMMARY_SQL = (
    f"WITH {GOLD_CTES} SELECT nta, {_MIX} FROM visits WHERE score IS NOT NULL AND nta IS NOT NULL GROUP BY nta "
    "HAVING count(*) >= 50 ORDER BY avg(score) DESC, nta"
)
YEAR_OVER_YEAR_BOROUGH_SQL = (
    f"WITH {GOLD_CTES}, y AS (SELECT boro, CAST(year(inspection_date) AS INTEGER) AS year, count(*) AS visits, "
    f"avg(score) AS avg_score FROM visits WHERE score IS NOT NULL AND boro IN ({_BOROUGH_LIST}) GROUP BY boro, year) "
    "SELECT y.boro, y.year, y.visits, y.avg_score, p.avg_score AS prev_avg_score, y.avg_score - p.avg_score AS change "
    "FROM y LEFT JOIN y p ON p.boro = y.boro AND p.year = y.year - 1"
)
TOP_RESTAURANTS_BY_BOROUGH_SQL = (
    f"WITH {GOLD_CTES}, r AS (SELECT camis, dba, boro, cuisine_description, avg(score) AS m, count(*) AS n, "
    f"max(score) AS mx FROM visits WHERE score IS NOT NULL AND boro IN ({_BOROUGH_LIST}) AND camis IS NOT NULL "
    "AND dba IS NOT NULL AND cuisine_description IS NOT NULL GROUP BY camis, dba, boro, cuisine_description "
    "HAVING count(*) >= 3), k AS (SELECT *, row_number() OVER (PARTITION BY boro ORDER BY m DESC, camis) AS rk FROM r) "
    f"SELECT boro, CAST(rk AS INTEGER) AS rank, camis, dba, {q.rounded('m', 2)} AS avg_score, n AS inspection_count, "
    "mx AS max_score FROM k WHERE rk <= 10"
)
GRADE_MIX_BY_MONTH_SQL = (
    f"WITH {GOLD_CTES} SELECT {_YM} AS year_month, count(*) AS graded_visits, "
    "count(*) FILTER (WHERE grade = 'A') AS a_count, count(*) FILTER (WHERE grade = 'B') AS b_count, "
    "count(*) FILTER (WHERE grade = 'C') AS c_count, "
    "CAST(count(*) FILTER (WHERE grade = 'A') AS DOUBLE) / count(*) AS a_share "
    "FROM fact WHERE grade IN ('A', 'B', 'C') GROUP BY year_month ORDER BY year_month"
)
VIOLATION_CODE_RANKING_SQL = (
    f"WITH {GOLD_CTES} SELECT violation_code, count(*) AS citations, "
    "count(DISTINCT CASE WHEN camis IS NOT NULL AND inspection_type IS NOT NULL "
    "THEN (camis, inspection_date, inspection_type) END) AS visits, count(DISTINCT camis) AS restaurants, "
    "count(*) FILTER (WHERE critical_flag = 'Critical') AS critical_citations, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, violation_code) AS INTEGER) AS rank "
    "FROM silver WHERE violation_code IS NOT NULL AND inspection_date IS NOT NULL GROUP BY violation_code"
)
_IN_BAND = " OR ".join(
    f"(grade = '{g}' AND score >= {lo}" + (f" AND score <= {hi})" if hi is not None else ")")
    for g, lo, hi in analytics.GRADE_BANDS)
GRADE_SCORE_CONSISTENCY_SQL = (
    f"WITH {GOLD_CTES} SELECT inspection_type, count(*) AS graded_visits, "
    f"count(*) FILTER (WHERE NOT ({_IN_BAND})) AS inconsistent_visits, "
    f"CAST(count(*) FILTER (WHERE NOT ({_IN_BAND})) AS DOUBLE) / count(*) AS inconsistent_share "
    "FROM fact WHERE grade IN ('A', 'B', 'C') AND score IS NOT NULL GROUP BY inspection_type"
)
BOROUGH_MONTHLY_TREND_SQL = (
    f"WITH {GOLD_CTES}, m AS (SELECT boro, {_YM} AS year_month, avg(score) AS avg_score, count(*) AS inspection_count "
    f"FROM visits WHERE score IS NOT NULL AND boro IN ({_BOROUGH_LIST}) GROUP BY boro, year_month "
    "HAVING count(*) >= 10) SELECT *, CASE WHEN count(avg_score) OVER w >= 6 THEN avg(avg_score) OVER w END "
    "AS rolling_avg FROM m WINDOW w AS (PARTITION BY boro ORDER BY year_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"
)
_CLOSED = q.sql_list(sequences.CLOSED)
CLOSURE_EPISODES_SQL = (
    f"WITH {GOLD_CTES}, events AS (SELECT *, action IN ({_CLOSED}) AS closing, coalesce(lag(action IN ({_CLOSED})) "
    "OVER w, false) AS was_closed FROM fact WHERE action IN "
    f"({_CLOSED}, '{sequences.REOPENED}') WINDOW w AS (PARTITION BY camis ORDER BY inspection_date, inspection_type)), "
    "numbered AS (SELECT *, CAST(count(*) FILTER (WHERE closing AND NOT was_closed) OVER (PARTITION BY camis "
    "ORDER BY inspection_date, inspection_type) AS INTEGER) AS episode_no FROM events WHERE closing OR was_closed), "
    "episodes AS (SELECT camis, episode_no, CAST(min(inspection_date) AS DATE) AS closed_on, "
    "CAST(max(inspection_date) FILTER (WHERE NOT closing) AS DATE) AS reopened_on, "
    "count(*) FILTER (WHERE closing) AS closings, max(score) FILTER (WHERE closing AND NOT was_closed) AS closing_score "
    "FROM numbered GROUP BY camis, episode_no) SELECT camis, episode_no, closed_on, reopened_on, "
    "CAST(date_diff('day', closed_on, reopened_on) AS INTEGER) AS days_closed, closings, closing_score FROM episodes"
)
#: Levels of the score trends: the column naming their members and the fewest visits a member needs.
TREND_LEVELS = {"neighbourhood": ("nta", 50), "cuisine": ("cuisine_description", 50), "restaurant": ("camis", 3)}
_DAY = "date_diff('day', DATE '1970-01-01', CAST(inspection_date AS DATE))"
TRACK_RECORD_TRENDS_SQL = (
    f"WITH {GOLD_CTES}, member_visits AS ("
    + " UNION ALL ".join(f"SELECT '{level}' AS level, {column} AS member, {fewest} AS fewest, score AS y, {_DAY} AS x "
                         f"FROM visits WHERE score IS NOT NULL AND {column} IS NOT NULL"
                         for level, (column, fewest) in TREND_LEVELS.items())
    + "), slopes AS (SELECT level, member, count(*) AS visits, CAST(sum(y) AS DOUBLE) / count(*) AS avg_score, "
    "count(*) * sum(x * y) - sum(x) * sum(y) AS rise, count(*) * sum(x * x) - sum(x) * sum(x) AS run "
    "FROM member_visits GROUP BY level, member, fewest HAVING count(*) >= fewest) SELECT level, member, visits, avg_score, "
    f"{q.rounded('CAST(rise AS DOUBLE) / CAST(nullif(run, 0) AS DOUBLE) * 365', 6)} AS points_per_year FROM slopes"
)
CO_CITED_VIOLATIONS_SQL = (
    f"WITH {GOLD_CTES}, cited AS (SELECT DISTINCT camis, inspection_date, inspection_type, violation_code AS code "
    "FROM silver WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL "
    "AND violation_code IS NOT NULL), n AS (SELECT count(*) AS n FROM (SELECT DISTINCT camis, inspection_date, "
    "inspection_type FROM cited)), single AS (SELECT code, count(*) AS visits FROM cited GROUP BY code), "
    "pairs AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS visits_both FROM cited a JOIN cited b "
    "USING (camis, inspection_date, inspection_type) WHERE a.code < b.code GROUP BY a.code, b.code) "
    "SELECT code_a, code_b, a.visits AS visits_a, b.visits AS visits_b, visits_both, CAST(visits_both AS DOUBLE) * n / "
    "(CAST(a.visits AS DOUBLE) * b.visits) AS lift FROM pairs JOIN single a ON a.code = code_a "
    "JOIN single b ON b.code = code_b, n"
)


def cuisine_borough_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean visit score by cuisine, one column per borough."""
    return analytics.cuisine_borough_matrix(outcomes(spark, data_dir).visits)


def critical_rate_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical citations per 100 scored visits by borough and month."""
    return analytics.critical_rate_by_borough_month(gold(spark, data_dir).visits)


def restaurant_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored visit with the previous score, the change and days between."""
    return sequences.score_history(outcomes(spark, data_dir).fact)


def repeat_critical_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants with critical citations on consecutive visits, longest run."""
    return sequences.critical_streaks(gold(spark, data_dir).fact)


def inspection_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit counts, mean score and violation share per inspection type."""
    return analytics.inspection_type_summary(gold(spark, data_dir).fact)


def visit_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a restaurant's consecutive inspection dates, per borough."""
    return sequences.visit_gaps(outcomes(spark, data_dir).visits)


def restaurant_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each restaurant's attributes with validity dates; written."""
    history = sequences.attribute_history(silver(spark, data_dir))
    path = job_path(spark, "restaurant_attribute_history", data_dir, "history")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def restaurant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants whose name, cuisine or phone took several values.

    Distinct values do not depend on deduplication, so cleaned rows suffice."""
    rows = cleaned(spark, data_dir)
    return sequences.attribute_changes(rows, modelling.dim_restaurant(rows))


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per restaurant with visit counts, mean and latest score and grade."""
    g = gold(spark, data_dir)
    return sequences.scorecard(g.restaurants, g.fact)


def current_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants per borough and current grade."""
    return sequences.current_grades(restaurant_scorecard(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of visit scores in ten-point buckets per borough."""
    return analytics.score_distribution(outcomes(spark, data_dir).visits)


def zipcode_summary(spark: SparkSession, data_dir: str, min_visits: int = 20) -> DataFrame:
    """Mean score and grade A share per zip code, worst first."""
    return analytics.zipcode_summary(outcomes(spark, data_dir).visits_with("zipcode"), min_visits)


def neighbourhood_summary(spark: SparkSession, data_dir: str, min_visits: int = 50) -> DataFrame:
    """Mean score and grade mix per neighbourhood area, worst first."""
    return reports.area_summary(outcomes(spark, data_dir).visits_with("nta"), "nta", min_visits)


def year_over_year_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean score per borough and its change from the year before."""
    return analytics.year_over_year(outcomes(spark, data_dir).visits)


def top_restaurants_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten worst-scoring restaurants within each borough."""
    return analytics.top_restaurants_by_borough(outcomes(spark, data_dir).visits)


def grade_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts and share of A, B and C grades."""
    return analytics.grade_mix_by_month(outcomes(spark, data_dir).fact)


def violation_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation codes ranked by citations, with visit and restaurant counts."""
    return analytics.violation_code_ranking(silver(spark, data_dir))


def borough_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean score and rolling mean per borough."""
    return analytics.borough_monthly_trend(outcomes(spark, data_dir).visits)


def approx_distinct_restaurants_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct restaurants per cuisine (HyperLogLog++)."""
    return (analytics.approx_distinct_by(silver(spark, data_dir), "cuisine_description", "camis")
            .withColumnRenamed("approx", "approx_restaurants"))


def approx_score_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile visit scores per borough."""
    return analytics.approx_score_quantiles(outcomes(spark, data_dir).visits)


def approx_top_violation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequently cited violation codes with estimated counts."""
    return analytics.frequent_items(silver(spark, data_dir), "violation_code")


def linked_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants linked through a shared phone or address, as groups."""
    return links.linked_groups(gold(spark, data_dir).restaurants)


def restaurant_geo_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k geographic clusters of restaurants with centre, size and mean score."""
    g = outcomes(spark, data_dir)
    return learning.geo_clusters(g.restaurants, g.fact, k)


def grade_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted letter grades for held-out (latest) visits."""
    return learning.grade_model(gold(spark, data_dir).fact)


def critical_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants ranked by the modelled chance of a critical citation next visit."""
    return learning.critical_risk(gold(spark, data_dir).fact)


def grade_score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded visits per inspection type whose grade falls outside its score band."""
    return analytics.grade_score_consistency(outcomes(spark, data_dir).fact)


def stale_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants without a visit in the last year of the data, to plan inspections."""
    g = outcomes(spark, data_dir)
    return sequences.stale_restaurants(g.restaurants, g.fact)


def repeat_violation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation codes cited on consecutive visits of a restaurant, with each run's length."""
    return sequences.repeat_codes(silver(spark, data_dir), outcomes(spark, data_dir).fact)


def closure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time inspectors closed a restaurant, when it reopened and how long it stayed closed."""
    return sequences.closure_episodes(outcomes(spark, data_dir).fact)


def track_record_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether scores of each neighbourhood, cuisine and restaurant rise or fall, and how fast."""
    return analytics.score_trends(outcomes(spark, data_dir).visits_with("nta", "cuisine_description"), TREND_LEVELS)


def co_cited_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation codes cited on the same visit. Copies do not change a set of codes, so cleaned rows suffice."""
    return analytics.co_cited_codes(cleaned(spark, data_dir), modelling.VISIT_KEY)
