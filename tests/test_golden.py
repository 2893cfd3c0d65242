"""A twelve-row raw table through every layer, with hand-computed results."""

import datetime as dt

import pytest

from gradeline.operators import cleaning, modelling, quality, reports
from rows import raw_table

D = dt.datetime

# Made-up citations: one restaurant with copies and padding, a zero borough,
# a placeholder visit, unparseable scores and missing visit types.
GOLDEN = [
    (1, "1", "Alpha", "Manhattan", "10001", "Thai", "2024-01-10", "Cycle", "12", "A", "04L", "Critical", "2024-03-01"),
    (2, "1", "Alpha", "Manhattan", "10001", "Thai", "2024-01-10", "Cycle", "12", "A", "04L", "Critical", "2024-03-01"),
    (3, "1", " Alpha ", "MANHATTAN", "10001", "Thai", "2024-01-10", "Cycle", "12.0", "A", "04L", " critical ",
     "2024-03-01"),
    (4, "1", "Alpha", "Manhattan", "10001", "Thai", "2024-01-10", "Cycle", "12", "A", "10F", "Not Critical",
     "2024-03-01"),
    (5, "1", "Alpha", "Manhattan", "10001", "Thai", "2024-02-05", "Cycle", "", "", "02B", "Critical", "2024-03-01"),
    (6, "1", "Alpha", "Manhattan", "10001", "Thai", "2024-02-05", "Cycle", "30", "C", "06D", "Critical", "2024-03-01"),
    (7, "1", "Alpha II", "Manhattan", "N/A", "", "2024-02-20", "Cycle", "0", "", "", "Not Applicable", "2024-04-01"),
    (8, "2", "Beta", "0", "0", "Pizza", "2024-01-15", "Cycle", "20", "B", "04L", "Critical", "2024-03-01"),
    (9, "3", "Gamma", "Queens", "11101", "", "1900-01-01", "", "", "", "", "", "2024-03-01"),
    (10, "4", "None", "Bronx", "10451", "Pizza", "2024-01-20", "Cycle", "abc", "", "08A", "Not Critical",
     "2024-03-01"),
    (11, "4", "", "Bronx", "10451", "Pizza", "2024-02-10", "", "40", "C", "04L", "Critical", "2024-03-01"),
    (12, "4", "", "Bronx", "10451", "Pizza", "2024-02-11", "Cycle", "9", "A", "10F", "Not Critical", "2024-03-01"),
]
COLS = ("row_id", "camis", "dba", "boro", "zipcode", "cuisine_description", "inspection_date", "inspection_type",
        "score", "grade", "violation_code", "critical_flag", "record_date")


@pytest.fixture(scope="module")
def raw(spark):
    return raw_table(spark, [dict(zip(COLS, r)) for r in GOLDEN])


@pytest.fixture(scope="module")
def silver(raw):
    return cleaning.build_silver(raw).cache()


def test_silver_merges_copies(silver):
    assert silver.count() == 10
    assert sorted(r.row_id for r in silver.collect()) == [1, 4, 5, 6, 7, 8, 9, 10, 11, 12]


def test_restaurant_dimension(silver):
    got = {r.camis: (r.dba, r.boro, r.zipcode, r.cuisine_description)
           for r in modelling.dim_restaurant(silver).collect()}
    assert got == {"1": ("Alpha II", "MANHATTAN", "10001", "Thai"), "2": ("Beta", "UNKNOWN", None, "Pizza"),
                   "3": ("Gamma", "QUEENS", "11101", None), "4": (None, "BRONX", "10451", "Pizza")}


def test_cuisine_and_date_dimensions(silver):
    assert [tuple(r) for r in modelling.dim_cuisine(silver).orderBy("cuisine_id").collect()] == [(1, "Pizza"), (2, "Thai")]
    dates = modelling.dim_date(silver).orderBy("inspection_date").collect()
    assert len(dates) == 7
    assert tuple(dates[0]) == (D(2024, 1, 10), 2024, 1, "January", 1, "Wednesday")


def test_fact(silver):
    got = {(r.camis, r.inspection_date): (r.score, r.grade, r.violation_count, r.critical_violation_count,
                                          r.has_violation)
           for r in modelling.fact_inspections(silver).collect()}
    assert got == {
        ("1", D(2024, 1, 10)): (12, "A", 2, 1, True),
        ("1", D(2024, 2, 5)): (30, "C", 2, 2, True),
        ("1", D(2024, 2, 20)): (0, None, 0, 0, False),
        ("2", D(2024, 1, 15)): (20, "B", 1, 1, True),
        ("4", D(2024, 1, 20)): (None, None, 1, 0, True),
        ("4", D(2024, 2, 11)): (9, "A", 1, 0, True),
    }


@pytest.fixture(scope="module")
def visits(silver):
    return modelling.enrich_visits(modelling.fact_inspections(silver), modelling.dim_restaurant(silver))


def test_reports(silver, visits):
    assert [tuple(r) for r in reports.borough_summary(visits).collect()] == [
        ("MANHATTAN", 14.0, 3, 1, 0, 1, 33.3), ("BRONX", 9.0, 1, 1, 0, 0, 100.0)]
    assert [tuple(r) for r in reports.cuisine_summary(visits, min_visits=1).collect()] == [
        ("Pizza", 14.5, 2, 1, 50.0), ("Thai", 14.0, 3, 3, 100.0)]
    assert reports.cuisine_summary(visits).count() == 0
    assert [tuple(r) for r in reports.worst_restaurants(visits, min_visits=1).collect()] == [
        ("2", "Beta", "UNKNOWN", "Pizza", 20.0, 1, 20), ("1", "Alpha II", "MANHATTAN", "Thai", 14.0, 3, 30)]
    trend = reports.rolling_trend(reports.monthly_trend(modelling.fact_inspections(silver), min_visits=1))
    assert [(r.year_month, r.avg_score, r.inspection_count, r.rolling_avg) for r in trend.collect()] == [
        ("2024-01", 16.0, 2, None), ("2024-02", 13.0, 3, None)]


def test_profile(raw):
    got = {r.metric: int(r.value) for r in quality.raw_profile(raw).collect()}
    assert got["row_count"] == 12
    assert got["null_score_count"] == 2
    assert got["null_cuisine_description_count"] == 2
    assert got["null_zipcode_count"] == 1
    assert got["placeholder_inspection_date_count"] == 1
    assert got["invalid_boro_zero_count"] == 1
    assert got["distinct_cuisine_count"] == 2
    assert got["duplicate_row_count"] == 1
    assert [r.metric for r in quality.raw_profile(raw).collect()] == [m for m, _ in quality.PROFILE_METRICS]


def test_contract_names_missing_columns(spark, raw):
    checks = {r.check: (r.passed, r.detail) for r in quality.raw_contract(raw.drop("score", "grade")).collect()}
    assert checks["required_columns"] == (False, "score,grade")
    assert checks["has_rows"] == (True, "")
    empty = {r.check: r.passed for r in quality.raw_contract(raw.limit(0)).collect()}
    assert empty["has_rows"] is False
    with pytest.raises(ValueError, match="score,grade"):
        quality.require_raw_contract(raw.drop("score", "grade"))
