"""Lineage, closures, trends, co-cited codes, visit changes and retention on rows worked out by hand."""

import random
from datetime import date, datetime

import pytest
from rows import raw_table

from gradeline.operators import analytics, merge, quality, sequences
from gradeline.operators.cleaning import clean_citations

VISIT = "camis string, inspection_date timestamp_ntz, inspection_type string"


def plain_episodes(visits):
    """Episodes of one restaurant by walking through its visits."""
    episodes = []
    for day, kind, action, score in sorted(visits):
        still_closed = bool(episodes) and episodes[-1][1] is None
        if action in sequences.CLOSED:
            if still_closed:
                episodes[-1][3] += 1
            else:
                episodes.append([day.date(), None, None, 1, score])
        elif action == sequences.REOPENED and still_closed:
            episodes[-1][1:3] = day.date(), (day.date() - episodes[-1][0]).days
    return [(i + 1, *episode) for i, episode in enumerate(episodes)]


def test_closures_follow_the_order_of_visits(spark):
    pick = random.Random(5)
    actions = [*sequences.CLOSED, sequences.REOPENED, sequences.REOPENED, "No violations.", None]
    visits = {str(camis): [(datetime(2024, 1, 1 + i // 2), f"type {i % 2}", pick.choice(actions), pick.choice([None, 30]))
                           for i in range(12)] for camis in range(40)}
    fact = spark.createDataFrame([(camis, *visit) for camis, rows in visits.items() for visit in rows],
                                 f"{VISIT}, action string, score long")
    expected = [(camis, *episode) for camis, rows in visits.items() for episode in plain_episodes(rows)]
    assert sorted(map(repr, map(tuple, sequences.closure_episodes(fact).collect()))) == sorted(map(repr, expected))


def test_lineage_follows_copies_and_names_missing_parts(spark):
    visit = {"camis": "1", "inspection_date": "2024-01-02", "inspection_type": "Cycle", "boro": "Queens"}
    rows = [
        {**visit, "row_id": 7, "dba": " Cafe "}, {**visit, "row_id": 3, "dba": "Cafe"}, {**visit, "row_id": 5, "dba": "Cafe"},
        # The same text in another column is another citation.
        {**visit, "row_id": 8, "street": "Cafe"}, {"row_id": 9, "inspection_date": "1900-01-01"},
        {**visit, "row_id": 10, "location": ("Point", [0.0, None])}, {**visit, "row_id": 11, "location": ("Point", [-0.0, None])},
    ]
    found = quality.citation_lineage(clean_citations(raw_table(spark, rows))).orderBy("row_id").collect()
    assert [(r.row_id, r.silver_row_id) for r in found] == [(3, 3), (5, 3), (7, 3), (8, 8), (9, 9), (10, 10), (11, 10)]
    assert found[0][2:] == ("1", datetime(2024, 1, 2), "Cycle", [])
    assert found[4][2:] == (None, None, None, ["camis", "inspection_date", "inspection_type"])


def test_trends_are_least_squares_lines(spark):
    days = [datetime(2023, 1, 1), datetime(2023, 7, 1), datetime(2024, 1, 1)]
    rows = [("1", days[0], 10, "N1"), ("1", days[1], 20, "N1"), ("1", days[2], 12, "N1"), ("2", days[0], 4, "N1"),
            ("2", days[0], 8, "N1"), ("3", days[0], None, "N1"), ("3", days[0], 5, None)]
    visits = spark.createDataFrame(rows, "camis string, inspection_date timestamp_ntz, score long, nta string")
    levels = {"place": ("camis", 2), "area": ("nta", 5)}
    found = {(r.level, r.member): tuple(r)[2:] for r in analytics.score_trends(visits, levels).collect()}

    def slope(points):
        mean_x, mean_y = (sum(values) / len(points) for values in zip(*points))
        return 365 * sum((x - mean_x) * (y - mean_y) for x, y in points) / sum((x - mean_x) ** 2 for x, _ in points)

    points = [((day - days[0]).days, score) for _, day, score, area in rows if score is not None and area]
    assert found == {("place", "1"): (3, 14.0, pytest.approx(slope(points[:3]), abs=1e-6)), ("place", "2"): (2, 6.0, None),
                     ("area", "N1"): (5, 10.8, pytest.approx(slope(points), abs=1e-6))}


def test_codes_count_once_per_visit(spark):
    cited = {1: "AAB", 2: "AB", 3: "B", 4: "CAB", 5: "a"}
    rows = [(str(visit), code) for visit, codes in cited.items() for code in codes] + [("6", None), (None, "A")]
    found = analytics.co_cited_codes(spark.createDataFrame(rows, "camis string, violation_code string"), ["camis"])
    assert sorted(map(tuple, found.collect())) == [
        ("A", "B", 3, 4, 3, 3 * 5 / 12), ("A", "C", 3, 1, 1, 5 / 3), ("B", "C", 4, 1, 1, 5 / 4)]


def test_changes_tell_null_from_value(spark):
    schema = "camis string, score long, grade string"
    before = spark.createDataFrame([("1", 5, None), ("2", None, "A"), ("3", 7, "B")], schema)
    after = spark.createDataFrame([("1", 5, None), ("2", 4, "a"), ("3", 7, None), ("4", None, None)], schema)
    found = merge.visit_changes(before, after, ["camis"]).orderBy("camis").collect()
    assert [(r.camis, r.change, r.changed_columns) for r in found] == [
        ("2", "changed", ["score", "grade"]), ("3", "changed", ["grade"]), ("4", "added", [])]


def test_retention_keeps_the_first_day_and_undated_rows(spark):
    days = [datetime(2021, 2, 27, 23, 59), datetime(2021, 2, 28), datetime(2024, 2, 29), None, None]
    rows = spark.createDataFrame([(day,) for day in days], "inspection_date timestamp_ntz")
    kept = merge.retain_window(rows)
    assert kept.count() == 4 and kept.where("inspection_date < '2021-02-28'").count() == 0
    assert merge.retain_window(kept).count() == 4
    assert merge.retain_window(rows, window_end=date(2024, 2, 27)).count() == 5
