"""Cleaning and reporting rules on small made-up inputs with odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gradeline.functions import na_to_null, parse_integral, parse_timestamp, round_half_even, strip, title_words
from gradeline.operators import cleaning, modelling, reports, sequences
from rows import raw_table


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_na_tokens_are_exact(spark):
    got = [r[0] for r in _one_col(spark, ["NA", "null", " NA ", "n/a", "Na"]).select(na_to_null(F.col("s"))).collect()]
    assert got == [None, None, " NA ", None, "Na"]


def test_strip_unicode_whitespace(spark):
    assert _one_col(spark, ["\t Alpha\n　"]).select(strip("s")).first()[0] == "Alpha"


def test_flag_title_case(spark):
    got = [r[0] for r in _one_col(spark, ["not-critical", None, " CRITICAL "]).select(title_words(strip("s"))).collect()]
    assert got == ["Not-Critical", None, "Critical"]


def test_lenient_dates(spark):
    got = [r[0] for r in _one_col(spark, ["3/5/2024", "2024-02-30", "1900-01-01T08:00:00", "2024", "20230612"])
           .select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2024, 3, 5), None, dt.datetime(1900, 1, 1, 8), None, None]


def test_placeholder_only_nulls_inspection_date(spark):
    raw = raw_table(spark, [{"row_id": 1, "camis": "9", "boro": "Queens", "inspection_date": "1900-01-01T08:00:00",
                             "grade_date": "1900-01-01T08:00:00"}])
    row = cleaning.build_silver(raw).first()
    assert row.inspection_date is None
    assert row.grade_date == dt.datetime(1900, 1, 1, 8)


def test_lenient_scores(spark):
    got = [r[0] for r in _one_col(spark, [" 7 ", "1e1", "-1", "12.5", "12d", "inf", "0013"])
           .select(parse_integral("s")).collect()]
    assert got == [7, 10, -1, None, None, None, 13]


def test_rounding_half_even_on_binary_double(spark):
    # 1.015 * 100 is 101.49999... as a double, while 2.675 * 100 is exactly 267.5 (an even tie up).
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()] == [0.12, 1.01, 2.68]


def test_null_keys_leave_fact_and_dimension(spark):
    raw = raw_table(spark, [
        {"row_id": 1, "camis": None, "boro": "Queens", "inspection_date": "2024-01-01", "inspection_type": "T"},
        {"row_id": 2, "camis": "5", "boro": "Queens", "inspection_date": "2024-01-01", "inspection_type": None},
        {"row_id": 3, "camis": "5", "boro": "Queens", "inspection_date": "2024-01-02", "inspection_type": "T"},
    ])
    silver = cleaning.build_silver(raw)
    assert [r.camis for r in modelling.dim_restaurant(silver).collect()] == ["5"]
    assert [(r.camis, r.inspection_date.day) for r in modelling.fact_inspections(silver).collect()] == [("5", 2)]


def test_latest_value_per_attribute(spark):
    raw = raw_table(spark, [
        {"row_id": 1, "camis": "7", "boro": "Bronx", "inspection_date": "2024-01-01", "record_date": "2024-01-01"},
        {"row_id": 2, "camis": "7", "boro": "0", "inspection_date": "2024-02-01", "record_date": "2024-03-01"},
        {"row_id": 3, "camis": "7", "boro": "Bronx", "phone": "5551234", "inspection_date": "2024-02-01",
         "record_date": None},
    ])
    row = modelling.dim_restaurant(cleaning.build_silver(raw)).first()
    assert (row.boro, row.phone) == ("UNKNOWN", "5551234")


def test_critical_rate_can_exceed_100_and_flag_without_code(spark):
    raw = raw_table(spark, [
        {"row_id": 1, "camis": "1", "boro": "Queens", "cuisine_description": "Thai", "inspection_date": "2024-01-01",
         "inspection_type": "T", "score": "10", "violation_code": "04L", "critical_flag": "Critical"},
        {"row_id": 2, "camis": "1", "boro": "Queens", "cuisine_description": "Thai", "inspection_date": "2024-01-01",
         "inspection_type": "T", "score": "10", "violation_code": None, "critical_flag": "Critical"},
    ])
    silver = cleaning.build_silver(raw)
    fact = modelling.fact_inspections(silver)
    assert tuple(fact.select("violation_count", "critical_violation_count", "has_violation").first()) == (1, 2, True)
    visits = modelling.enrich_visits(fact, modelling.dim_restaurant(silver))
    assert reports.cuisine_summary(visits, min_visits=1).first().critical_rate_pct == 200.0


def _visits(spark, rows):
    return spark.createDataFrame(rows, "camis string, dba string, boro string, cuisine_description string, "
                                       "score long, grade string, critical_violation_count long, "
                                       "inspection_date timestamp_ntz")


def test_support_floor_and_tie_break(spark):
    rows = []
    for i in range(49):
        rows.append((f"a{i}", "n", "QUEENS", "Small", 30, "A", 0, dt.datetime(2024, 1, 1)))
    for i in range(50):
        rows.append((f"b{i}", "n", "QUEENS", "Kept", 10, "A", 0, dt.datetime(2024, 1, 1)))
    for c in ("r2", "r3"):
        rows.append((c, "n", "QUEENS", "Other", 40, "A", 0, dt.datetime(2024, 1, 1)))
    visits = _visits(spark, rows)
    assert [r.cuisine_description for r in reports.cuisine_summary(visits).collect()] == ["Kept"]
    top = reports.worst_restaurants(visits, min_visits=1, top_n=2)
    assert [r.camis for r in top.collect()] == ["r2", "r3"]


def test_rolling_mean_counts_kept_rows(spark):
    rows = []
    months = [dt.datetime(2023, m, 1) for m in range(1, 13)] + [dt.datetime(2024, m, 1) for m in range(1, 4)]
    kept = [m for i, m in enumerate(months) if i != 7]
    for mean, month in enumerate(kept):
        rows += [("c", "n", "QUEENS", "X", mean, "A", 0, month)] * 10
    rows += [("c", "n", "QUEENS", "X", 99, "A", 0, months[7])] * 9
    trend = reports.rolling_trend(reports.monthly_trend(_visits(spark, rows)))
    got = [r.rolling_avg for r in trend.collect()]
    assert got == [None] * 5 + [2.5, 3.0, 3.5, 4.0, 4.5, 5.0, 5.5, 6.5, 7.5]


def test_attribute_history_across_buckets(spark):
    raw = raw_table(spark, [
        {"row_id": i, "camis": "1", "boro": "Queens", "dba": name, "inspection_date": "2024-01-01",
         "record_date": day}
        for i, (name, day) in enumerate([("A", "2024-01-01"), ("A", "2024-01-01"), ("B", "2024-01-01"),
                                         ("B", "2024-02-01"), ("A", "2024-03-01"), ("A", "2024-03-01")])
    ])
    silver = cleaning.clean_citations(raw)
    for bucket_rows in (1, 2, 1 << 20):
        got = [(r.version_no, r.dba, r.valid_from.month, r.valid_to.month if r.valid_to else None, r.is_current)
               for r in sequences.attribute_history(silver, bucket_rows=bucket_rows).orderBy("version_no").collect()]
        assert got == [(1, "A", 1, 1, False), (2, "B", 1, 3, False), (3, "A", 3, None, True)], bucket_rows


def test_numbering_spans_ranges(spark):
    from gradeline.operators.numbering import number_rows

    df = spark.createDataFrame([(f"v{i:03d}", i % 7) for i in range(200)], "v string, k int")
    got = number_rows(df, [F.col("k").desc(), F.col("v").asc()], "n", partitions=5).orderBy("n").collect()
    expected = sorted(((r[1], r[0]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [r.n for r in got] == list(range(1, 201))
    assert [(r.k, r.v) for r in got] == expected


def test_csv_type_inference(spark):
    from gradeline.sources.csv_layer import infer_types

    df = spark.createDataFrame([("1", "1.5", "a", None), ("2", "2", "1", None), (None, " 3 ", None, None)],
                               "i string, d string, s string, e string")
    out = infer_types(df)
    assert dict(out.dtypes) == {"i": "bigint", "d": "double", "s": "string", "e": "double"}
    assert [tuple(r) for r in out.collect()] == [(1, 1.5, "a", None), (2, 2.0, "1", None), (None, 3.0, None, None)]


def test_header_normalisation_runs_before_region_drop(spark):
    df = spark.createDataFrame([("Thai", "1")], ["  CUISINE  DESCRIPTION ", ":@computed_region_f5dn_yrer"])
    out = cleaning.drop_computed_columns(cleaning.normalise_columns(df))
    assert out.columns == ["cuisine_description"]


def test_clashing_headers_fail(spark):
    import pytest

    df = spark.createDataFrame([("a", "b")], ["Zip Code", "zip code"])
    with pytest.raises(ValueError, match="clash"):
        cleaning.normalise_columns(df)


def test_feed_ingest_names_missing_keys(spark):
    import json

    import pytest

    from gradeline.sources import feed

    # Made-up feed fetch whose records lack the score and grade keys.
    body = json.dumps([{"camis": "1", "dba": "X", "boro": "Queens", "inspection_date": "2025-01-01"}])
    pages = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 2), "u", dt.date(2025, 1, 2), 0, 10, 200, body)],
        "page_id long, fetched_at timestamp_ntz, endpoint string, increment_date date, request_offset long, "
        "page_size int, status int, body string")
    with pytest.raises(ValueError, match="missing columns: score, grade"):
        feed.require_feed_columns(feed.record_objects(feed.usable_fetches(pages)))


@pytest.mark.parametrize("most_repeated", [cleaning.MOST_REPEATED, 0])
def test_deduplication_keeps_the_first_of_equal_rows(spark, most_repeated):
    rows = [(7, "a", None), (3, "a", None), (5, None, "a"), (None, "b", "c"), (9, "b", "c"), (4, "d", "e"), (4, "d", "e"),
            (6, None, None), (None, "f", "g")]
    df = spark.createDataFrame(rows, "row_id bigint, x string, y string")
    kept = cleaning.deduplicate(df, most_repeated=most_repeated).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(3, "a", None), (5, None, "a"), (9, "b", "c"), (4, "d", "e"), (6, None, None), (None, "f", "g")], key=str)


def test_deduplication_compares_only_rows_with_copies(spark, monkeypatch):
    compared, first_of_equals = [], cleaning._first_of_equals
    monkeypatch.setattr(cleaning, "_first_of_equals", lambda df, *args: compared.append(df) or first_of_equals(df, *args))
    rows = spark.range(2000).select(F.col("id").alias("row_id"), F.col("id").cast("string").alias("x"))
    kept = cleaning.deduplicate(rows.unionByName(rows.where("row_id < 3").withColumn("row_id", F.col("row_id") + 5000)))
    assert (kept.count(), kept.agg(F.max("row_id")).first()[0], compared[0].count()) == (2000, 1999, 6)
