"""Feed bodies, CSV fields and address keys that are easy to misread. All rows are made up."""

import time
from datetime import datetime

from pyspark.sql import functions as F

from gradeline.operators.links import address_key
from gradeline.operators.quality import typed_profile
from gradeline.operators.sequences import TRACKED_ATTRIBUTES, attribute_history, repeat_codes, stale_restaurants
from gradeline.sources.csv_layer import infer_types
from gradeline.sources.export_csv import _csv_records_udf
from gradeline.sources.feed import fetch_outcome, page_records, record_objects, records_of_pages


def test_a_body_must_be_one_json_value(spark):
    bodies = {
        '[{"camis":"1"}]': "valid", "[]": "valid", ' [{"a":1,"a":2}] ': "valid", '{"error":true}': "not_array",
        '[{"a":1}][{"a":2}]': "invalid_json", '[{"a":1}] junk': "invalid_json", '[{"a":1}, {"a"': "invalid_json",
        "[{'a':1}]": "invalid_json", "[],[]": "invalid_json", "": "invalid_json",
    }
    pages = spark.createDataFrame(
        [(i, 200, body, datetime(2025, 1, 1)) for i, body in enumerate(bodies)],
        "page_id long, status int, body string, fetched_at timestamp")
    got = {r.body: r._outcome for r in fetch_outcome(pages).collect()}
    assert got == bodies


def test_codes_that_end_in_a_letter_stay_text(spark):
    rows = spark.createDataFrame([("10F", "1", "1.5"), ("02D", "2", "2e1")], "code string, n string, x string")
    assert dict(infer_types(rows).dtypes) == {"code": "string", "n": "bigint", "x": "double"}


def test_very_long_csv_fields(spark):
    field = "x" * 200_000
    rows = spark.createDataFrame([(f"a,{field}\r\n",)], "content string").select(
        _csv_records_udf()("content").alias("records")).first()
    assert rows.records == [["a", field]]


def test_address_parts_are_not_run_together(spark):
    rows = spark.createDataFrame([("A|B", "C", "1"), ("A", "B|C", "1"), (" a ", "b|c", "1"), (None, "C", "1")],
                                 "building string, street string, zipcode string")
    keys = [r.key for r in rows.select(address_key(F.col("building"), F.col("street"), F.col("zipcode")).alias("key")).collect()]
    assert keys[0] != keys[1] == keys[2] and keys[3] is None


def test_only_objects_of_a_page_are_records(spark):
    body = r'[{"camis":"1"}, "{\"camis\":\"9\"}", 5, null, [1], {"camis":"2","location":{"type":"P"}}]'
    pages = spark.createDataFrame([(0, body), (1, "[]"), (2, '[{"camis":"3"},{}]')],
                                  "request_offset long, body string").selectExpr("date'2025-01-01' increment_date", "*")
    expected = [(0, 0, "1"), (0, 5, "2"), (2, 0, "3"), (2, 1, None)]
    stored = records_of_pages(page_records(pages))
    assert sorted(stored.select("request_offset", "record_pos", "camis").collect()) == expected
    assert sorted(record_objects(pages).select("request_offset", "record_pos").collect()) == [e[:2] for e in expected]


def _one_page(spark, body):
    return spark.createDataFrame([(0, body)], "request_offset long, body string").selectExpr(
        "date'2025-01-01' increment_date", "*")


def test_field_values_keep_their_text(spark):
    values = {
        "13": "13", "0.00001": "0.00001", "1e10": "10000000000", "40.123456789012345678": "40.123456789012345678",
        "-2.50": "-2.50", "123456789012345678901234567890": "123456789012345678901234567890", "true": "true",
        "null": None, '" a\\tb \\u00e9"': " a\tb \u00e9", '"\\ud800"': "?", '{"a":[1.50,"x",null]}': '{"a":[1.50,"x",null]}',
        "1e999999999": "1e999999999",
    }
    body = "[" + ",".join(f'{{"score":{value}}}' for value in values) + "]"
    rows = records_of_pages(page_records(_one_page(spark, body))).orderBy("record_pos").collect()
    assert [row.score for row in rows] == list(values.values())


def test_texts_that_hold_objects_are_no_records(spark):
    body = r'''["{}", "{\"camis\":null}", {}, {"camis":"1","location":{"coordinates":[-73.5,40,null,"x"]}}]'''
    rows = records_of_pages(page_records(_one_page(spark, body))).collect()
    assert [(row.record_pos, row.camis) for row in rows] == [(2, None), (3, "1")]
    assert rows[1].location == (None, [-73.5, 40.0, None, None])


def test_one_odd_element_does_not_slow_a_large_page(spark):
    record = '{"camis":"1","dba":"' + "x" * 400 + '"}'
    body = "[" + ",".join([record] * 20_000) + ",5]"
    start = time.monotonic()
    assert record_objects(_one_page(spark, body)).where("camis = '1'").count() == 20_000
    assert time.monotonic() - start < 30


def test_typed_profile_by_hand(spark):
    rows = spark.createDataFrame(
        [("0013", "12", "True", "12d", None), (" 13 ", "12.0", "false", "12d", None), (None, ".5", "FALSE", " ", None)],
        "i string, x string, b string, s string, none string")
    got = {r[0]: tuple(r)[1:] for r in typed_profile(infer_types(rows)).collect()}
    assert got == {
        "i": ("bigint", 2, 1, 1, 13.0, 13.0), "x": ("double", 3, 0, 2, 0.5, 12.0), "b": ("boolean", 3, 0, 2, None, None),
        "s": ("string", 3, 0, 2, None, None), "none": ("double", 0, 3, 0, None, None)}


def test_versions_of_a_busy_restaurant_for_any_bucket_size(spark):
    names = "AABCCCABBBAC"
    rows = spark.createDataFrame(
        [("1", datetime(2024, 1, 1 + i // 5), i, name, *["x"] * (len(TRACKED_ATTRIBUTES) - 1)) for i, name in enumerate(names)],
        ["camis", "record_date", "row_id", *TRACKED_ATTRIBUTES])
    starts = [i for i, name in enumerate(names) if i == 0 or names[i - 1] != name]
    days = [datetime(2024, 1, 1 + i // 5) for i in starts] + [None]
    expected = [(n + 1, days[n], days[n + 1], n + 1 == len(starts), names[i]) for n, i in enumerate(starts)]
    for bucket_rows in (1, 3, 100):
        versions = attribute_history(rows, bucket_rows=bucket_rows).orderBy("version_no")
        assert [tuple(r) for r in versions.select("version_no", "valid_from", "valid_to", "is_current", "dba").collect()] == expected


def test_stale_restaurants_and_repeated_codes(spark):
    visits = [("1", 2021, "04L"), ("1", 2022, "04L"), ("1", 2023, None), ("1", 2024, "04L"), ("2", 2023, "10F")]
    rows = spark.createDataFrame([(c, datetime(year, 1, 1), "Cycle", code) for c, year, code in visits],
                                 "camis string, inspection_date timestamp_ntz, inspection_type string, violation_code string")
    runs = repeat_codes(rows.union(rows), rows).collect()
    assert [tuple(r) for r in runs] == [("1", "04L", 1, 2, datetime(2021, 1, 1), datetime(2022, 1, 1))]
    places = spark.createDataFrame([("B", "1", "x"), ("A", "2", None), ("C", "3", "z")], "boro string, camis string, dba string")
    exact = stale_restaurants(places, rows, max_age_days=365).select("camis", "days_since_visit").collect()
    assert [tuple(r) for r in exact] == [("3", None)]
    older = stale_restaurants(places, rows, max_age_days=364).select("camis", "days_since_visit").collect()
    assert [tuple(r) for r in older] == [("2", 365), ("3", None)]
