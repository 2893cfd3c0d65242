"""Streaming feed jobs end with the batch results, across restarts and replays."""

import datetime as dt
import json
import tempfile

import pytest

from gradeline.operators import merge, modelling
from gradeline.plans.feed import ingest_feed
from gradeline.sources import feed
from gradeline.streaming import batch_log, feed_stream


def _record(camis, date, code, score, boro="Queens", flag="Critical"):
    return {"camis": camis, "dba": "X", "boro": boro, "inspection_date": date, "inspection_type": "Cycle",
            "violation_code": code, "critical_flag": flag, "score": score, "grade": "A",
            "record_date": "2025-01-01T00:00:00.000"}


def _pages():
    # Made-up feed fetches: a retried page after a 503, a truncated body, a
    # repeated fetch of a taken page, an object body, and an end-of-day page.
    t = dt.datetime
    day1, day2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    p0 = json.dumps([_record("1", "2024-12-01T00:00:00.000", "04L", "12"),
                     _record("2", "2024-12-02T00:00:00.000", "10F", 7, boro="0", flag="Not Critical")])
    p1 = json.dumps([_record("1", "2024-12-01T00:00:00.000", "06D", "12"), {"camis": "3", "extra": 1}])
    p2 = json.dumps([_record("1", "2024-12-01T00:00:00.000", "04L", "20")])
    return [
        (0, t(2025, 1, 1, 1), "u", day1, 0, 2, 200, p0),
        (1, t(2025, 1, 1, 2), "u", day1, 2, 2, 503, '{"error": true}'),
        (2, t(2025, 1, 1, 3), "u", day1, 2, 2, 200, p1[:-5]),
        (3, t(2025, 1, 1, 4), "u", day1, 2, 2, 200, p1),
        (4, t(2025, 1, 1, 5), "u", day1, 4, 2, 200, "[]"),
        (5, t(2025, 1, 2, 1), "u", day2, 0, 2, 200, p2),
        (6, t(2025, 1, 2, 2), "u", day1, 2, 2, 200, p1),
        (7, t(2025, 1, 2, 3), "u", day2, 2, 2, 200, '{"not": "an array"}'),
    ]


@pytest.fixture(scope="module")
def fetches(spark):
    return spark.createDataFrame(_pages(), feed_stream.FETCH_SCHEMA)


def _land(fetches, landing, ids, name):
    fetches.where(fetches.page_id.isin(ids)).coalesce(1).write.parquet(f"{landing}/{name}")


def test_stream_ingest_restarts_equal_batch(spark, fetches):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, root = f"{work}/landing", f"{work}/out"
    _land(fetches, landing, [0, 1, 2], "a0")
    feed_stream.run_ingest(spark, landing, root)
    _land(fetches, landing, [3, 4, 5], "a1")
    feed_stream.run_ingest(spark, landing, root)
    _land(fetches, landing, [6, 7], "a2")
    streamed = feed_stream.run_ingest(spark, landing, root)
    again = feed_stream.run_ingest(spark, landing, root)
    batch = ingest_feed(spark, fetches, f"{work}/batch")
    assert streamed.count() == batch.count() == 5
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_stream_aggregates_equal_batch(spark, fetches):
    work = tempfile.mkdtemp(prefix="stream-agg-")
    landing, root = f"{work}/landing", f"{work}/out"
    for i, ids in enumerate(([0, 1, 2, 3], [4, 5], [6, 7])):
        _land(fetches, landing, ids, f"a{i}")
    feed_stream.run_ingest(spark, landing, root)
    visits = feed_stream.run_visit_rollup(spark, root)
    records = merge.clean_feed_records(feed.feed_records(fetches))
    expected = modelling.fact_inspections(records, order=feed.delivery_order())
    assert sorted(map(tuple, visits.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    scores = {r.boro: (r.visits, r.avg_score) for r in feed_stream.borough_scores(spark, root).collect()}
    assert scores == {"QUEENS": (1, 12.0), "UNKNOWN": (1, 7.0)}
    activity = {r.camis: (r.records, r.increment_days) for r in feed_stream.run_restaurant_activity(spark, root).collect()}
    assert activity == {"1": (3, 2), "2": (1, 1), "3": (1, 1)}
    dedup = feed_stream.run_dedup(spark, root)
    assert dedup.count() == 5 and dedup.agg({"deliveries": "sum"}).first()[0] == 5


def _same(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_compaction_between_batches_equals_batch(spark, fetches):
    work = tempfile.mkdtemp(prefix="stream-compact-")
    landing, root = f"{work}/landing", f"{work}/out"
    batch = ingest_feed(spark, fetches, f"{work}/batch")
    for name, ids in (("a0", [0, 1]), ("a1", [2, 3]), ("a2", [4, 5])):
        _land(fetches, landing, ids, name)
        feed_stream.run_ingest(spark, landing, root)
    assert _same(feed_stream.compact_logs(spark, root), batch)
    assert _same(feed_stream.compact_logs(spark, root), batch)
    # A page fetched again after its records were gathered adds nothing.
    _land(fetches, landing, [6, 7], "a3")
    assert _same(feed_stream.run_ingest(spark, landing, root), batch)
    assert _same(feed_stream.compact_logs(spark, root), batch)
    assert feed_stream.run_restaurant_activity(spark, root).agg({"records": "sum"}).first()[0] == 5


def test_readers_see_each_row_once_whatever_compactions_do(spark):
    folder = tempfile.mkdtemp(prefix="log-") + "/log"
    schema = spark.createDataFrame([], "k long, v string").schema
    rows = lambda: sorted((r.k, r.v, r.batch_id) for r in batch_log.read_published(spark, folder, schema).collect())
    publish = lambda n: batch_log.publish_batch(spark.createDataFrame([(1, f"v{n}"), (n, "x")], schema), folder, n)
    assert rows() == []
    for n in range(3):
        publish(n)
    expected = sorted([(1, f"v{n}", n) for n in range(3)] + [(n, "x", n) for n in range(3)])
    before = batch_log.read_published(spark, folder, schema)
    batch_log.compact(spark, folder, schema)
    assert rows() == expected and before.count() == 6
    # A compaction that stopped leaves a staging folder, a slower one a shorter segment.
    spark.range(3).write.parquet(f"{folder}_staging/stopped")
    before.where("batch_id < 2").write.parquet(f"{folder}_compacted/batches-0-1")
    assert rows() == expected
    publish(3)
    publish(3)
    assert rows() == sorted(expected + [(1, "v3", 3), (3, "x", 3)])
    batch_log.compact(spark, folder, schema, key=["k"])
    latest = batch_log.latest_per_key(batch_log.read_published(spark, folder, schema), ["k"])
    assert sorted(map(tuple, latest.collect())) == [(0, "x"), (1, "v3"), (2, "x"), (3, "x")]


def test_a_batch_stopped_while_staging_is_published_whole(spark):
    folder = tempfile.mkdtemp(prefix="log-") + "/log"
    rows = spark.range(10).selectExpr("id k")
    rows.limit(4).write.parquet(f"{folder}_staging/batch_id=0")
    assert batch_log.read_published(spark, folder, rows.schema).count() == 0
    batch_log.publish_batch(rows, folder, 0)
    assert batch_log.read_published(spark, folder, rows.schema).count() == 10


def test_a_batch_of_few_pages_is_published_as_one_file(spark):
    # Made-up pages. Every file takes part in the steps of later streams.
    day = dt.date(2025, 1, 1)
    rows = [(i, dt.datetime(2025, 1, 1, 1, i), "u", day, i, 1, 200, json.dumps([_record(str(i), "2024-12-01", "04L", i)]))
            for i in range(40)]
    work = tempfile.mkdtemp(prefix="stream-files-")
    _land(spark.createDataFrame(rows, feed_stream.FETCH_SCHEMA), f"{work}/landing", list(range(40)), "a0")
    assert feed_stream.run_ingest(spark, f"{work}/landing", f"{work}/out").count() == 40
    assert len(spark.read.parquet(f"{work}/out/raw").inputFiles()) == 1
