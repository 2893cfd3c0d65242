"""Steps that keep large tables from meeting in one task or one shuffle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gradeline.operators import hashes, modelling, quality, sequences
from gradeline.sources import csv_layer


def test_raw_csv_is_written_in_files_of_bounded_length(spark, tmp_path):
    rows = spark.range(250_000, numPartitions=1).select(F.col("id").cast("string"), F.lit("two\nlines").alias("text"))
    path = csv_layer.write_raw_csv(rows, f"{tmp_path}/raw")
    text = csv_layer.read_raw_csv(spark, path, rows.columns)
    assert len(text.inputFiles()) == 3
    assert text.where("text = 'two\nlines'").agg(F.count_distinct("id")).first()[0] == 250_000


@pytest.mark.parametrize("most", [hashes.MOST_HASHES, 0])
def test_only_rows_that_may_match_are_compared(spark, most):
    rows = spark.createDataFrame([(1, "a", None), (2, None, "b"), (3, "a", None), (4, "c", "d")], "id int, x string, y string")
    unique, copied = hashes.split_copies(hashes.with_hash(rows, ["x", "y"]), most)
    assert {r.id for r in copied.collect()} == ({1, 3} if most else {1, 2, 3, 4})
    assert unique.unionByName(copied).count() == 4
    apart, others = hashes.split_by_keys(rows, spark.createDataFrame([("c", "d")], "x string, y string"), most)
    assert {r.id for r in others.collect()} == ({4} if most else {1, 2, 3, 4})
    assert apart.unionByName(others).count() == 4


def test_many_hashes_share_few_marks(spark):
    rows = spark.range(1_000).withColumn("_hash", F.xxhash64("id"))
    apart, others = hashes.split_by_hash(rows, rows.where("id < 50"), most=4)
    assert others.where("id < 50").count() == 50 and 0 < apart.count() == 1_000 - others.count()


def test_old_rows_of_complete_restaurants_do_not_reach_the_dimension(spark):
    days = [dt.datetime(2025, 1, n) for n in range(1, 5)]
    rows = [(1, "r", days[0], "old", "x"), (2, "r", days[1], "a", "b"), (3, "r", days[2], None, "c"), (4, "r", None, "d", "d"),
            (5, "s", days[0], "e", None), (6, "s", None, "f", "g"), (7, None, days[3], "h", "h")]
    silver = spark.createDataFrame(rows, "row_id long, camis string, record_date timestamp_ntz, dba string, boro string")
    recent = modelling.recent_records(silver)
    assert {r.row_id for r in recent.collect()} == {2, 3, 5, 6}
    found = {tuple(r) for r in modelling.dim_restaurant(recent).collect()}
    assert found == {("r", "a", "c"), ("s", "e", "g")} == {tuple(r) for r in modelling.dim_restaurant(silver).collect()}


def test_a_value_that_moves_between_columns_starts_a_version(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [(1, "r", day, "a", None), (2, "r", day, None, "a"), (3, "r", day, None, "a"), (4, "r", day, "a", None)]
    silver = spark.createDataFrame(rows, "row_id long, camis string, record_date timestamp_ntz, dba string, boro string")
    for bucket_rows in (1, 2, 100):
        found = sequences.attribute_history(silver, ("dba", "boro"), bucket_rows)
        assert sorted((r.version_no, r.dba, r.boro, r.is_current) for r in found.collect()) == [
            (1, "a", None, False), (2, None, "a", False), (3, "a", None, True)]


def test_raw_profile_counts_rows_that_repeat(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/citations.parquet").limit(50)
    found = {r.metric: r.value for r in quality.raw_profile(raw.unionByName(raw.limit(5))).collect()}
    assert found["row_count"] == "55" and int(found["duplicate_row_count"]) >= 5
