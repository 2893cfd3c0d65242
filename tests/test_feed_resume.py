"""A resumable feed ingest stopped and restarted equals one uninterrupted run."""

import glob
import os
import tempfile

from gradeline.plans import feed


def test_stop_and_restart_equals_single_run(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    root = tempfile.mkdtemp(prefix="feed-resume-")
    single = feed.ingest_feed(spark, pages, f"{root}/single")
    table = f"{root}/resumable/citations"
    feed.resumable_feed_ingest(spark, pages, f"{root}/whole")
    spark.read.parquet(f"{root}/whole").repartition(6).write.parquet(table)
    stored = sorted(glob.glob(f"{table}/*.parquet"))
    assert len(stored) > 1
    for path in stored[::2]:  # as if the run had stopped while its files were put in place
        os.remove(path)
    resumed = feed.resumable_feed_ingest(spark, pages, table)
    again = feed.resumable_feed_ingest(spark, pages, table)
    assert again.count() == single.count()
    assert again.exceptAll(single).count() == 0
    assert single.exceptAll(resumed).count() == 0


def test_new_days_are_appended(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    first_day = pages.agg({"increment_date": "min"}).collect()[0][0]
    root = tempfile.mkdtemp(prefix="feed-append-")
    table = f"{root}/citations"
    early = feed.resumable_feed_ingest(spark, pages.where(pages.increment_date == first_day), table)
    n_early = early.count()
    full = feed.resumable_feed_ingest(spark, pages, table)
    single = feed.ingest_feed(spark, pages, f"{root}/single")
    assert n_early > 0
    assert full.count() == single.count()
    assert full.exceptAll(single).count() == 0
