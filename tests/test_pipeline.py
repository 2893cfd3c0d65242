"""The five-stage refresh: counts, reruns, and stopping at the first failure."""

import tempfile

import pytest

from gradeline.plans import pipeline
from gradeline.plans.layers import gold, silver
from gradeline.sources.tables import read_citations


def test_refresh_reports_each_stage(spark, small_dir):
    report = {r.stage: (r.status, r.rows_written) for r in pipeline.daily_full_refresh(spark, small_dir).collect()}
    assert [s for s in pipeline.STAGES] == list(report)
    assert report["ingest"] == ("succeeded", read_citations(spark, small_dir).count())
    assert report["profile"] == ("succeeded", 13)
    assert report["silver"] == ("succeeded", silver(spark, small_dir).count())
    assert report["gold"] == ("succeeded", gold(spark, small_dir).fact.count())
    assert report["expose"][0] == "succeeded"


def test_rerun_writes_identical_outputs(spark, small_dir):
    root = tempfile.mkdtemp(prefix="refresh-")
    raw = read_citations(spark, small_dir)
    pipeline.run_refresh(spark, raw, root)
    first = spark.read.parquet(f"{root}/gold/fact_inspections").collect()
    pipeline.run_refresh(spark, raw, root)
    second = spark.read.parquet(f"{root}/gold/fact_inspections").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_failure_skips_later_stages(spark, small_dir):
    root = tempfile.mkdtemp(prefix="refresh-fail-")
    raw = read_citations(spark, small_dir).drop("inspection_type")
    with pytest.raises(pipeline.RefreshFailed) as failure:
        pipeline.run_refresh(spark, raw, root)
    statuses = [(r.stage, r.status) for r in failure.value.report]
    assert statuses == [("ingest", "succeeded"), ("profile", "succeeded"), ("silver", "succeeded"),
                        ("gold", "failed"), ("expose", "skipped")]
