"""Physical plans: no Python in the hot path, pruned scans, top-k without a full sort."""

import re

from gradeline.plans import reports, silver


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan):
    return re.findall(r"ReadSchema: struct<([^>]*(?:<[^>]*>[^>]*)*)>", plan)


def test_reports_run_without_python(spark, small_dir):
    for job in (reports.borough_summary, reports.cuisine_summary, reports.rolling_trend, silver.silver_build):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "ArrowEval" not in plan and "FlatMapGroupsInPandas" not in plan


def test_borough_summary_prunes_columns(spark, small_dir):
    df = reports.borough_summary(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    scanned = ",".join(_read_schemas(plan))
    for unused in ("violation_description", "census_tract", "bbl", "computed_region_f5dn_yrer", "location"):
        assert unused not in scanned, unused


def test_top_k_without_global_sort(spark, small_dir):
    plan = _plan(reports.cuisine_summary(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
