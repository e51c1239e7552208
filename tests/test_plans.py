"""Physical plans: no Python in the row path, no shuffle in cleaning, pruned scans."""

from __future__ import annotations

import pytest

from strataspark.operators import reports
from strataspark.operators.cleaning import clean_points
from strataspark.plans import jobs
from strataspark.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, small_folder):
    return read_table(spark, small_folder, "depth_picks")


def test_cleaning_has_no_shuffle_and_no_python(raw):
    plan = _plan(clean_points(raw))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WholeStageCodegen" in plan or "*(" in plan


@pytest.mark.parametrize("job", [
    jobs.survey_summary_job, jobs.depth_anomaly_job, jobs.boundary_depth_job, jobs.regional_coverage_job,
    jobs.cell_stats_job, jobs.line_profile_smoothing_job, jobs.reupload_pick_changes_job,
    jobs.depth_model_by_boundary_job,
], ids=lambda j: j.__name__)
def test_reports_stay_in_the_jvm(spark, small_folder, job):
    plan = _plan(job(spark, small_folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(raw):
    plan = _plan(reports.cell_stats(clean_points(raw)))
    assert "remark" not in plan and "upload_id" not in plan


def test_statistics_side_skips_reprojection(raw):
    plan = _plan(reports.cell_stats(clean_points(raw)))
    assert "ATAN2" not in plan.upper() and "SINH" not in plan.upper()


def test_anomaly_filter_is_not_rewritten_into_the_series(raw):
    plan = _plan(reports.depth_anomaly(clean_points(raw), ordered=False))
    # The series is evaluated once, in a projection feeding the fence; no filter holds it.
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("ATAN2" in line.upper() for line in filters)


def test_funnel_is_one_aggregation(raw):
    from strataspark.operators.cleaning import cleaning_funnel

    plan = _plan(cleaning_funnel(raw))
    assert plan.count("Exchange") <= 1
