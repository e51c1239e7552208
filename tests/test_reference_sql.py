"""Every job with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from strataspark.operators import boundaries, boundary_order, charts, cleaning, history, reports, sections, spacing, uploads
from strataspark.plans import curation, jobs, upsert, withdrawals
from strataspark.streaming import jobs as stream_jobs

INGEST_SQL = cleaning.clean_points_sql(keep=("upload_id", "record_no"))

CASES = [
    (jobs.clean_points_job, cleaning.CLEAN_POINTS_SQL),
    (jobs.cleaning_funnel_job, cleaning.CLEANING_FUNNEL_SQL),
    (jobs.funnel_by_upload_job, cleaning.FUNNEL_BY_UPLOAD_SQL),
    (jobs.quarantine_rejected_picks_job, cleaning.QUARANTINE_REJECTED_PICKS_SQL),
    (jobs.select_known_columns_job, cleaning.SELECT_KNOWN_COLUMNS_SQL),
    (jobs.drop_incomplete_job, cleaning.DROP_INCOMPLETE_SQL),
    (jobs.coerce_numeric_job, cleaning.COERCE_NUMERIC_SQL),
    (jobs.confidence_weight_job, cleaning.CONFIDENCE_WEIGHT_SQL),
    (jobs.reproject_job, cleaning.REPROJECT_SQL),
    (jobs.reproject_by_survey_zone_job, cleaning.REPROJECT_BY_SURVEY_ZONE_SQL),
    (jobs.grid_bins_job, cleaning.GRID_BINS_SQL),
    (jobs.survey_summary_job, reports.SURVEY_SUMMARY_SQL),
    (jobs.survey_top_vertices_job, reports.SURVEY_TOP_VERTICES_SQL),
    (jobs.survey_summary_with_catalog_job, reports.SURVEY_SUMMARY_WITH_CATALOG_SQL),
    (jobs.cell_stats_job, reports.CELL_STATS_SQL),
    (jobs.points_with_cell_stats_job, reports.POINTS_WITH_CELL_STATS_SQL),
    (jobs.depth_anomaly_job, reports.DEPTH_ANOMALY_SQL),
    (jobs.depth_anomaly_by_boundary_job, reports.DEPTH_ANOMALY_BY_BOUNDARY_SQL),
    (jobs.boundary_depth_job, reports.BOUNDARY_DEPTH_SQL),
    (jobs.boundary_depth_by_survey_job, reports.BOUNDARY_DEPTH_BY_SURVEY_SQL),
    (jobs.regional_coverage_job, reports.REGIONAL_COVERAGE_SQL),
    (jobs.report_preview_job, reports.REPORT_PREVIEW_SQL),
    (jobs.boundary_depth_rollup_job, boundaries.BOUNDARY_DEPTH_ROLLUP_SQL),
    (jobs.boundary_age_pivot_job, boundaries.BOUNDARY_AGE_PIVOT_SQL),
    (jobs.depth_histogram_job, boundaries.DEPTH_HISTOGRAM_SQL),
    (jobs.unit_thickness_job, boundaries.UNIT_THICKNESS_SQL),
    (jobs.survey_extent_job, boundaries.SURVEY_EXTENT_SQL),
    (jobs.latest_upload_per_file_job, uploads.LATEST_UPLOAD_PER_FILE_SQL),
    (jobs.upload_log_dedup_job, uploads.UPLOAD_LOG_DEDUP_SQL),
    (jobs.orphan_picks_job, uploads.ORPHAN_PICKS_SQL),
    (jobs.empty_uploads_job, uploads.EMPTY_UPLOADS_SQL),
    (jobs.duplicate_raw_rows_job, uploads.DUPLICATE_RAW_ROWS_SQL),
    (jobs.unmatched_survey_names_job, uploads.UNMATCHED_SURVEY_NAMES_SQL),
    (jobs.survey_upload_activity_job, uploads.SURVEY_UPLOAD_ACTIVITY_SQL),
    (jobs.survey_upload_latency_job, uploads.SURVEY_UPLOAD_LATENCY_SQL),
    (jobs.confidence_mix_by_survey_job, uploads.CONFIDENCE_MIX_BY_SURVEY_SQL),
    (jobs.implausible_positions_job, uploads.IMPLAUSIBLE_POSITIONS_SQL),
    (jobs.reupload_pick_changes_job, uploads.REUPLOAD_PICK_CHANGES_SQL),
    (jobs.ingest_upsert_by_file_job, upsert.INGEST_UPSERT_BY_FILE_SQL),
    (jobs.pick_history_job, history.PICK_HISTORY_SQL),
    (jobs.anomaly_changes_since_job, history.anomaly_changes_sql("2024-01-01")),
    (jobs.line_sections_job, sections.LINE_SECTIONS_SQL),
    (jobs.boundary_order_conflicts_job, boundary_order.BOUNDARY_ORDER_CONFLICTS_SQL),
    (jobs.withdraw_uploads_job, withdrawals.WITHDRAW_UPLOADS_SQL),
    (jobs.line_spacing_check_job, spacing.LINE_SPACING_CHECK_SQL),
    (jobs.master_points_job, curation.MASTER_POINTS_SQL),
    (jobs.table_roundtrip_job, cleaning.CLEAN_POINTS_SQL),
    (jobs.load_report_job, charts.LOAD_REPORT_SQL),
    (jobs.column_profile_job, charts.COLUMN_PROFILE_SQL),
    (jobs.depth_vs_elevation_job, charts.DEPTH_VS_ELEVATION_SQL),
    (jobs.anomaly_map_job, charts.ANOMALY_MAP_SQL),
    (jobs.named_boundaries_job, charts.NAMED_BOUNDARIES_SQL),
    (jobs.regional_quality_job, charts.REGIONAL_QUALITY_SQL),
    (jobs.publish_reports_job, charts.PUBLISH_REPORTS_SQL),
    (jobs.publish_chart_datasets_job, charts.PUBLISH_CHART_DATASETS_SQL),
    (stream_jobs.stream_ingest_uploads_job, INGEST_SQL),
    (stream_jobs.ingest_restart_after_stop_job, INGEST_SQL),
    (stream_jobs.stream_quarantine_rejects_job, cleaning.QUARANTINE_REJECTED_PICKS_SQL),
    (stream_jobs.stream_cell_stats_job, reports.CELL_STATS_SQL),
    (stream_jobs.stream_funnel_by_upload_job, cleaning.FUNNEL_BY_UPLOAD_SQL),
    (stream_jobs.stream_regional_coverage_job, reports.REGIONAL_COVERAGE_SQL),
    (stream_jobs.stream_survey_summary_job, reports.SURVEY_SUMMARY_SQL),
    (stream_jobs.stream_anomaly_alerts_job, reports.DEPTH_ANOMALY_SQL),
    (stream_jobs.stream_upsert_latest_file_job, upsert.INGEST_UPSERT_BY_FILE_SQL),
]

# The cleaning and report core is also checked on the copy with nulls and repeated keys.
HISTORY = [c for c in CASES if c[0] in (jobs.pick_history_job, jobs.anomaly_changes_since_job, jobs.line_sections_job, jobs.boundary_order_conflicts_job, jobs.withdraw_uploads_job, jobs.master_points_job, jobs.line_spacing_check_job)]
ODD_CASES = CASES[:22] + HISTORY


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables_match_reference(spark, small_folder, job, sql):
    assert_same_rows(job(spark, small_folder), small_folder, sql)


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables_match_reference(spark, odd_folder, job, sql):
    assert_same_rows(job(spark, odd_folder), odd_folder, sql)
