"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the raw tables (``depth_picks``, ``uploads``, ``surveys``,
``report_specs``) stored as ``<folder>/<name>.parquet`` and returns a DataFrame.
Jobs that publish outputs write under ``run_root(spark, folder)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataspark.functions.numeric import bin_index, confidence_weight, read_number
from strataspark.functions.projection import add_lon_lat
from strataspark.operators import (
    approx,
    boundaries,
    boundary_order,
    cells,
    charts,
    cleaning,
    history,
    lines,
    modeling,
    reports,
    sections,
    spacing,
    uploads,
)
from strataspark.plans import publish
from strataspark.plans.curation import curate_points
from strataspark.plans.upsert import clean_latest, upsert_latest_files
from strataspark.plans.withdrawals import uploaded_between, withdraw_uploads
from strataspark.schema import DEFAULT_TABLE, MEASUREMENT_COLUMNS, REGION_SIZE_M
from strataspark.sources.files import read_report, write_report
from strataspark.sources.sql_reports import sql_file_reports
from strataspark.sources.tables import read_table, replace_partitioned_table, replace_table, reset_table, store_and_read_back, truncate
from strataspark.sources.workspace import run_root


def _picks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "depth_picks")


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_points(_picks(spark, folder))


# --- cleaning steps --------------------------------------------------------------


def clean_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return _points(spark, folder)


def cleaning_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_funnel(_picks(spark, folder))


def funnel_by_upload_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.funnel_counts(_picks(spark, folder), ["upload_id"])


def select_known_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.select_known_columns(_picks(spark, folder))


def drop_incomplete_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete(_picks(spark, folder))


def coerce_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _picks(spark, folder)
    return cleaning.coerce_numeric(raw.select("upload_id", "record_no", *MEASUREMENT_COLUMNS))


def confidence_weight_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _picks(spark, folder)
    return raw.select("upload_id", "record_no", "depth_confidence",
                      confidence_weight("depth_confidence").alias("depth_conf_weight"))


def reproject_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _picks(spark, folder)
    read = raw.select(
        "upload_id", "record_no",
        read_number("easting", raw.schema["easting"].dataType).alias("easting"),
        read_number("northing", raw.schema["northing"].dataType).alias("northing"),
    )
    return add_lon_lat(read)


def reproject_by_survey_zone_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _picks(spark, folder)
    zones = read_table(spark, folder, "surveys").select("survey_name", F.col("zone").alias("__zone"))
    read = raw.select(
        "upload_id", "record_no", "survey_name",
        read_number("easting", raw.schema["easting"].dataType).alias("easting"),
        read_number("northing", raw.schema["northing"].dataType).alias("northing"),
    ).join(zones, "survey_name", "left")
    read = read.withColumn("zone", F.coalesce(F.col("__zone"), F.lit(54)).cast("int"))
    out = add_lon_lat(read, zone=F.col("zone"))
    return out.select("upload_id", "record_no", "survey_name", "zone", "longitude", "latitude")


def grid_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _picks(spark, folder)
    e = read_number("easting", raw.schema["easting"].dataType)
    n = read_number("northing", raw.schema["northing"].dataType)
    return raw.select(
        "upload_id", "record_no",
        bin_index(e, 100).alias("grid_x"), bin_index(n, 100).alias("grid_y"),
        bin_index(e, 50000).alias("region_x"), bin_index(n, 50000).alias("region_y"),
    )


def quarantine_rejected_picks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected picks with their reason, stored in a review table and read back."""
    rejected = cleaning.quarantine_rejected(_picks(spark, folder))
    return store_and_read_back(rejected, "survey.quarantined_picks")


def implausible_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw picks with impossible positions, stored in a review table and read back."""
    flagged = uploads.implausible_positions(_picks(spark, folder))
    return store_and_read_back(flagged, "survey.implausible_positions")


# --- the four reports and their relatives ---------------------------------------


def survey_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.survey_summary(_points(spark, folder))


def survey_top_vertices_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.survey_summary(_points(spark, folder), top_k=10)


def survey_summary_with_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    summary = reports.survey_summary(_points(spark, folder), ordered=False)
    catalog = read_table(spark, folder, "surveys").select("survey_name", "operator", "zone")
    return summary.join(catalog, "survey_name", "left").select(
        "survey_name", "vertex", "avg_depth", "max_elevation", "depth_rank", "operator", "zone"
    )


def cell_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cell_stats(_points(spark, folder))


def points_with_cell_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.points_with_cell_stats(_points(spark, folder))


def depth_anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.depth_anomaly(_points(spark, folder))


def depth_anomaly_by_boundary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.depth_anomaly_by_boundary(_points(spark, folder))


def boundary_depth_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.boundary_depth(_points(spark, folder))


def boundary_depth_by_survey_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.boundary_depth(_points(spark, folder), ordered=False, by_survey=True)


def regional_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_coverage(_points(spark, folder))


def report_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return charts.report_preview(reports.depth_anomaly(_points(spark, folder), ordered=False))


# --- boundaries, cells and lines ---------------------------------------------------


def boundary_depth_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return boundaries.boundary_depth_rollup(_points(spark, folder))


def boundary_age_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    return boundaries.boundary_age_pivot(_points(spark, folder))


def depth_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return boundaries.depth_histogram(_points(spark, folder))


def unit_thickness_job(spark: SparkSession, folder: str) -> DataFrame:
    return boundaries.unit_thickness(_points(spark, folder))


def survey_extent_job(spark: SparkSession, folder: str) -> DataFrame:
    return boundaries.survey_extent(_points(spark, folder))


def hot_cells_topk_job(spark: SparkSession, folder: str) -> DataFrame:
    return cells.hot_cells_topk(_points(spark, folder))


def cell_neighbourhood_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return cells.cell_neighbourhood_mean(_points(spark, folder))


def cell_survey_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    return cells.cell_survey_overlap(_points(spark, folder))


def crossover_depth_differences_job(spark: SparkSession, folder: str) -> DataFrame:
    return cells.crossover_depth_differences(_points(spark, folder))


def confidence_weighted_cell_depth_job(spark: SparkSession, folder: str) -> DataFrame:
    return cells.confidence_weighted_cell_depth(_points(spark, folder))


def anomaly_cell_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return cells.anomaly_cell_clusters(reports.depth_anomaly(_points(spark, folder), ordered=False))


def line_vertex_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return lines.line_vertex_gaps(_picks(spark, folder))


def line_profile_smoothing_job(spark: SparkSession, folder: str) -> DataFrame:
    return lines.line_profile_smoothing(_points(spark, folder))


def line_leveling_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each line's depth offset and store the levelled points as ``survey.leveled_points``."""
    points = _points(spark, folder)
    offsets = store_and_read_back(lines.line_leveling(points), "survey.line_offsets")
    replace_table(lines.apply_line_offsets(points, offsets), "survey.leveled_points")
    return offsets


# --- deliveries and the upload manifest ---------------------------------------------


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "uploads")


def latest_upload_per_file_job(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.latest_upload_per_file(_uploads(spark, folder))


def upload_log_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_log_dedup(_uploads(spark, folder))


def orphan_picks_job(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.orphan_picks(_picks(spark, folder), _uploads(spark, folder))


def empty_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.empty_uploads(_uploads(spark, folder), _picks(spark, folder))


def duplicate_raw_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.duplicate_raw_rows(_picks(spark, folder))


def unmatched_survey_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.unmatched_survey_names(_picks(spark, folder), read_table(spark, folder, "surveys"))


def survey_upload_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.survey_upload_activity(_uploads(spark, folder), _picks(spark, folder))


def survey_upload_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.survey_upload_latency(read_table(spark, folder, "surveys"), _picks(spark, folder),
                                         _uploads(spark, folder))


def confidence_mix_by_survey_job(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.confidence_mix_by_survey(_picks(spark, folder))


def reupload_pick_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.reupload_pick_changes(_picks(spark, folder), _uploads(spark, folder))


def ingest_upsert_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every upload into a processed table keyed by file, keeping latest versions.

    Picks of uploads missing from the manifest are set aside in a table of their own, to be
    merged once their upload is listed.
    """
    picks, manifest = _picks(spark, folder), _uploads(spark, folder)
    replace_table(uploads.unlisted_picks(picks, manifest), "survey.unlisted_picks")
    return upsert_latest_files(spark, picks, manifest, f"{run_root(spark, folder)}/upserted_points", reset=True)


# --- summaries, models ---------------------------------------------------------------


def approx_distinct_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_cells(_points(spark, folder))


def approx_depth_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_depth_quantiles(_points(spark, folder))


def approx_hot_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_hot_cells(_points(spark, folder))


def sample_points_for_map_job(spark: SparkSession, folder: str) -> DataFrame:
    # The place in the input tells equal rows apart, so each is drawn for itself.
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("place")
    picks = _picks(spark, folder)
    return approx.sample_points_for_map(cleaning.clean_points(picks.select(*picks.columns, place), keep=["place"]), keys=["place"])


def depth_model_by_boundary_job(spark: SparkSession, folder: str) -> DataFrame:
    points = cleaning.clean_points(_picks(spark, folder), keep=("record_no",))
    return modeling.depth_model_by_boundary(points)


def depth_domain_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.depth_domain_clusters(_points(spark, folder))


def depth_surface_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.depth_surface_grid(_points(spark, folder))


# --- tables, published reports and chart datasets -----------------------------------


def table_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_and_read_back(_points(spark, folder), DEFAULT_TABLE)


def truncate_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the processed table, then empty it and report what is left."""
    store_and_read_back(_points(spark, folder), DEFAULT_TABLE)
    rows_left, columns_kept = truncate(spark, DEFAULT_TABLE)
    return spark.createDataFrame([(rows_left, columns_kept)], "rows_left bigint, columns_kept int")


def _published(spark: SparkSession, folder: str) -> str:
    """Publish the four reports for ``folder`` and return their folder."""
    root = run_root(spark, folder)
    publish.publish_reports(publish.store_points(_points(spark, folder), f"{root}/points"), f"{root}/reports", show=0)
    return f"{root}/reports"


def publish_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    root = run_root(spark, folder)
    results = publish.publish_reports(publish.store_points(_points(spark, folder), f"{root}/points"), f"{root}/reports")
    return publish.results_frame(spark, results, "report_name")


def publish_chart_datasets_job(spark: SparkSession, folder: str) -> DataFrame:
    report_dir = _published(spark, folder)
    results = publish.publish_chart_datasets(spark, report_dir, f"{run_root(spark, folder)}/charts")
    return publish.results_frame(spark, results, "dataset_name")


def _report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Publish one report for ``folder`` and read it back with normalised column names."""
    path = f"{run_root(spark, folder)}/reports/{name}"
    write_report(publish.REPORTS[name](_points(spark, folder)), path)
    return charts.normalise_report_columns(read_report(spark, path))


def load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "survey_summary")


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return charts.column_profile(_report(spark, folder, "depth_anomaly"))


def depth_vs_elevation_job(spark: SparkSession, folder: str) -> DataFrame:
    return charts.depth_vs_elevation(_report(spark, folder, "survey_summary"))


def anomaly_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return charts.anomaly_map(_report(spark, folder, "depth_anomaly"))


def named_boundaries_job(spark: SparkSession, folder: str) -> DataFrame:
    return charts.named_boundaries(_report(spark, folder, "boundary_depth"))


def regional_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return charts.regional_quality(_report(spark, folder, "regional_coverage"))


def sql_file_report_job(spark: SparkSession, folder: str) -> DataFrame:
    specs = read_table(spark, folder, "report_specs")
    return sql_file_reports(spark, specs, _points(spark, folder), run_root(spark, folder))


def reports_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four reports as they stood at the start of 2023, for audits."""
    moment = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    results = publish.reports_as_of(_picks(spark, folder), _uploads(spark, folder), moment, run_root(spark, folder))
    return publish.results_frame(spark, results, "report_name")


def processed_table_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the processed table divided by 50 km region and read it back."""
    points = _points(spark, folder).withColumns({"region_x": bin_index("easting", REGION_SIZE_M), "region_y": bin_index("northing", REGION_SIZE_M)})
    return replace_partitioned_table(points, "survey.points_by_region", ["region_x", "region_y"])


def reset_processed_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the processed table, then preview and empty it."""
    replace_table(_points(spark, folder), DEFAULT_TABLE)
    return spark.createDataFrame([reset_table(spark, DEFAULT_TABLE)], "rows_before bigint, rows_shown int, rows_left bigint")


# --- history -------------------------------------------------------------------------


def pick_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return history.pick_history(_picks(spark, folder), _uploads(spark, folder))


def anomaly_changes_since_job(spark: SparkSession, folder: str) -> DataFrame:
    """What uploads since the start of 2024 changed in the depth anomaly report."""
    return history.anomaly_changes_since(_picks(spark, folder), _uploads(spark, folder), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))


def line_sections_job(spark: SparkSession, folder: str) -> DataFrame:
    return sections.line_sections(_points(spark, folder))


def line_spacing_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return spacing.line_spacing_check(_points(spark, folder), read_table(spark, folder, "surveys"))


def boundary_order_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return boundary_order.boundary_order_conflicts(_points(spark, folder))


def withdraw_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all uploads, then withdraw those of the second half of 2020 and publish again."""
    picks, uploads, root = _picks(spark, folder), _uploads(spark, folder), run_root(spark, folder)
    table = f"{root}/upserted_points"
    upsert_latest_files(spark, picks, uploads, table, reset=True)
    faulty = uploaded_between(uploads, dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc))
    return withdraw_uploads(picks, uploads, faulty, table, f"{root}/withdrawn_uploads", f"{root}/reports")


def master_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the current picks of all deliveries into the table ``survey.master_points``."""
    root = run_root(spark, folder)
    current = clean_latest(_picks(spark, folder), _uploads(spark, folder))
    return curate_points(current, read_table(spark, folder, "surveys"), "survey.master_points", f"{root}/points_for_review", f"{root}/points")
