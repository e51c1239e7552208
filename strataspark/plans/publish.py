"""Report and chart publishing jobs over the processed survey table."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataspark.operators import charts, reports
from strataspark.plans.upsert import clean_latest
from strataspark.schema import CHART_NAMES, PROCESSED_COLUMNS, REPORT_NAMES
from strataspark.sources.files import read_report, write_report

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "survey_summary": reports.survey_summary,
    "depth_anomaly": reports.depth_anomaly,
    "boundary_depth": reports.boundary_depth,
    "regional_coverage": reports.regional_coverage,
}

# Chart dataset -> (report it is drawn from, reshaping function).
CHARTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "depth_vs_elevation": ("survey_summary", charts.depth_vs_elevation),
    "anomaly_map": ("depth_anomaly", charts.anomaly_map),
    "named_boundaries": ("boundary_depth", charts.named_boundaries),
    "regional_quality": ("regional_coverage", charts.regional_quality),
}


class PublishError(RuntimeError):
    """Some outputs failed; ``results`` still lists every output with its row count."""

    def __init__(self, failed: list[str], results: list[tuple[str, int | None]]):
        super().__init__(f"failed outputs: {', '.join(failed)}")
        self.failed = failed
        self.results = results


def _join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish_reports(points: DataFrame, out_dir: str, raise_on_failure: bool = True,
                    show: int = 5) -> list[tuple[str, int | None]]:
    """Write the four reports as Parquet folders named after them under ``out_dir``.

    Each report runs once: its row count is observed during the write, and the preview
    is read back from the written folder. A failing report writes nothing and the rest
    still run; the job then fails naming the failed reports.
    """
    results: list[tuple[str, int | None]] = []
    failed: list[str] = []
    for name in REPORT_NAMES:
        path = _join(out_dir, name)
        try:
            rows = write_report(REPORTS[name](points), path)
            if show:
                # Files are read by size; their names and rows have the order of the report.
                stored = read_report(points.sparkSession, path)
                stored.orderBy("_metadata.file_name", "_metadata.row_index").show(show, truncate=False)
            results.append((name, rows))
        except Exception as exc:
            log.error("report %s failed: %s", name, exc)
            failed.append(name)
            results.append((name, None))
    if failed and raise_on_failure:
        raise PublishError(failed, results)
    return results


def reports_as_of(picks: DataFrame, uploads: DataFrame, moment: dt.datetime, out_dir: str) -> list[tuple[str, int | None]]:
    """Write the four reports as they stood at ``moment``, in a folder of their own.

    They come from each file's latest version among the uploads of that time, so what arrives
    later never changes them. The cleaned points are stored once beside the reports; the current
    table and reports are not touched. Uploads missing from the manifest play no part.
    """
    folder = _join(out_dir, f"as_of_{moment:%Y%m%dT%H%M%S}")
    known = uploads.where(F.col("uploaded_at") <= F.lit(moment))
    points = store_points(clean_latest(picks, known).select(*PROCESSED_COLUMNS), f"{folder}/points")
    return publish_reports(points, f"{folder}/reports")


def store_points(points: DataFrame, path: str) -> DataFrame:
    """Write cleaned points once, so that several reports need not clean the raw text again."""
    write_report(points, path)
    return read_report(points.sparkSession, path)


def publish_chart_datasets(spark: SparkSession, report_dir: str, out_dir: str,
                           raise_on_failure: bool = True) -> list[tuple[str, int | None]]:
    """Write the four chart datasets from the published reports under ``out_dir``.

    A dataset whose report folder is missing or unreadable is skipped; the job fails at
    the end naming it.
    """
    results: list[tuple[str, int | None]] = []
    failed: list[str] = []
    for name in CHART_NAMES:
        source, shape = CHARTS[name]
        try:
            report = charts.normalise_report_columns(read_report(spark, _join(report_dir, source)))
            results.append((name, write_report(shape(report), _join(out_dir, name))))
        except Exception as exc:
            log.error("chart dataset %s failed: %s", name, exc)
            failed.append(name)
            results.append((name, None))
    if failed and raise_on_failure:
        raise PublishError(failed, results)
    return results


def results_frame(spark: SparkSession, results: list[tuple[str, int | None]], name_column: str) -> DataFrame:
    return spark.createDataFrame(results, f"{name_column} string, rows_written bigint")
