"""Runnable streaming jobs over the raw pick table of an input folder.

Each job streams ``<folder>/depth_picks.parquet`` as a file source, runs until all
available input is consumed, stops, and returns what its sink holds. Outputs and
checkpoints go to a fresh run folder so that runs never mix state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strataspark.plans.lineage import checkpoint_root
from strataspark.plans.upsert import read_upserted
from strataspark.sources.tables import read_table
from strataspark.sources.workspace import output_root
from strataspark.streaming import pipelines as P


def picks_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw pick table of ``folder`` as a streaming source."""
    return P.pick_stream(spark, f"{folder.rstrip('/')}/{{depth_picks.parquet}}",
                         max_files_per_trigger=max_files_per_trigger)


def _run_dirs(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    run = uuid.uuid4().hex[:12]
    out = f"{output_root(spark, folder)}/streams/{name}/{run}"
    cp = f"{checkpoint_root(spark).rstrip('/')}/streams/{name}/{run}"
    return out, cp


def _drain(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stream_ingest_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run_dirs(spark, folder, "ingest")
    _drain(P.start_ingest(picks_source(spark, folder), out, cp))
    return spark.read.parquet(out)


def ingest_restart_after_stop_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the ingest straight after starting it, twice, then resume it to the end.

    The runs that are stopped take one file at a time. The last one takes all that are left at
    once, so that a backlog of many files does not become as many small batches.
    """
    out, cp = _run_dirs(spark, folder, "ingest_restart")
    for _ in range(2):
        P.start_ingest(picks_source(spark, folder, 1), out, cp).stop()
    _drain(P.start_ingest(picks_source(spark, folder), out, cp))
    return spark.read.parquet(out)


def stream_quarantine_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run_dirs(spark, folder, "quarantine")
    source = picks_source(spark, folder)
    ingest = P.start_ingest(source, f"{out}/processed", f"{cp}/processed")
    quarantine = P.start_quarantine(source, f"{out}/quarantine", f"{cp}/quarantine")
    _drain(ingest)
    _drain(quarantine)
    return spark.read.parquet(f"{out}/quarantine")


def stream_cell_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run_dirs(spark, folder, "cell_stats")
    _drain(P.start_cell_stats(picks_source(spark, folder), out, cp))
    return spark.read.parquet(out)


def stream_funnel_by_upload_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run_dirs(spark, folder, "funnel")
    _drain(P.start_funnel_by_upload(picks_source(spark, folder), out, cp))
    return spark.read.parquet(out)


def stream_regional_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run_dirs(spark, folder, "regional_coverage")
    _drain(P.start_regional_coverage(picks_source(spark, folder), out, cp))
    return spark.read.parquet(out)


def stream_survey_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run_dirs(spark, folder, "survey_summary")
    _drain(P.start_survey_summary(picks_source(spark, folder), out, cp))
    return spark.read.parquet(out)


def stream_anomaly_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run_dirs(spark, folder, "anomaly_alerts")
    _drain(P.start_anomaly_alerts(picks_source(spark, folder), f"{out}/points", f"{out}/alerts", cp))
    return P.read_alerts(spark, f"{out}/alerts")


def stream_upsert_latest_file_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run_dirs(spark, folder, "upsert")
    uploads = read_table(spark, folder, "uploads")
    _drain(P.start_upsert_latest_file(picks_source(spark, folder), uploads, out, cp))
    return read_upserted(spark, out, uploads)


def stream_daily_upload_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run_dirs(spark, folder, "daily_activity")
    uploads = read_table(spark, folder, "uploads")
    _drain(P.start_daily_upload_activity(picks_source(spark, folder), uploads, out, cp))
    return spark.read.parquet(out)
