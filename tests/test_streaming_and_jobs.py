"""Streaming restarts, arrival order, report publishing and stored report texts."""

from __future__ import annotations

import os
import time
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from oracle import normalise
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from strataspark.operators import reports
from strataspark.operators.cleaning import clean_points
from strataspark.plans import publish
from strataspark.plans.upsert import read_upserted, upsert_latest_files
from strataspark.sources.sql_reports import sql_file_reports
from strataspark.sources.tables import read_table
from strataspark.streaming import pipelines as P


def _landing(small_folder: str, target: str, reverse: bool = False) -> str:
    """Split the raw picks into one Parquet file per upload, as deliveries land."""
    table = pq.read_table(os.path.join(small_folder, "depth_picks.parquet"))
    ids = sorted(set(table.column("upload_id").to_pylist()), reverse=reverse)
    os.makedirs(target, exist_ok=True)
    for i, upload in enumerate(ids):
        part = table.filter(table.column("upload_id").to_numpy() == upload)
        path = os.path.join(target, f"delivery-{i:04d}.parquet")
        pq.write_table(part, path)
        stamp = time.time() + i
        os.utime(path, (stamp, stamp))
    return target


def test_ingest_survives_stops_without_loss_or_duplicates(spark, small_folder, scratch_dir):
    landing = _landing(small_folder, os.path.join(scratch_dir, "landing"))
    out, cp = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "cp")
    first = P.start_ingest(P.pick_stream(spark, landing, max_files_per_trigger=3), out, cp)
    time.sleep(4)
    first.stop()
    for _ in range(2):
        P.start_ingest(P.pick_stream(spark, landing, max_files_per_trigger=5), out, cp).stop()
    final = P.start_ingest(P.pick_stream(spark, landing, max_files_per_trigger=7), out, cp)
    final.processAllAvailable()
    final.stop()
    got = spark.read.parquet(out)
    expected = clean_points(read_table(spark, small_folder, "depth_picks"), keep=("upload_id", "record_no"))
    assert normalise(got.select(*expected.columns).collect()) == normalise(expected.collect())


def test_streamed_summary_and_alerts_match_batch(spark, small_folder, scratch_dir):
    landing = _landing(small_folder, os.path.join(scratch_dir, "landing"), reverse=True)
    points = clean_points(read_table(spark, small_folder, "depth_picks"))
    q1 = P.start_survey_summary(P.pick_stream(spark, landing, max_files_per_trigger=10),
                                os.path.join(scratch_dir, "summary"), os.path.join(scratch_dir, "cp1"))
    q2 = P.start_anomaly_alerts(P.pick_stream(spark, landing, max_files_per_trigger=10),
                                os.path.join(scratch_dir, "points"), os.path.join(scratch_dir, "alerts"),
                                os.path.join(scratch_dir, "cp2"), buckets=8)
    for q in (q1, q2):
        q.processAllAvailable()
        q.stop()
    # Streamed means are summed in arrival order, so a mean lying exactly on a rounding
    # boundary may round the other way; keys and maxima must agree exactly.
    summary = {(r.survey_name, r.vertex): r for r in spark.read.parquet(os.path.join(scratch_dir, "summary")).collect()}
    batch = {(r.survey_name, r.vertex): r for r in reports.survey_summary(points).collect()}
    assert summary.keys() == batch.keys()
    for key, row in batch.items():
        assert abs(summary[key].avg_depth - row.avg_depth) <= Decimal("0.001")
        assert summary[key].max_elevation == row.max_elevation
    alerts = P.read_alerts(spark, os.path.join(scratch_dir, "alerts"))
    assert normalise(alerts.collect()) == normalise(reports.depth_anomaly(points).collect())


def test_upsert_is_independent_of_arrival_order(spark, small_folder, scratch_dir):
    picks = read_table(spark, small_folder, "depth_picks")
    uploads = read_table(spark, small_folder, "uploads")
    all_at_once = upsert_latest_files(spark, picks, uploads, os.path.join(scratch_dir, "once"), reset=True)
    ids = [r.upload_id for r in uploads.select("upload_id", "uploaded_at").distinct()
           .orderBy(F.col("uploaded_at").desc()).collect()]
    path = os.path.join(scratch_dir, "in_groups")
    groups = [ids[i::4] for i in range(4)]
    for n, group in enumerate(groups):
        upsert_latest_files(spark, picks.where(F.col("upload_id").isin(group)), uploads, path, merge_id=n)
    # Replaying the last merge must not add rows.
    upsert_latest_files(spark, picks.where(F.col("upload_id").isin(groups[-1])), uploads, path, merge_id=3)
    one_by_one = read_upserted(spark, path, uploads, all_at_once.schema.add("merge_batch", IntegerType()))
    assert normalise(one_by_one.collect()) == normalise(all_at_once.collect())


def test_publish_continues_past_a_failing_report(spark, small_folder, scratch_dir):
    points = clean_points(read_table(spark, small_folder, "depth_picks")).drop("age_type")
    with pytest.raises(publish.PublishError) as err:
        publish.publish_reports(points, scratch_dir, show=0)
    results = dict(err.value.results)
    assert err.value.failed == ["boundary_depth"]
    assert results["boundary_depth"] is None and results["survey_summary"] > 0
    written = spark.read.parquet(os.path.join(scratch_dir, "survey_summary"))
    assert written.count() == results["survey_summary"]
    assert not os.path.exists(os.path.join(scratch_dir, "boundary_depth"))


def test_stored_report_texts(spark, scratch_dir):
    points = spark.createDataFrame([("A", 1, 300.0), ("B", 2, 10.0)],
                                   "survey_name string, survey_line bigint, depth double")
    # Made-up report definitions: good, commented with a semicolon, blank, broken, unknown column.
    specs = spark.createDataFrame(
        [
            ("good", "SELECT survey_name, depth FROM survey_points WHERE depth > 250", "r/good"),
            ("commented", "-- per survey\nSELECT survey_name, COUNT(*) AS n FROM survey_points GROUP BY 1;", "r/c"),
            ("blank", "  \n ", "r/blank"),
            ("empty", None, "r/empty"),
            ("broken", "SELEC survey_name FROM survey_points", "r/broken"),
            ("missing", "SELECT thickness FROM survey_points", "r/missing"),
        ],
        "report_name string, sql_text string, output_folder string",
    )
    got = {r.report_name: (r.status, r.rows_written) for r in sql_file_reports(spark, specs, points, scratch_dir).collect()}
    assert got == {"good": ("written", 1), "commented": ("written", 2), "blank": ("skipped", None),
                   "empty": ("skipped", None), "broken": ("failed", None), "missing": ("failed", None)}
    assert spark.read.parquet(os.path.join(scratch_dir, "r/good")).count() == 1
    assert not os.path.exists(os.path.join(scratch_dir, "r/broken"))


def test_restarted_ingest_takes_a_backlog_at_once(spark, scratch_dir):
    import glob

    from pyspark.sql import functions as F

    from strataspark.plans.lineage import checkpoint_root
    from strataspark.streaming import jobs as stream_jobs
    from strataspark.streaming.pipelines import PICK_SCHEMA

    # Made-up picks in ten files.
    known = {"easting": "500000", "northing": "8000000", "elevation": "100", "aem_dem": "100", "depth": "10", "depth_confidence": "H"}
    columns = [F.lit(known.get(f.name, "7")).cast(f.dataType).alias(f.name) if f.name != "record_no" else F.col("id").alias("record_no") for f in PICK_SCHEMA]
    spark.range(0, 50, 1, 10).select(*columns).write.parquet(f"{scratch_dir}/depth_picks.parquet")
    batches = lambda: set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/streams/ingest_restart/*/commits/[0-9]*"))
    before = batches()
    got = stream_jobs.ingest_restart_after_stop_job(spark, scratch_dir)
    assert sorted(r.record_no for r in got.collect()) == list(range(50))
    assert 0 < len(batches() - before) <= 4
