"""Replacing stored reports and tables, and running reports kept as SQL text."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from strataspark.operators.sections import distances_along_lines
from strataspark.plans import jobs, publish
from strataspark.plans.upsert import clean_latest
from strataspark.sources.files import read_report, write_report
from strataspark.sources.sql_reports import sql_reports_from_files
from strataspark.sources.tables import read_table, reset_table


def test_failed_write_leaves_the_earlier_report(spark, scratch_dir):
    path = f"{scratch_dir}/report"
    assert write_report(spark.range(5), path) == 5
    # Some tasks finish before one fails.
    broken = spark.range(0, 100, 1, 8).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_report(broken, path)
    assert read_report(spark, path).count() == 5
    assert write_report(spark.range(7), path) == 7 and read_report(spark, path).count() == 7


def test_sql_reports_from_files(spark, scratch_dir):
    texts = {
        "plain": "SELECT survey_name, count(*) AS n\nFROM survey_points GROUP BY survey_name; -- done",
        "comment": "/* all; of them */ WITH a AS (SELECT 1 AS x) SELECT * FROM a -- ;\n;",
        "blank": " \n\t",
        "misspelt": "SELEC 1",
        "two": "SELECT 1 AS x; DROP TABLE kept",
        "command": "DROP TABLE kept",
        "insert": "INSERT INTO kept VALUES (9)",
    }
    spark.sql("DROP TABLE IF EXISTS kept")
    spark.range(3).write.saveAsTable("kept")
    for name, text in texts.items():
        with open(f"{scratch_dir}/{name}.sql", "w") as file:
            file.write(text)
    write_report(spark.range(4), f"{scratch_dir}/out/misspelt")
    files = [(name, f"{scratch_dir}/{name}.sql", f"{scratch_dir}/out/{name}") for name in [*texts, "missing"]]
    points = spark.createDataFrame([("a",), ("a",), ("b",)], "survey_name string")
    got = {r.report_name: (r.status, r.rows_written) for r in sql_reports_from_files(spark, files, points).collect()}
    failed = dict.fromkeys(["misspelt", "two", "command", "insert"], ("failed", None))
    assert got == {"plain": ("written", 2), "comment": ("written", 1), "blank": ("skipped", None), "missing": ("skipped", None)} | failed
    assert spark.table("kept").count() == 3 and read_report(spark, f"{scratch_dir}/out/misspelt").count() == 4


def test_regions_are_stored_apart(spark, small_folder):
    stored = jobs.processed_table_by_region_job(spark, small_folder)
    points = jobs.clean_points_job(spark, small_folder)
    assert stored.columns[:-2] == points.columns and stored.drop("region_x", "region_y").exceptAll(points).isEmpty()
    assert stored.count() == points.count()
    x, y = stored.where("region_x is not null and region_y is not null").select("region_x", "region_y").first()
    chosen = stored.where((F.col("region_x") == x) & (F.col("region_y") == y))
    folders = {os.path.dirname(r.file) for r in chosen.select(F.col("_metadata.file_path").alias("file")).distinct().collect()}
    assert len(folders) == 1 and folders.pop().endswith(f"region_x={x}/region_y={y}")
    assert "PartitionFilters: [isnotnull(region_x" in chosen._jdf.queryExecution().toString()


def test_reset_shows_then_empties(spark, small_folder):
    row = jobs.reset_processed_table_job(spark, small_folder).first()
    assert tuple(row) == (jobs.clean_points_job(spark, small_folder).count(), 5, 0)
    assert reset_table(spark) == (0, 0, 0)
    with pytest.raises(Exception, match="(?i)not.found"):
        reset_table(spark, "survey.no_such_table")


def test_later_uploads_do_not_change_past_reports(spark, small_folder, scratch_dir):
    picks, uploads = read_table(spark, small_folder, "depth_picks"), read_table(spark, small_folder, "uploads")
    moment = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    known = uploads.where(F.col("uploaded_at") <= F.lit(moment))
    first = publish.reports_as_of(picks, uploads, moment, f"{scratch_dir}/a")
    assert first == publish.reports_as_of(picks.join(known.select("upload_id").distinct(), "upload_id", "left_semi"), known, moment, f"{scratch_dir}/b")
    points = clean_latest(picks, known)
    assert dict(first) == {name: report(points).count() for name, report in publish.REPORTS.items()} and dict(first)["survey_summary"] > 0
    assert len(glob.glob(f"{scratch_dir}/a/as_of_*/reports/[a-z]*")) == 4


def test_distances_against_a_plain_loop(spark):
    rows = [("s", line, v, (v * 37 % 101) * 10.0, (v * 53 % 97) * 7.0) for line, numbers in ((1, range(-20, 200, 3)), (2, [5]), (3, [1, 500, 9000])) for v in numbers]
    table = spark.createDataFrame(rows, "survey_name string, survey_line long, vertex long, easting double, northing double")
    got = {(r.survey_line, r.vertex): r.distance_m for r in distances_along_lines(table, block=16).collect()}
    before, total = None, 0.0
    for _, line, v, e, n in rows:
        total = total + ((e - before[1]) ** 2 + (n - before[2]) ** 2) ** 0.5 if before and before[0] == line else 0.0
        before = (line, e, n)
        assert got[line, v] == pytest.approx(total)
