"""Withdrawing uploads that were found faulty from the merged table and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataspark.operators.cleaning import clean_points_sql
from strataspark.operators.uploads import _MANIFEST_SQL, file_versions, latest_upload_per_file
from strataspark.plans.publish import publish_reports
from strataspark.plans.upsert import clean_latest, merge_uploads, read_upserted
from strataspark.schema import PROCESSED_COLUMNS
from strataspark.sources.files import exists, read_report, write_report

#: Marks the rows that a withdrawal put back in the table.
WITHDRAWAL_MERGE = -1


def standing_uploads(spark: SparkSession, uploads: DataFrame, register: str) -> DataFrame:
    """``uploads`` without those in the ``register`` of withdrawn ones: what merges should be given."""
    if not exists(spark, register):
        return uploads
    return uploads.join(read_report(spark, register).select("upload_id"), "upload_id", "left_anti").select(uploads.columns)


def withdraw_uploads(picks: DataFrame, uploads: DataFrame, faulty: DataFrame, table_path: str, register: str, report_dir: str) -> DataFrame:
    """Take the ``faulty`` uploads (``upload_id``) out of the merged table at ``table_path``.

    Each file falls back to its latest version that still stands, or has no rows if none does.
    Only the files whose current version is withdrawn are written again. The reports in
    ``report_dir`` are published from the new table, and last the uploads enter the ``register``,
    see ``standing_uploads``. So a run that is stopped can be repeated, and uploads that are
    registered already change nothing.

    Returns a row for each file with an upload withdrawn by this run: their number, the file's
    current version before and after, and its rows in the table before and after. ``uploads``
    is the whole manifest; ``faulty`` uploads that are not in it are ignored.
    """
    spark = picks.sparkSession
    before = standing_uploads(spark, uploads, register)
    gone = before.join(faulty.select("upload_id").distinct(), "upload_id", "left_semi").select("upload_id", "uploaded_at").distinct()
    after = before.join(gone.select("upload_id"), "upload_id", "left_anti").select(uploads.columns)
    schema = clean_latest(picks, uploads).withColumn("merge_batch", F.lit(0)).schema

    counts = lambda standing: read_upserted(spark, table_path, standing, schema).groupBy("file_stem").agg(F.count("*").alias("rows"))
    current = lambda standing: latest_upload_per_file(standing).select("file_stem", "upload_id")
    withdrawn = file_versions(before).join(gone.select("upload_id"), "upload_id", "left_semi").groupBy("file_stem").agg(F.count("*").alias("withdrawn"))
    files = withdrawn.join(current(before).withColumnRenamed("upload_id", "upload_before"), "file_stem")
    files = files.join(current(after).withColumnRenamed("upload_id", "upload_after"), "file_stem", "left")
    files = files.join(counts(before).withColumnRenamed("rows", "rows_before"), "file_stem", "left")
    # The rows before are counted while the table still has them.
    changes = f"{register}_changes"
    if not write_report(files, changes):
        return read_report(spark, changes).withColumn("rows_after", F.lit(0).cast("long"))
    files = read_report(spark, changes)

    # The table may still hold the version that a file falls back to, if no picks of the next came in.
    held = spark.read.schema(schema).parquet(table_path).select("upload_id").distinct()
    fallen_back = files.where("upload_after <> upload_before").select(F.col("upload_after").alias("upload_id")).join(held, "upload_id", "left_anti")
    merge_uploads(spark, picks.join(fallen_back, "upload_id", "left_semi"), after, table_path, WITHDRAWAL_MERGE)
    publish_reports(read_upserted(spark, table_path, after, schema).select(*PROCESSED_COLUMNS), report_dir)
    known = read_report(spark, register).union(gone) if exists(spark, register) else gone
    write_report(known, register)

    found = files.join(counts(after).withColumnRenamed("rows", "rows_after"), "file_stem", "left")
    return found.select("file_stem", "withdrawn", "upload_before", "upload_after", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after")])


def uploaded_between(uploads: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The uploads that arrived from ``start`` up to, but not at, ``end``."""
    return uploads.where((F.col("uploaded_at") >= F.lit(start)) & (F.col("uploaded_at") < F.lit(end)))


def withdraw_uploads_sql(start: str, end: str) -> str:
    """Reference SQL (DuckDB dialect) over views depth_picks and uploads: both states in full."""
    return f"""
WITH m AS (SELECT *, uploaded_at >= TIMESTAMP '{start}' AND uploaded_at < TIMESTAMP '{end}' AS gone FROM ({_MANIFEST_SQL})),
f AS (SELECT file_stem, count(DISTINCT upload_id) FILTER (gone) AS withdrawn, arg_max(upload_id, (uploaded_at, upload_id)) AS upload_before,
             arg_max(upload_id, (uploaded_at, upload_id)) FILTER (NOT gone) AS upload_after
      FROM m GROUP BY file_stem),
c AS (SELECT upload_id, count(*) AS n FROM ({clean_points_sql(keep=("upload_id",))}) GROUP BY upload_id)
SELECT file_stem, withdrawn, upload_before, upload_after, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after
FROM f LEFT JOIN c b ON b.upload_id = upload_before LEFT JOIN c a ON a.upload_id = upload_after
WHERE withdrawn > 0"""


WITHDRAW_UPLOADS_SQL = withdraw_uploads_sql("2020-07-01", "2021-01-01")
