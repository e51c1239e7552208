"""Bringing the processed table and the published reports up to date after new uploads.

New points come into the table as one folder, which also lists the uploads they are from. It is
written aside and then renamed, so picks and record appear together: a run that is stopped
anywhere can be repeated and adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataspark.operators.cleaning import clean_points
from strataspark.plans import publish
from strataspark.schema import DEFAULT_TABLE
from strataspark.sources.files import exists, move
from strataspark.sources.tables import table_location

#: Readers of a table pass over names with an underscore.
_MERGES, _UPLOADS, _REPORTED = "merge-*", "_uploads", "_reported"


def merged_uploads(spark: SparkSession, table: str) -> DataFrame:
    """The uploads (``upload_id``) that were merged into the present version of ``table``."""
    recorded = f"{table_location(spark, table)}/{_MERGES}/{_UPLOADS}"
    if not exists(spark, recorded):
        return spark.createDataFrame([], "upload_id long")
    return spark.read.schema("upload_id long").parquet(recorded)


def merge_new_picks(picks: DataFrame, new_uploads: DataFrame, table: str) -> bool:
    """Add the cleaned ``picks`` of ``new_uploads`` to ``table``, but for uploads merged before.

    Returns whether there were any. Uploads whose picks have not landed yet stay open for a
    later run.
    """
    spark = picks.sparkSession
    waiting = new_uploads.select("upload_id").distinct().join(merged_uploads(spark, table), "upload_id", "left_anti")
    fresh = picks.join(waiting, "upload_id", "left_semi")
    if fresh.isEmpty():
        return False
    location, merge = table_location(spark, table), uuid.uuid4().hex
    aside = f"{location}/_incoming/{merge}"
    fresh.select(F.col("upload_id").cast("long")).distinct().write.parquet(f"{aside}/{_UPLOADS}")
    # Exactly the recorded uploads, even if more picks land meanwhile.
    recorded = spark.read.parquet(f"{aside}/{_UPLOADS}")
    clean_points(picks.join(recorded, "upload_id", "left_semi")).write.mode("append").parquet(f"{aside}/points")
    move(spark, aside, f"{location}/merge-{merge}")
    spark.catalog.refreshTable(table)
    return True


def refresh_after_uploads(spark: SparkSession, picks: DataFrame, uploads: DataFrame, cutoff,
                          report_dir: str, table: str = DEFAULT_TABLE) -> list[tuple[str, int | None]]:
    """Add cleaned picks of uploads made after ``cutoff`` to ``table`` and republish the reports.

    ``table`` is one that ``replace_table`` has stored. Only new picks are cleaned; the reports
    are recomputed from the updated table, since every report aggregates over all of it. A rerun
    with no new picks changes neither the table nor the report folders, unless an earlier run
    was stopped before its reports were out.
    Returns (output_name, rows_written) for the table and the four reports.
    """
    merge_new_picks(picks, uploads.where(F.col("uploaded_at") > F.lit(cutoff)), table)
    merged = merged_uploads(spark, table)
    state = merged.agg(F.count("*").alias("uploads"), F.coalesce(F.bit_xor(F.xxhash64("upload_id")), F.lit(0)).alias("mixed"))
    reported = f"{table_location(spark, table)}/{_REPORTED}"
    if merged.isEmpty() or exists(spark, reported) and spark.read.parquet(reported).intersect(state).count():
        results = [(name, spark.read.parquet(f"{report_dir}/{name}").count()) for name in publish.REPORTS]
    else:
        results = publish.publish_reports(spark.table(table), report_dir, show=0)
        state.write.mode("append").parquet(reported)
    return [("processed_table", spark.table(table).count()), *results]
