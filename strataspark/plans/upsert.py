"""Keeping only the latest version of every delivered file in the processed points.

The merged table is a Parquet folder partitioned by ``file_stem``. A merge rewrites
only the partitions of the files it touches (dynamic partition overwrite), so other
files' rows are left as they are. Rows carry the id of the merge that wrote them, so
replaying a merge (after a restart) replaces its own earlier output instead of adding
to it. Readers see only rows of each file's current version, so a stale partition is
never visible even before a newer version's rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strataspark.operators.cleaning import clean_points
from strataspark.operators.uploads import current_uploads
from strataspark.plans.lineage import cut_lineage
from strataspark.schema import PROCESSED_COLUMNS
from strataspark.sources.files import exists

UPSERT_COLUMNS = ("upload_id", "file_stem", "record_no") + PROCESSED_COLUMNS
MERGE_COLUMN = "merge_batch"


def clean_latest(picks: DataFrame, uploads: DataFrame) -> DataFrame:
    """Cleaned picks of current file versions, with upload_id, file_stem and record_no."""
    latest = current_uploads(uploads)
    tagged = picks.join(latest, "upload_id", "inner")
    return clean_points(tagged, keep=("upload_id", "file_stem", "record_no"))


def _stored(spark: SparkSession, table_path: str, schema: StructType | None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path)


def read_upserted(spark: SparkSession, table_path: str, uploads: DataFrame,
                  schema: StructType | None = None) -> DataFrame:
    """The merged table as readers see it: rows of each file's current version only."""
    stored = _stored(spark, table_path, schema)
    visible = stored.join(current_uploads(uploads).select("upload_id"), "upload_id", "left_semi")
    return visible.select(*UPSERT_COLUMNS)


def merge_uploads(spark: SparkSession, picks: DataFrame, uploads: DataFrame, table_path: str,
                  merge_id: int, reset: bool = False) -> None:
    """Merge arriving picks into the table at ``table_path`` as merge number ``merge_id``.

    Picks of versions older than a file's current one are ignored; a file's partition
    keeps the rows of its current version already merged by other merges plus the
    arriving ones. ``reset`` replaces the whole table with this merge's rows.
    """
    incoming = clean_latest(picks, uploads).withColumn(MERGE_COLUMN, F.lit(int(merge_id)))
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    if reset or not exists(spark, table_path):
        incoming.repartition("file_stem").write.mode("overwrite").partitionBy("file_stem").parquet(table_path)
        return
    touched = incoming.select("file_stem").distinct()
    existing = _stored(spark, table_path, incoming.schema).join(touched, "file_stem", "left_semi")
    kept = existing.where(F.col(MERGE_COLUMN) != F.lit(int(merge_id))).join(
        current_uploads(uploads).select("upload_id"), "upload_id", "left_semi"
    )
    merged = kept.select(*incoming.columns).unionByName(incoming)
    # The merged partitions are read from the folder they replace; materialise first.
    merged = cut_lineage(merged)
    (merged.repartition("file_stem").write.mode("overwrite").options(**writer_opts)
     .partitionBy("file_stem").parquet(table_path))


def upsert_latest_files(spark: SparkSession, picks: DataFrame, uploads: DataFrame, table_path: str,
                        reset: bool = False, merge_id: int = 0) -> DataFrame:
    """Merge all ``picks`` at once and return the table as readers see it."""
    merge_uploads(spark, picks, uploads, table_path, merge_id, reset=reset)
    schema = clean_latest(picks, uploads).withColumn(MERGE_COLUMN, F.lit(0)).schema
    return read_upserted(spark, table_path, uploads, schema)


def _upsert_sql() -> str:
    from strataspark.operators.cleaning import clean_points_sql

    latest = r"""(
  SELECT file_stem, arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id FROM (
    SELECT DISTINCT upload_id, uploaded_at,
           regexp_replace(file_name, '_[0-9]{8}_[0-9]{6}\.[^._/]+$', '') AS file_stem FROM uploads)
  GROUP BY file_stem)"""
    source = f"(SELECT p.*, l.file_stem FROM depth_picks p JOIN {latest} l ON p.upload_id = l.upload_id) AS src"
    return clean_points_sql(source, keep=("upload_id", "file_stem", "record_no"))


# Reference SQL (DuckDB dialect) of the merged table, over views depth_picks and uploads.
INGEST_UPSERT_BY_FILE_SQL = _upsert_sql()
