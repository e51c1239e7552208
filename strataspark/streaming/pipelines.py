"""Continuous ingest and continuously maintained survey views (Structured Streaming).

Raw picks arrive as files in a landing folder. Every streaming job here is restartable
from its checkpoint and writes each input row's effect once:

* appends go through the file sink, whose commit log discards the partial output of
  an interrupted batch;
* ``foreachBatch`` outputs are keyed by the batch id (a folder per batch, or a merge id
  stored with the rows), so a replayed batch replaces its own earlier output.

Aggregated views keep their per-key state in the streaming state store and are
emitted in complete mode; views that need a ranking or a join against current state
are recomputed from that state inside ``foreachBatch`` as ordinary batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strataspark.operators import cleaning, reports
from strataspark.operators.uploads import _manifest, utc_date
from strataspark.plans.upsert import merge_uploads

PICK_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("survey_name", T.StringType()),
        T.StructField("survey_line", T.LongType()),
        T.StructField("vertex", T.LongType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("easting", T.StringType()),
        T.StructField("northing", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.StringType()),
        T.StructField("aem_dem", T.StringType()),
        T.StructField("depth", T.StringType()),
        T.StructField("depth_confidence", T.StringType()),
        T.StructField("boundary_name", T.StringType()),
        T.StructField("age_type", T.StringType()),
        T.StructField("remark", T.StringType()),
    ]
)


def pick_stream(spark: SparkSession, path: str, schema: T.StructType = PICK_SCHEMA,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw picks from Parquet files landing under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _append(df: DataFrame, path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.outputMode("append").start()


def start_ingest(picks: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Clean every arriving pick and append survivors (with upload_id, record_no) to ``table_path``."""
    cleaned = cleaning.clean_points(picks, keep=("upload_id", "record_no"))
    return _append(cleaned, table_path, checkpoint)


def start_quarantine(picks: DataFrame, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Append every rejected pick, unchanged and with its reason, to ``quarantine_path``."""
    return _append(cleaning.quarantine_rejected(picks), quarantine_path, checkpoint)


def _snapshot(path: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch sink replacing ``path`` with the (reshaped) complete state."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(path)

    return write


def _complete(df: DataFrame, path: str, checkpoint: str,
              shape: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    return (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot(path, shape))
        .start()
    )


def start_cell_stats(picks: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Per-cell count, mean and spread of depth kept in state as picks arrive."""
    return _complete(reports.cell_stats(cleaning.clean_points(picks)), out_path, checkpoint)


def start_funnel_by_upload(picks: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Running cleaning-funnel counts per upload."""
    return _complete(cleaning.funnel_counts(picks, ["upload_id"]), out_path, checkpoint)


def start_regional_coverage(picks: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Regional coverage kept current; a region appears once it has enough points."""
    coverage = reports.regional_coverage(cleaning.clean_points(picks), ordered=False)
    return _complete(coverage, out_path, checkpoint)


def start_survey_summary(picks: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Per-(survey, vertex) statistics kept in state; ranks recomputed from it each batch."""
    stats = reports.survey_vertex_stats(cleaning.clean_points(picks))

    def rank(state: DataFrame) -> DataFrame:
        return reports.rank_vertices(state).select(
            "survey_name", "vertex", "avg_depth", "max_elevation", "depth_rank"
        )

    return _complete(stats, out_path, checkpoint, rank)


def cell_bucket(buckets: int):
    return F.pmod(F.xxhash64("grid_x", "grid_y"), F.lit(int(buckets))).cast("int")


def start_anomaly_alerts(picks: DataFrame, store_path: str, alerts_path: str, checkpoint: str,
                         buckets: int = 64, threshold: float = 50.0) -> StreamingQuery:
    """Keep the depth-anomaly list current as picks arrive.

    Each batch's cleaned points are stored in a folder of their own (named by batch id,
    bucketed by cell hash), then the anomalies of every bucket the batch touched are
    recomputed from all stored points of those buckets and replace those buckets in
    ``alerts_path``. Alerts that no longer qualify disappear with their bucket's rewrite.
    """
    cleaned = cleaning.clean_points(picks)
    spark = picks.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        # One file per bucket: the batch is shuffled by bucket before the partitioned write.
        points = batch.withColumn("cell_bucket", cell_bucket(buckets)).repartition("cell_bucket")
        points.write.mode("overwrite").partitionBy("cell_bucket").parquet(f"{store_path}/batch_id={batch_id}")
        touched = [r[0] for r in points.select("cell_bucket").where(F.col("cell_bucket").isNotNull())
                   .distinct().collect()]
        if not touched:
            return
        stored = spark.read.parquet(store_path).where(F.col("cell_bucket").isin(touched))
        alerts = reports.depth_anomaly(stored.drop("batch_id"), threshold, ordered=False)
        alerts = alerts.withColumn("cell_bucket", cell_bucket(buckets)).withColumn("marker", F.lit(False))
        # One marker row per touched bucket makes the overwrite replace buckets whose
        # alerts all vanished; readers drop the markers.
        markers = spark.createDataFrame([(b,) for b in touched], "cell_bucket int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in alerts.schema.fields
              if f.name not in ("cell_bucket", "marker")],
            "cell_bucket", F.lit(True).alias("marker"),
        )
        (alerts.unionByName(markers).repartition("cell_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("cell_bucket").parquet(alerts_path))

    return (
        cleaned.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .start()
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.parquet(alerts_path).where(~F.col("marker")).select(*reports.ANOMALY_COLUMNS)


def start_upsert_latest_file(picks: DataFrame, uploads: DataFrame, table_path: str,
                             checkpoint: str) -> StreamingQuery:
    """Merge arriving picks by file: a newer version of a file replaces the older one."""
    spark = picks.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_uploads(spark, batch, uploads, table_path, merge_id=batch_id)

    return picks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).start()


def start_daily_upload_activity(picks: DataFrame, uploads: DataFrame, out_path: str, checkpoint: str,
                                lateness: str = "3 days") -> StreamingQuery:
    """Daily pick counts by upload time; a day is closed and emitted once the watermark
    (latest upload time seen minus ``lateness``) passes its end. Picks of files landing
    later than that are left out of closed days."""
    manifest = _manifest(uploads).select("upload_id", "uploaded_at")
    timed = picks.join(manifest, "upload_id", "inner").withWatermark("uploaded_at", lateness)
    daily = timed.groupBy(F.window("uploaded_at", "1 day")).agg(
        F.count(F.lit(1)).alias("picks"), F.approx_count_distinct("upload_id").alias("uploads")
    )
    out = daily.select(
        utc_date(F.col("window.start")).alias("upload_day"), "uploads", "picks"
    )
    return _append(out, out_path, checkpoint)
