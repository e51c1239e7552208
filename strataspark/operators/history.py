"""What re-uploads changed: the history of every pick, and of the anomaly report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataspark.functions.numeric import exact_mean, to_decimal
from strataspark.functions.projection import fence
from strataspark.operators.cleaning import clean_points, clean_points_sql
from strataspark.operators.uploads import _CONTENT, _MANIFEST_SQL, PICK_CONTENT_COLUMNS, file_versions


def pick_history(picks: DataFrame, uploads: DataFrame) -> DataFrame:
    """When each delivered pick was current: one row for each unbroken run of versions of its
    file that contain it.

    A version holds distinct picks, compared in all columns but ``upload_id`` and ``record_no``.
    ``first_upload_id`` and ``valid_from`` are those of the run's first version, and ``valid_to``
    is the time of the version right after it, null while the pick is current. So the rows valid
    at a version rebuild it. A version without picks ends all runs of its file. Picks whose
    upload is not in the manifest have no place in a file's history and are left out.

    Picks are shuffled and sorted once, by content and version. A run ends where the next version
    is missing, and the latest start before that is its own, so no group is gathered in memory.
    """
    order = Window.partitionBy("file_stem").orderBy("uploaded_at", "upload_id")
    versions = file_versions(uploads).select(
        "upload_id", "file_stem", "uploaded_at", F.row_number().over(order).alias("version"), F.lead("uploaded_at").over(order).alias("valid_to")
    )
    pick = ["file_stem", *PICK_CONTENT_COLUMNS]
    # Fractions are left out of both hashes, since equal ones can be stored differently (0 and -0).
    exact = [name for name, kind in picks.dtypes if name in pick and kind not in ("double", "float")]
    held = picks.select("upload_id", *PICK_CONTENT_COLUMNS).join(versions, "upload_id").repartition("file_stem", *exact)
    # The hash comes first, so that sorting seldom has to compare whole picks.
    same = Window.partitionBy("mixed", *pick).orderBy("version")
    version, begun = F.col("version"), F.struct("version", "upload_id", "uploaded_at")
    edges = held.withColumn("mixed", F.xxhash64("file_stem", *exact)).withColumns({
        "first": F.when(F.coalesce(F.lag("version").over(same) < version - 1, F.lit(True)), begun),
        "last": F.coalesce(F.lead("version").over(same) > version + 1, F.lit(True)),
    })
    runs = edges.withColumn("run", F.max("first").over(same.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("last")
    return runs.select(*pick, F.col("run.upload_id").alias("first_upload_id"), F.col("run.uploaded_at").alias("valid_from"), "valid_to")


def anomaly_changes_since(picks: DataFrame, uploads: DataFrame, since: dt.datetime, threshold: float = 50.0) -> DataFrame:
    """Picks that uploads from ``since`` on brought into the depth anomaly report or took out.

    ``change`` is ``new`` for a reported pick of those uploads, ``raised`` for an older one that
    is reported only now that its cell's mean has moved, and ``cleared`` for one no longer
    reported. ``anomaly_before`` and ``anomaly_after`` are its depth less the cell's mean without
    and with the new picks. Picks of uploads missing from the manifest count as old.

    Both means of a cell come from one aggregation, so the picks are shuffled once for them.
    """
    recent = uploads.where(F.col("uploaded_at") >= F.lit(since)).select("upload_id").distinct().withColumn("is_new", F.lit(True))
    marked = picks.join(recent, "upload_id", "left").withColumn("is_new", F.coalesce("is_new", F.lit(False)))
    points = clean_points(marked, keep=("upload_id", "record_no", "is_new")).where("grid_x is not null and grid_y is not null and depth is not null")
    means = points.groupBy("grid_x", "grid_y").agg(
        to_decimal(exact_mean(F.when(~F.col("is_new"), F.col("depth"))), 3).alias("before"),
        to_decimal(exact_mean("depth"), 3).alias("after"),
    )
    shown = ["upload_id", "record_no", "survey_name", "survey_line", "vertex", "longitude", "latitude", "depth", "grid_x", "grid_y"]
    placed = fence(points.select(*shown, "is_new"), ["longitude", "latitude"]).where("vertex is not null and survey_line is not null and longitude is not null and latitude is not null")
    residual = lambda mean: to_decimal(F.col("depth") - F.col(mean).cast("double"), 3)
    scored = placed.join(means, ["grid_x", "grid_y"]).withColumns({"anomaly_before": F.when(~F.col("is_new"), residual("before")), "anomaly_after": residual("after")})
    reported: dict[str, Column] = {side: F.coalesce(F.abs(f"anomaly_{side}") > F.lit(threshold), F.lit(False)) for side in ("before", "after")}
    change = F.when(reported["after"] & F.col("is_new"), "new").when(reported["after"] & ~reported["before"], "raised").when(reported["before"] & ~reported["after"], "cleared")
    return scored.withColumn("change", change).where("change is not null").select(*shown, "change", "anomaly_before", "anomaly_after")


# --- reference SQL (DuckDB dialect) over views depth_picks and uploads -------------------

PICK_HISTORY_SQL = f"""
WITH m AS ({_MANIFEST_SQL}),
v AS (SELECT *, row_number() OVER w AS version, lead(uploaded_at) OVER w AS replaced_at
      FROM m WINDOW w AS (PARTITION BY file_stem ORDER BY uploaded_at, upload_id)),
c AS (SELECT DISTINCT v.*, {_CONTENT} FROM depth_picks JOIN v USING (upload_id)),
r AS (SELECT *, version - row_number() OVER (PARTITION BY file_stem, {_CONTENT} ORDER BY version) AS run FROM c)
SELECT file_stem, {_CONTENT}, arg_min(upload_id, version) AS first_upload_id,
       min(uploaded_at) AS valid_from, arg_max(struct_pack(t := replaced_at), version).t AS valid_to
FROM r GROUP BY file_stem, {_CONTENT}, run"""


def anomaly_changes_sql(since: str) -> str:
    """Reference SQL: both reports in full, then their differences by pick."""
    from strataspark.operators.reports import _MEAN_DEPTH, _dec

    def report(name: str, condition: str) -> str:
        return f"""
{name}_cells AS (SELECT grid_x, grid_y, {_dec(_MEAN_DEPTH, 3)} AS mean FROM p
                 WHERE grid_x IS NOT NULL AND grid_y IS NOT NULL AND {condition} GROUP BY grid_x, grid_y),
{name} AS (SELECT p.*, {_dec('p.depth - CAST(mean AS DOUBLE)', 3)} AS anomaly FROM p JOIN {name}_cells USING (grid_x, grid_y) WHERE {condition})"""

    return f"""
WITH c AS ({clean_points_sql(keep=("upload_id", "record_no"))}),
p AS (SELECT c.*, row_number() OVER () AS id, upload_id IN (SELECT upload_id FROM uploads WHERE uploaded_at >= TIMESTAMP '{since}') AS is_new FROM c),
{report("before", "NOT is_new")},{report("after", "true")},
s AS (SELECT a.*, b.anomaly AS anomaly_before, a.anomaly AS anomaly_after,
             coalesce(abs(b.anomaly) > 50, false) AS was, coalesce(abs(a.anomaly) > 50, false) AS is_now
      FROM after a LEFT JOIN before b ON a.id = b.id
      WHERE a.vertex IS NOT NULL AND a.survey_line IS NOT NULL AND a.longitude IS NOT NULL AND a.latitude IS NOT NULL)
SELECT upload_id, record_no, survey_name, survey_line, vertex, longitude, latitude, depth, grid_x, grid_y,
       CASE WHEN is_new THEN 'new' WHEN is_now THEN 'raised' ELSE 'cleared' END AS change, anomaly_before, anomaly_after
FROM s WHERE was <> is_now"""
