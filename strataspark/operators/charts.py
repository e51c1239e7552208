"""Chart-ready datasets, report loading and profiling for the viewing notebook.

These reshape published reports; they stay Spark DataFrames so nothing is pulled
whole into one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataspark.operators.reports import ANOMALY_COLUMNS

# Column renames applied after lower-casing a loaded report.
REPORT_RENAMES = {"corr_elev_depth_spark": "corr_elev_depth", "avg_depth_spark": "avg_depth"}


def normalise_report_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Lower-case every column name, then apply the rename map where a name is present."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    present = {k: v for k, v in (renames or REPORT_RENAMES).items() if k in lowered.columns}
    return lowered.withColumnsRenamed(present) if present else lowered


def column_profile(report: DataFrame) -> DataFrame:
    """Non-missing (neither null nor NaN) values of every column, with the row count."""
    aggs = []
    for field in report.schema.fields:
        c = F.col(f"`{field.name}`")
        present = c.isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            present = present & ~F.isnan(c)
        aggs.append(F.count_if(present).alias(field.name))
    counts = report.agg(F.count(F.lit(1)).alias("__total"), *aggs)
    stacked = counts.unpivot("__total", [f.name for f in report.schema.fields], "column_name", "non_null")
    return stacked.select("column_name", "non_null", F.col("__total").alias("total_rows"))


def depth_vs_elevation(summary: DataFrame) -> DataFrame:
    """Maximum elevation against mean depth per survey vertex, with the rank for colour."""
    return summary.select(
        "max_elevation",
        F.col("avg_depth").try_cast("double").alias("avg_depth"),
        "depth_rank",
    )


def anomaly_map(anomalies: DataFrame) -> DataFrame:
    """Anomaly locations and signed size as doubles."""
    return anomalies.select(
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("depth_anomaly").cast("double").alias("depth_anomaly"),
    )


def named_boundaries(boundaries: DataFrame) -> DataFrame:
    """Boundaries with a name, keeping age types apart, for the bar chart and centroid map."""
    return boundaries.where(F.col("boundary_name").isNotNull()).select(
        "boundary_name", "avg_depth", "centroid_longitude", "centroid_latitude"
    )


def regional_quality(regions: DataFrame) -> DataFrame:
    """Regional mean depth, density and percentage of high-confidence picks."""
    return regions.select(
        "centroid_longitude",
        "centroid_latitude",
        "avg_depth",
        "n_points",
        (F.try_divide(F.col("high_conf_points").cast("double"), F.col("n_points").cast("double"))
         * F.lit(100.0)).alias("conf_ratio"),
    )


def report_preview(anomalies_sorted: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows of the sorted anomaly report with their position.

    Spark plans the sort-and-limit as a top-k, so only ``n`` rows per task travel.
    """
    order = [F.col("depth_anomaly").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ANOMALY_COLUMNS if c != "depth_anomaly"
    ]
    top = anomalies_sorted.orderBy(*order).limit(int(n))
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("position", *ANOMALY_COLUMNS)


# --- reference SQL (DuckDB dialect) over a view named depth_picks ------------------------

def _report_sql(name: str) -> str:
    from strataspark.operators import reports

    return {
        "survey_summary": reports.SURVEY_SUMMARY_SQL,
        "depth_anomaly": reports.DEPTH_ANOMALY_SQL,
        "boundary_depth": reports.BOUNDARY_DEPTH_SQL,
        "regional_coverage": reports.REGIONAL_COVERAGE_SQL,
    }[name]


LOAD_REPORT_SQL = f"SELECT * FROM ({_report_sql('survey_summary')})"

DEPTH_VS_ELEVATION_SQL = f"""
SELECT max_elevation, CAST(avg_depth AS DOUBLE) AS avg_depth, depth_rank FROM ({_report_sql('survey_summary')})"""

ANOMALY_MAP_SQL = f"""
SELECT CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude,
       CAST(depth_anomaly AS DOUBLE) AS depth_anomaly
FROM ({_report_sql('depth_anomaly')})"""

NAMED_BOUNDARIES_SQL = f"""
SELECT boundary_name, avg_depth, centroid_longitude, centroid_latitude
FROM ({_report_sql('boundary_depth')}) WHERE boundary_name IS NOT NULL"""

REGIONAL_QUALITY_SQL = f"""
SELECT centroid_longitude, centroid_latitude, avg_depth, n_points,
       CAST(high_conf_points AS DOUBLE) / n_points * 100 AS conf_ratio
FROM ({_report_sql('regional_coverage')})"""


def _column_profile_sql() -> str:
    cols = list(ANOMALY_COLUMNS)
    parts = [
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows "
        f"FROM a"
        for c in cols
    ]
    return f"WITH a AS ({_report_sql('depth_anomaly')})\n" + "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()

PUBLISH_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS rows_written FROM ({_report_sql(name)})"
    for name in ("survey_summary", "depth_anomaly", "boundary_depth", "regional_coverage")
)

PUBLISH_CHART_DATASETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset_name, CAST(count(*) AS BIGINT) AS rows_written FROM ({sql})"
    for name, sql in (
        ("depth_vs_elevation", DEPTH_VS_ELEVATION_SQL),
        ("anomaly_map", ANOMALY_MAP_SQL),
        ("named_boundaries", NAMED_BOUNDARIES_SQL),
        ("regional_quality", REGIONAL_QUALITY_SQL),
    )
)
