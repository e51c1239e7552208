"""Boundary-level views: rollups, base/top comparison, depth histograms, unit thickness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataspark.functions.numeric import is_finite, round_half_up
from strataspark.operators.reports import confident_points


def boundary_depth_rollup(points: DataFrame) -> DataFrame:
    """Boundary depth statistics per (boundary, age type), per boundary, and in total.

    One ``rollup`` aggregation; ``level`` tells subtotal rows from groups whose key is
    genuinely null in the data.
    """
    gid = F.grouping_id("boundary_name", "age_type")
    out = (
        confident_points(points)
        .rollup("boundary_name", "age_type")
        .agg(
            gid.alias("__gid"),
            F.count(F.lit(1)).alias("points"),
            round_half_up(F.avg("depth"), 2).alias("avg_depth"),
            round_half_up(F.stddev_samp("depth"), 2).alias("depth_variability"),
        )
    )
    level = (
        F.when(F.col("__gid") == 0, F.lit("boundary_age"))
        .when(F.col("__gid") == 1, F.lit("boundary"))
        .otherwise(F.lit("total"))
    )
    return out.select(level.alias("level"), "boundary_name", "age_type", "points", "avg_depth",
                      "depth_variability")


def boundary_age_pivot(points: DataFrame) -> DataFrame:
    """Base and top picks of each boundary side by side: counts and mean depths."""
    age = F.col("age_type")
    return confident_points(points).groupBy("boundary_name").agg(
        F.count_if(age == "BASE").alias("base_points"),
        round_half_up(F.avg(F.when(age == "BASE", F.col("depth"))), 2).alias("base_avg_depth"),
        F.count_if(age == "TOP").alias("top_points"),
        round_half_up(F.avg(F.when(age == "TOP", F.col("depth"))), 2).alias("top_avg_depth"),
    )


def depth_histogram(points: DataFrame, width: float = 10.0) -> DataFrame:
    """Point counts per boundary in depth bins ``[bin_start, bin_start + width)``."""
    d = F.col("depth")
    start = F.when(is_finite(d), F.floor(d / F.lit(float(width))).cast("double") * F.lit(float(width))) \
        .otherwise(d)
    return (
        points.where(d.isNotNull())
        .groupBy("boundary_name", start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("n_points"))
    )


def unit_thickness(points: DataFrame) -> DataFrame:
    """Thickness of a unit at a vertex: mean base depth minus mean top depth.

    Only vertices of a line with both a top and a base pick of the boundary appear;
    negative thickness is kept since it flags inconsistent picks.
    """
    keys = ["survey_name", "survey_line", "vertex", "boundary_name"]
    age = F.col("age_type")
    usable = points.where(
        F.col("survey_name").isNotNull() & F.col("survey_line").isNotNull()
        & F.col("vertex").isNotNull() & F.col("boundary_name").isNotNull() & age.isin("TOP", "BASE")
    )
    return (
        usable.groupBy(*keys)
        .agg(
            F.count_if(age == "TOP").alias("top_points"),
            F.count_if(age == "BASE").alias("base_points"),
            F.avg(F.when(age == "TOP", F.col("depth"))).alias("top_depth"),
            F.avg(F.when(age == "BASE", F.col("depth"))).alias("base_depth"),
        )
        .where((F.col("top_points") > 0) & (F.col("base_points") > 0))
        .withColumn("thickness", F.col("base_depth") - F.col("top_depth"))
    )


def survey_extent(points: DataFrame) -> DataFrame:
    """Point and line counts and the longitude/latitude box of every survey."""
    return points.groupBy("survey_name").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("survey_line").alias("n_lines"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
    )


# --- reference SQL (DuckDB dialect) over a view named depth_picks ------------------------

def _points_sql(body: str) -> str:
    from strataspark.operators.cleaning import CLEAN_POINTS_SQL

    return f"WITH clean_points AS ({CLEAN_POINTS_SQL}),\n{body}"


def _r2(expr: str) -> str:
    return f"CAST(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 2)) AS DOUBLE)"


BOUNDARY_DEPTH_ROLLUP_SQL = _points_sql(f"""
c AS (SELECT * FROM clean_points WHERE depth_confidence IN ('H', 'M'))
SELECT CASE grouping(boundary_name, age_type) WHEN 0 THEN 'boundary_age' WHEN 1 THEN 'boundary' ELSE 'total' END
         AS level,
       boundary_name, age_type, CAST(count(*) AS BIGINT) AS points, {_r2('avg(depth)')} AS avg_depth,
       {_r2('stddev_samp(depth)')} AS depth_variability
FROM c GROUP BY ROLLUP (boundary_name, age_type)""")

BOUNDARY_AGE_PIVOT_SQL = _points_sql(f"""
c AS (SELECT * FROM clean_points WHERE depth_confidence IN ('H', 'M'))
SELECT boundary_name,
       CAST(count(*) FILTER (WHERE age_type = 'BASE') AS BIGINT) AS base_points,
       {_r2("avg(depth) FILTER (WHERE age_type = 'BASE')")} AS base_avg_depth,
       CAST(count(*) FILTER (WHERE age_type = 'TOP') AS BIGINT) AS top_points,
       {_r2("avg(depth) FILTER (WHERE age_type = 'TOP')")} AS top_avg_depth
FROM c GROUP BY boundary_name""")

DEPTH_HISTOGRAM_SQL = _points_sql("""
b AS (SELECT boundary_name, CAST(floor(depth / 10) * 10 AS DOUBLE) AS bin_start FROM clean_points)
SELECT boundary_name, bin_start, CAST(count(*) AS BIGINT) AS n_points FROM b GROUP BY ALL""")

UNIT_THICKNESS_SQL = _points_sql("""
u AS (
  SELECT survey_name, survey_line, vertex, boundary_name,
         CAST(count(*) FILTER (WHERE age_type = 'TOP') AS BIGINT) AS top_points,
         CAST(count(*) FILTER (WHERE age_type = 'BASE') AS BIGINT) AS base_points,
         avg(depth) FILTER (WHERE age_type = 'TOP') AS top_depth,
         avg(depth) FILTER (WHERE age_type = 'BASE') AS base_depth
  FROM clean_points
  WHERE survey_name IS NOT NULL AND survey_line IS NOT NULL AND vertex IS NOT NULL
    AND boundary_name IS NOT NULL AND age_type IN ('TOP', 'BASE')
  GROUP BY ALL
)
SELECT *, base_depth - top_depth AS thickness FROM u WHERE top_points > 0 AND base_points > 0""")

SURVEY_EXTENT_SQL = _points_sql("""
e AS (
  SELECT survey_name, CAST(count(*) AS BIGINT) AS n_points, CAST(count(DISTINCT survey_line) AS BIGINT) AS n_lines,
         min(longitude) AS min_longitude, max(longitude) AS max_longitude,
         min(latitude) AS min_latitude, max(latitude) AS max_latitude
  FROM clean_points GROUP BY survey_name
)
SELECT * FROM e""")
