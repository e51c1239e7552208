"""Cross-sections: the boundaries under each vertex of a survey line, by distance along it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strataspark.functions.numeric import exact_mean, to_decimal

_LINE = ["survey_name", "survey_line"]


def distances_along_lines(vertices: DataFrame, block: int = 4096) -> DataFrame:
    """Add ``distance_m``: the length of the straight legs from a line's first vertex to each.

    ``vertices`` has one row for each ``survey_name``, ``survey_line`` and ``vertex``, with
    ``easting`` and ``northing``. Long lines are measured in blocks of ``block`` vertex numbers,
    each in a task of its own. Then only one row for each block is needed to join them up.
    """
    leg = lambda e, n: F.sqrt(F.pow(F.col("easting") - e, 2) + F.pow(F.col("northing") - n, 2))
    inside = Window.partitionBy(*_LINE, "block").orderBy("vertex")
    rows = vertices.withColumn("block", F.floor(F.col("vertex") / block))
    rows = rows.withColumn("leg", F.coalesce(leg(F.lag("easting").over(inside), F.lag("northing").over(inside)), F.lit(0.0)))
    rows = rows.withColumn("within", F.sum("leg").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct("easting", "northing")
    blocks = rows.groupBy(*_LINE, "block").agg(F.min_by(place, "vertex").alias("first"), F.max_by(place, "vertex").alias("last"), F.sum("leg").alias("length"))
    along = Window.partitionBy(*_LINE).orderBy("block")
    before = F.lag("last").over(along)
    gap = F.sqrt(F.pow(F.col("first.easting") - before["easting"], 2) + F.pow(F.col("first.northing") - before["northing"], 2))
    joined = blocks.withColumn("step", F.coalesce(gap + F.lag("length").over(along), F.lit(0.0)))
    starts = joined.select(*_LINE, "block", F.sum("step").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("start"))
    return rows.join(starts, [*_LINE, "block"]).select(*vertices.columns, (F.col("start") + F.col("within")).alias("distance_m"))


def line_sections(
    points: DataFrame,
    easting_range: tuple[float, float] = (100000.0, 900000.0),
    northing_range: tuple[float, float] = (1000000.0, 10000000.0),
) -> DataFrame:
    """The stack of boundaries under every vertex of each survey line, from the top down.

    One row for each line, vertex, ``boundary_name`` and ``age_type``, with the number of
    ``points``, their mean ``depth`` and ``elevation``, the ``layer`` (1 is the shallowest) and
    the vertex's ``distance_m`` along the line. A vertex lies at the mean position of its points.
    Points without a line or vertex, with a depth that is not finite, or with a position outside
    the given ranges are left out.
    """
    finite = "abs(depth) < double('Infinity') and not isnan(depth)"
    e, n = F.col("easting"), F.col("northing")
    placed = (e >= easting_range[0]) & (e < easting_range[1]) & (n >= northing_range[0]) & (n < northing_range[1])
    usable = points.where("survey_name is not null and survey_line is not null and vertex is not null").where(finite).where(placed)
    keys = [*_LINE, "vertex"]
    stacked = usable.groupBy(*keys, "boundary_name", "age_type").agg(
        F.count("*").alias("points"),
        to_decimal(exact_mean("depth"), 3).alias("depth"),
        F.avg("elevation").alias("elevation"),
        F.sum("easting").alias("e"),
        F.sum("northing").alias("n"),
    )
    vertices = stacked.groupBy(*keys).agg((F.sum("e") / F.sum("points")).alias("easting"), (F.sum("n") / F.sum("points")).alias("northing"))
    down = Window.partitionBy(*keys).orderBy("depth", F.asc_nulls_last("boundary_name"), F.asc_nulls_last("age_type"))
    layered = stacked.withColumn("layer", F.row_number().over(down)).join(distances_along_lines(vertices).drop("easting", "northing"), keys)
    return layered.select(*keys, "boundary_name", "age_type", "distance_m", "layer", "points", "depth", "elevation")


# --- reference SQL (DuckDB dialect) over a view named depth_picks ------------------------


def _sections_sql() -> str:
    from strataspark.operators.reports import _MEAN_DEPTH, _dec, _with_points

    return _with_points(f"""
u AS (SELECT * FROM clean_points WHERE survey_name IS NOT NULL AND survey_line IS NOT NULL AND vertex IS NOT NULL
      AND isfinite(depth) AND easting >= 100000 AND easting < 900000 AND northing >= 1000000 AND northing < 10000000),
v AS (SELECT survey_name, survey_line, vertex, avg(easting) AS e, avg(northing) AS n FROM u GROUP BY ALL),
l AS (SELECT *, coalesce(sqrt((e - lag(e) OVER w) ** 2 + (n - lag(n) OVER w) ** 2), 0) AS leg
      FROM v WINDOW w AS (PARTITION BY survey_name, survey_line ORDER BY vertex)),
d AS (SELECT *, sum(leg) OVER (PARTITION BY survey_name, survey_line ORDER BY vertex) AS distance_m FROM l),
s AS (SELECT survey_name, survey_line, vertex, boundary_name, age_type, CAST(count(*) AS BIGINT) AS points,
             {_dec(_MEAN_DEPTH, 3)} AS depth, avg(elevation) AS elevation
      FROM u GROUP BY survey_name, survey_line, vertex, boundary_name, age_type)
SELECT survey_name, survey_line, vertex, boundary_name, age_type, distance_m,
       CAST(row_number() OVER (PARTITION BY survey_name, survey_line, vertex
            ORDER BY depth, boundary_name NULLS LAST, age_type NULLS LAST) AS INTEGER) AS layer, points, depth, elevation
FROM s JOIN d USING (survey_name, survey_line, vertex)""")


LINE_SECTIONS_SQL = _sections_sql()
