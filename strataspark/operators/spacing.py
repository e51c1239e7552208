"""How far apart the lines of a survey were flown."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strataspark.functions.numeric import exact_mean
from strataspark.operators.uploads import CATALOGUE_ENTRIES_SQL, add_catalogue_entry, plausible_position
from strataspark.plans.lineage import cut_lineage

_LINE = ["survey_name", "survey_line"]
_VERTEX = [*_LINE, "vertex"]


def line_legs(vertices: DataFrame) -> DataFrame:
    """The straight legs from each vertex (``x1``, ``y1``) to the next of its line (``x2``, ``y2``).

    A line's last vertex is a leg of no length, so a line of one vertex has one as well.
    """
    order = Window.partitionBy(*_LINE).orderBy("vertex")
    after = lambda name: F.coalesce(F.lead(name).over(order), name)
    return vertices.select(*_LINE, F.col("easting").alias("x1"), F.col("northing").alias("y1"), after("easting").alias("x2"), after("northing").alias("y2"))


def _cells_of_legs(legs: DataFrame, size: float) -> DataFrame:
    """Each leg once for every cell (``cx``, ``cy``) of ``size`` metres that it passes through."""
    columns = legs.withColumn("cx", F.explode(F.expr(f"sequence(floor(least(x1, x2) / {size}), floor(greatest(x1, x2) / {size}))")))
    # The part of the leg inside this column of cells, as shares of its length.
    share = lambda edge: f"CASE WHEN x1 = x2 THEN NULL ELSE least(1D, greatest(0D, ({edge} * {size} - x1) / (x2 - x1))) END"
    cut = columns.withColumns({"t1": F.expr(f"coalesce({share('cx')}, 0D)"), "t2": F.expr(f"coalesce({share('(cx + 1)')}, 1D)")})
    ends = cut.withColumns({"a": F.expr("y1 + t1 * (y2 - y1)"), "b": F.expr("y1 + t2 * (y2 - y1)")})
    # A millimetre more on both sides makes up for rounding.
    rows = F.expr(f"sequence(floor((least(a, b) - 0.001D) / {size}), floor((greatest(a, b) + 0.001D) / {size}))")
    return ends.withColumn("cy", F.explode(rows)).select(*legs.columns, "cx", "cy")


def gaps_to_other_lines(vertices: DataFrame, cell: float = 100.0, growth: int = 4) -> DataFrame:
    """Add ``gap_m``: the shortest distance from a vertex to the course of another line of its survey.

    ``vertices`` has one row for each ``survey_name``, ``survey_line`` and ``vertex``, with
    ``easting`` and ``northing``. Surveys with one line are left out.

    Each vertex is compared with the legs in its own and the eight adjacent cells. That settles
    gaps up to the width of a cell. Only the vertices left over are tried again, with cells
    ``growth`` times as wide, until all are settled. So a vertex meets the legs in its wider
    neighbourhood, never the whole survey, unless the next line is as far away as that.
    """
    lines = vertices.groupBy("survey_name").agg((F.min("survey_line") < F.max("survey_line")).alias("several")).where("several")
    left = vertices.join(lines, "survey_name", "left_semi").select(*_VERTEX, "easting", "northing")
    legs = cut_lineage(line_legs(left))
    along = "(easting - x1) * (x2 - x1) + (northing - y1) * (y2 - y1)"
    share = f"coalesce(least(1D, greatest(0D, try_divide({along}, pow(x2 - x1, 2) + pow(y2 - y1, 2)))), 0D)"
    distance = F.expr("sqrt(pow(easting - x1 - t * (x2 - x1), 2) + pow(northing - y1 - t * (y2 - y1), 2))")
    settled = []
    while True:
        around = left.withColumn("dx", F.explode(F.sequence(F.lit(-1), F.lit(1)))).withColumn("dy", F.explode(F.sequence(F.lit(-1), F.lit(1))))
        around = around.withColumns({"cx": F.expr(f"floor(easting / {cell}) + dx"), "cy": F.expr(f"floor(northing / {cell}) + dy")}).alias("v")
        near = _cells_of_legs(legs, cell).withColumnRenamed("survey_line", "other_line")
        pairs = around.join(near, ["survey_name", "cx", "cy"], "left").withColumn("t", F.expr(share))
        other = F.when(F.col("other_line") != F.col("survey_line"), distance)
        tried = cut_lineage(pairs.groupBy(*_VERTEX, "easting", "northing").agg(F.min(other).alias("gap_m")))
        settled.append(tried.where(F.col("gap_m") <= cell))
        left = tried.where(F.col("gap_m").isNull() | (F.col("gap_m") > cell)).drop("gap_m")
        if left.isEmpty():
            return reduce(DataFrame.union, settled)
        cell *= growth


def line_spacing_check(points: DataFrame, surveys: DataFrame) -> DataFrame:
    """The median gap between each line and its neighbours, beside the spacing that was planned.

    One row for each survey in the catalogue and line, with its number of ``vertices``. A vertex
    lies at the mean position of its points. ``line_gap_m`` is null where the survey has no other
    line. Points without a line or vertex, of unknown surveys, or with a position that cannot be
    right play no part.
    """
    usable = points.where("survey_line is not null and vertex is not null").where(plausible_position(F.col("easting"), F.col("northing")))
    known = add_catalogue_entry(usable.select(*_VERTEX, "easting", "northing"), surveys, ()).where("entry is not null")
    named = known.withColumn("survey_name", F.col("entry.survey_name"))
    vertices = cut_lineage(named.groupBy(*_VERTEX).agg(exact_mean("easting").alias("easting"), exact_mean("northing").alias("northing")))
    gaps = gaps_to_other_lines(vertices).groupBy(*_LINE).agg(F.median("gap_m").alias("line_gap_m"))
    flown = vertices.groupBy(*_LINE).agg(F.count("*").alias("vertices")).join(gaps, _LINE, "left")
    planned = surveys.select("survey_name", F.col("line_spacing_m").alias("planned_gap_m"))
    return flown.join(planned, "survey_name").select(*_LINE, "vertices", "line_gap_m", "planned_gap_m")


# --- reference SQL (DuckDB dialect) over views depth_picks and surveys -------------------


def _spacing_sql() -> str:
    """Every vertex against every leg of the other lines of its survey."""
    from strataspark.operators.reports import _with_points

    return _with_points(f"""
p AS (SELECT c.survey_name, survey_line, vertex, avg(easting) AS x, avg(northing) AS y
      FROM clean_points JOIN ({CATALOGUE_ENTRIES_SQL}) c ON c.stored_name = clean_points.survey_name
      WHERE survey_line IS NOT NULL AND vertex IS NOT NULL
        AND easting >= 100000 AND easting < 900000 AND northing >= 1000000 AND northing < 10000000
      GROUP BY c.survey_name, survey_line, vertex),
l AS (SELECT survey_name, survey_line AS other, x AS a, y AS b,
             coalesce(lead(x) OVER w, x) - x AS dx, coalesce(lead(y) OVER w, y) - y AS dy
      FROM p WINDOW w AS (PARTITION BY survey_name, survey_line ORDER BY vertex)),
d AS (SELECT p.survey_name, survey_line, vertex, x - a AS px, y - b AS py, dx, dy,
             CASE WHEN dx = 0 AND dy = 0 THEN 0 ELSE least(1, greatest(0, (px * dx + py * dy) / (dx * dx + dy * dy))) END AS t
      FROM p JOIN l ON p.survey_name = l.survey_name AND survey_line <> other),
g AS (SELECT survey_name, survey_line, vertex, min(sqrt((px - t * dx) ** 2 + (py - t * dy) ** 2)) AS gap
      FROM d GROUP BY survey_name, survey_line, vertex)
SELECT p.survey_name, p.survey_line, count(*) AS vertices, median(gap) AS line_gap_m, any_value(line_spacing_m) AS planned_gap_m
FROM p LEFT JOIN g USING (survey_name, survey_line, vertex) JOIN surveys s ON s.survey_name = p.survey_name
GROUP BY p.survey_name, p.survey_line""")


LINE_SPACING_CHECK_SQL = _spacing_sql()
