"""Boundaries that lie in the reverse of their usual vertical order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataspark.functions.numeric import exact_mean, is_finite, round_half_up
from strataspark.operators.reports import _MEAN_DEPTH, _dec, _with_points, join_statistics

_VERTEX = ["survey_name", "survey_line", "vertex"]


def boundary_order_conflicts(points: DataFrame) -> DataFrame:
    """The vertices where two boundaries lie the other way round than at most vertices.

    A boundary's depth at a vertex is the mean of its points there, base and top picks together.
    The usual order of two boundaries is the one seen at more vertices of all surveys; equal
    depths count for neither order, and a tie leaves the pair without one. One row for each vertex
    and pair in reverse, with both depths there and the number of vertices of each order. Points
    without a survey, line, vertex, boundary or finite depth are left out.

    Points are reduced to one row for each boundary at a vertex before pairs are formed, so what a
    vertex gathers is its boundaries, however many picks it has.
    """
    usable = points.dropna(subset=[*_VERTEX, "boundary_name"]).where(is_finite(F.col("depth")))
    depths = usable.groupBy(*_VERTEX, "boundary_name").agg(round_half_up(exact_mean("depth"), 3).alias("depth"))
    stacks = depths.groupBy(*_VERTEX).agg(F.sort_array(F.collect_list(F.struct("boundary_name", "depth"))).alias("stack"))
    each = stacks.select(*_VERTEX, "stack", F.posexplode("stack").alias("at", "a"))
    both = each.select(*_VERTEX, "a", F.explode(F.expr("slice(stack, at + 2, size(stack))")).alias("b")).where("a.depth <> b.depth")
    # Pairs are in alphabetical order; ``down`` tells whether the first boundary is the upper one.
    pairs = both.select(
        *_VERTEX,
        F.col("a.boundary_name").alias("first"),
        F.col("b.boundary_name").alias("second"),
        F.col("a.depth").alias("first_depth"),
        F.col("b.depth").alias("second_depth"),
        F.expr("a.depth < b.depth").alias("down"),
    )
    orders = pairs.groupBy("first", "second").agg(F.count("*").alias("vertices"), F.count_if("down").alias("n_down"))
    orders = orders.withColumn("n_up", F.col("vertices") - F.col("n_down"))
    known = join_statistics(pairs, orders, "vertices", (), ["first", "second"])
    reverse = known.where("if(down, n_up > n_down, n_down > n_up)")
    # Here the upper of the two is usually the lower one.
    usually_upper = lambda kind: F.when(F.col("down"), F.col(f"second{kind}")).otherwise(F.col(f"first{kind}"))
    usually_lower = lambda kind: F.when(F.col("down"), F.col(f"first{kind}")).otherwise(F.col(f"second{kind}"))
    return reverse.select(
        *_VERTEX,
        usually_upper("").alias("upper_boundary"),
        usually_lower("").alias("lower_boundary"),
        usually_upper("_depth").alias("upper_depth"),
        usually_lower("_depth").alias("lower_depth"),
        F.greatest("n_down", "n_up").alias("usual_vertices"),
        F.least("n_down", "n_up").alias("reversed_vertices"),
    )


# Reference SQL (DuckDB dialect) over a view named depth_picks.
BOUNDARY_ORDER_CONFLICTS_SQL = _with_points(f"""
d AS (SELECT survey_name, survey_line, vertex, boundary_name, CAST({_dec(_MEAN_DEPTH, 3)} AS DOUBLE) AS depth
      FROM clean_points
      WHERE survey_name IS NOT NULL AND survey_line IS NOT NULL AND vertex IS NOT NULL AND boundary_name IS NOT NULL AND isfinite(depth)
      GROUP BY survey_name, survey_line, vertex, boundary_name),
p AS (SELECT survey_name, survey_line, vertex, a.boundary_name AS upper_boundary, b.boundary_name AS lower_boundary,
             a.depth AS upper_depth, b.depth AS lower_depth
      FROM d a JOIN d b USING (survey_name, survey_line, vertex) WHERE a.boundary_name <> b.boundary_name),
n AS (SELECT upper_boundary, lower_boundary, count(*) FILTER (upper_depth < lower_depth) AS usual_vertices,
             count(*) FILTER (upper_depth > lower_depth) AS reversed_vertices
      FROM p GROUP BY upper_boundary, lower_boundary)
SELECT survey_name, survey_line, vertex, upper_boundary, lower_boundary, upper_depth, lower_depth, usual_vertices, reversed_vertices FROM p JOIN n USING (upper_boundary, lower_boundary)
WHERE usual_vertices > reversed_vertices AND upper_depth > lower_depth""")
