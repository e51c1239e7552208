"""The four survey reports and the cell statistics they share.

Each report is a ``DataFrame -> DataFrame`` over the processed points. Aggregations
run with map-side partial aggregation, so a dense cell or a dominant survey is
pre-reduced in every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataspark.functions.numeric import bin_index, exact_mean, round_half_up, to_decimal
from strataspark.functions.projection import fence
from strataspark.schema import REGION_SIZE_M, REPORTED_CONFIDENCE

CELL_KEYS = ("grid_x", "grid_y")


def _not_null(*names: str) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


# --- survey summary -------------------------------------------------------------


def survey_vertex_stats(points: DataFrame) -> DataFrame:
    """Mean depth (decimal(10,3)) and maximum elevation per (survey_name, vertex)."""
    return points.groupBy("survey_name", "vertex").agg(
        to_decimal(exact_mean("depth"), 3).alias("avg_depth"),
        F.max("elevation").alias("max_elevation"),
    )


def rank_vertices(stats: DataFrame) -> DataFrame:
    """Number each survey's vertices by rounded mean depth, deepest first.

    Ties go to the smaller vertex number, null last, so ranks are deterministic.
    """
    w = Window.partitionBy("survey_name").orderBy(
        F.col("avg_depth").desc_nulls_last(), F.col("vertex").asc_nulls_last()
    )
    return stats.withColumn("depth_rank", F.row_number().over(w))


def survey_summary(points: DataFrame, top_k: int | None = None, ordered: bool = True) -> DataFrame:
    """Rank each survey's vertex numbers by mean depth with maximum elevation.

    Lines are pooled: one row per (survey_name, vertex). ``top_k`` keeps the first k
    ranks of every survey.
    """
    ranked = rank_vertices(survey_vertex_stats(points))
    if top_k is not None:
        ranked = ranked.where(F.col("depth_rank") <= F.lit(int(top_k)))
    ranked = ranked.select("survey_name", "vertex", "avg_depth", "max_elevation", "depth_rank")
    if ordered:
        ranked = ranked.orderBy(F.col("survey_name").asc_nulls_last(), F.col("depth_rank").asc())
    return ranked


# --- cell statistics and depth anomalies -----------------------------------------


def cell_stats(points: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Count, mean and sample standard deviation of depth per 100 m cell.

    ``extra_keys`` narrows the groups further (for example to a boundary within a cell).
    """
    keys = [*extra_keys, *CELL_KEYS]
    usable = points.where(_not_null("grid_x", "grid_y", "depth"))
    return usable.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cell_points"),
        to_decimal(exact_mean("depth"), 3).alias("cell_avg_depth"),
        to_decimal(F.stddev_samp("depth"), 3).alias("cell_std_depth"),
    )


def points_with_cell_stats(points: DataFrame) -> DataFrame:
    """Every point with a cell and a depth, with its cell's statistics attached.

    The statistics are one row per cell, so the join is many-to-one; see
    ``join_statistics`` for dense cells.
    """
    usable = points.where(_not_null("grid_x", "grid_y", "depth")).select(
        "survey_name", "survey_line", "vertex", "depth", "grid_x", "grid_y"
    )
    return join_statistics(usable, cell_stats(points), "cell_points", (), CELL_KEYS).select(
        "survey_name", "survey_line", "vertex", "depth", "grid_x", "grid_y",
        "cell_points", "cell_avg_depth", "cell_std_depth",
    )


def null_safe_join(left: DataFrame, right: DataFrame, nullable_keys: Sequence[str],
                   keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where ``nullable_keys`` match null to null and ``keys`` match plainly.

    The key columns appear once in the result, taken from the left side.
    """
    if not nullable_keys:
        return left.join(right, list(keys), how)
    l, r = left.alias("__l"), right.alias("__r")
    cond = [F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) for k in nullable_keys]
    cond += [F.col(f"__l.{k}") == F.col(f"__r.{k}") for k in keys]
    shared = set(nullable_keys) | set(keys)
    cols = [F.col(f"__l.{c}") for c in left.columns]
    cols += [F.col(f"__r.{c}") for c in right.columns if c not in shared]
    return l.join(r, cond, how).select(*cols)


#: Groups of more rows than this are joined to their statistics apart from the others.
DENSE_ROWS = 1_000_000


def join_statistics(rows: DataFrame, stats: DataFrame, size: str, nullable_keys: Sequence[str], keys: Sequence[str],
                    dense_rows: int = DENSE_ROWS) -> DataFrame:
    """Attach to each of ``rows`` the ``stats`` of its group, without sending a dense group to one task.

    ``stats`` has one row for each group, whose number of rows is its column ``size``. Groups
    above ``dense_rows`` are few, at most one for each so many rows, so their statistics are
    broadcast. Their rows are then dealt out evenly, while the others meet theirs by key.
    """
    every = [*nullable_keys, *keys]
    names = [c for c in stats.columns if c not in every]
    dense = stats.where(F.col(size) > dense_rows).select(*every, F.struct(*names).alias("__dense"))
    known = null_safe_join(rows, F.broadcast(dense), nullable_keys, keys, "left")
    # No statistics carry the numbers that rows of dense groups are dealt out by. A plain 0 on
    # their side would be folded away, and with it the number as a part of the join key.
    share = F.when(F.col("__dense").isNull(), 0).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)) + 1)
    usual = stats.select(*every, F.struct(*names).alias("__usual"), F.when(F.col(size) > dense_rows, -1).otherwise(0).cast("bigint").alias("__share"))
    joined = null_safe_join(known.withColumn("__share", share.cast("bigint")), usual, nullable_keys, [*keys, "__share"], "left")
    found = joined.withColumn("__found", F.coalesce("__dense", "__usual")).where(F.col("__found").isNotNull())
    return found.select(*rows.columns, *[F.col(f"__found.{n}").alias(n) for n in names])


ANOMALY_COLUMNS = (
    "vertex", "survey_line", "longitude", "latitude", "depth", "cell_avg_depth",
    "cell_std_depth", "cell_points", "grid_x", "grid_y", "depth_anomaly",
)


def _anomalies(points: DataFrame, threshold: float, group_keys: Sequence[str]) -> DataFrame:
    stats = cell_stats(points, group_keys)
    candidates = fence(
        points.select(*group_keys, "vertex", "survey_line", "longitude", "latitude", "depth", "grid_x", "grid_y"),
        ["longitude", "latitude"],
    ).where(_not_null("grid_x", "grid_y", "depth", "vertex", "survey_line", "longitude", "latitude"))
    joined = join_statistics(candidates, stats, "cell_points", group_keys, CELL_KEYS)
    scored = joined.select(
        *group_keys,
        "vertex",
        "survey_line",
        to_decimal("longitude", 6).alias("longitude"),
        to_decimal("latitude", 6).alias("latitude"),
        to_decimal("depth", 3).alias("depth"),
        "cell_avg_depth",
        "cell_std_depth",
        "cell_points",
        "grid_x",
        "grid_y",
        to_decimal(F.col("depth") - F.col("cell_avg_depth").cast("double"), 3).alias("depth_anomaly"),
    )
    return scored.where(F.abs(F.col("depth_anomaly")) > F.lit(threshold))


def _anomaly_order(keys: Sequence[str]) -> list[Column]:
    rest = [c for c in keys if c != "depth_anomaly"]
    return [F.col("depth_anomaly").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def depth_anomaly(points: DataFrame, threshold: float = 50.0, ordered: bool = True) -> DataFrame:
    """Points whose depth differs from their cell's mean depth by more than ``threshold``.

    Cell statistics count every point with a cell and a depth; only points with a
    vertex, line and coordinates are scored. The anomaly is the depth minus the
    rounded cell mean, rounded to 3 places, and must exceed the threshold strictly.
    """
    out = _anomalies(points, threshold, ()).select(*ANOMALY_COLUMNS)
    return out.orderBy(*_anomaly_order(ANOMALY_COLUMNS)) if ordered else out


def depth_anomaly_by_boundary(points: DataFrame, threshold: float = 50.0, ordered: bool = True) -> DataFrame:
    """As ``depth_anomaly``, but each point is compared with its own boundary's picks in the cell."""
    cols = ("boundary_name", "age_type") + ANOMALY_COLUMNS
    out = _anomalies(points, threshold, ("boundary_name", "age_type")).select(*cols)
    return out.orderBy(*_anomaly_order(cols)) if ordered else out


# --- boundary depth ---------------------------------------------------------------


def _boundary_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("vertex_count"),
        round_half_up(F.avg("depth"), 2).alias("avg_depth"),
        round_half_up(F.stddev_samp("depth"), 2).alias("depth_variability"),
        round_half_up(F.avg("longitude"), 6).alias("centroid_longitude"),
        round_half_up(F.avg("latitude"), 6).alias("centroid_latitude"),
    ]


def confident_points(points: DataFrame, codes: Sequence[str] = REPORTED_CONFIDENCE) -> DataFrame:
    return points.where(F.col("depth_confidence").isin(*codes))


def boundary_depth(points: DataFrame, more_than: int = 50, ordered: bool = True,
                   by_survey: bool = False) -> DataFrame:
    """Depth statistics and centroid per (boundary_name, age_type) for well-sampled groups.

    Only ``H`` and ``M`` picks count. Groups need more than ``more_than`` rows.
    ``by_survey`` splits every group by survey as well.
    """
    keys = (["survey_name"] if by_survey else []) + ["boundary_name", "age_type"]
    out = (
        confident_points(points)
        .groupBy(*keys)
        .agg(*_boundary_aggs())
        .where(F.col("vertex_count") > F.lit(int(more_than)))
    )
    return out.orderBy(F.col("avg_depth").desc_nulls_last()) if ordered else out


# --- regional coverage ------------------------------------------------------------


def regional_coverage(points: DataFrame, size: float = REGION_SIZE_M, more_than: int = 10,
                      ordered: bool = True) -> DataFrame:
    """Density, mean depth, high-confidence count and centroid per ``size`` metre region."""
    binned = points.where(F.col("depth").isNotNull()).select(
        bin_index("easting", size).alias("region_x"),
        bin_index("northing", size).alias("region_y"),
        "depth", "depth_confidence", "longitude", "latitude",
    )
    out = (
        binned.groupBy("region_x", "region_y")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            round_half_up(F.avg("depth"), 2).alias("avg_depth"),
            F.count_if(F.col("depth_confidence") == F.lit("H")).alias("high_conf_points"),
            round_half_up(F.avg("longitude"), 6).alias("centroid_longitude"),
            round_half_up(F.avg("latitude"), 6).alias("centroid_latitude"),
        )
        .where(F.col("n_points") > F.lit(int(more_than)))
    )
    return out.orderBy(F.col("n_points").desc()) if ordered else out


# --- reference SQL (DuckDB dialect) over a view named depth_picks ----------------------

def _dec(expr: str, scale: int) -> str:
    # Round half up from the shortest decimal form, as Spark's double-to-decimal cast does.
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(10, {scale}))"


def _rnd(expr: str, scale: int) -> str:
    return f"CAST(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, {scale})) AS DOUBLE)"


# Exact sum over the count; its last digits are noise of the division.
_EXACT_DEPTH = "TRY_CAST(CAST(depth AS VARCHAR) AS DECIMAL(28, 10))"
_MEAN_DEPTH = f"""CASE WHEN count({_EXACT_DEPTH}) = count(depth)
    THEN round(CAST(sum({_EXACT_DEPTH}) AS DOUBLE) / count(depth), 9) ELSE avg(depth) END"""


def _with_points(body: str) -> str:
    from strataspark.operators.cleaning import CLEAN_POINTS_SQL

    return f"WITH clean_points AS ({CLEAN_POINTS_SQL}),\n{body}"


SURVEY_SUMMARY_SQL = _with_points(f"""
vertex_stats AS (
  SELECT survey_name, vertex, {_dec(_MEAN_DEPTH, 3)} AS avg_depth, max(elevation) AS max_elevation
  FROM clean_points GROUP BY survey_name, vertex
)
SELECT survey_name, vertex, avg_depth, max_elevation,
       CAST(row_number() OVER (PARTITION BY survey_name
            ORDER BY avg_depth DESC NULLS LAST, vertex ASC NULLS LAST) AS INTEGER) AS depth_rank
FROM vertex_stats
ORDER BY survey_name NULLS LAST, depth_rank
""")

CELL_STATS_SQL = _with_points(f"""
cells AS (
  SELECT grid_x, grid_y, CAST(count(*) AS BIGINT) AS cell_points,
         {_dec(_MEAN_DEPTH, 3)} AS cell_avg_depth, {_dec('stddev_samp(depth)', 3)} AS cell_std_depth
  FROM clean_points WHERE grid_x IS NOT NULL AND grid_y IS NOT NULL AND depth IS NOT NULL
  GROUP BY grid_x, grid_y
)
SELECT * FROM cells
""")

POINTS_WITH_CELL_STATS_SQL = _with_points(f"""
cells AS (
  SELECT grid_x, grid_y, CAST(count(*) AS BIGINT) AS cell_points,
         {_dec(_MEAN_DEPTH, 3)} AS cell_avg_depth, {_dec('stddev_samp(depth)', 3)} AS cell_std_depth
  FROM clean_points WHERE grid_x IS NOT NULL AND grid_y IS NOT NULL AND depth IS NOT NULL
  GROUP BY grid_x, grid_y
)
SELECT p.survey_name, p.survey_line, p.vertex, p.depth, p.grid_x, p.grid_y,
       c.cell_points, c.cell_avg_depth, c.cell_std_depth
FROM clean_points p JOIN cells c ON p.grid_x = c.grid_x AND p.grid_y = c.grid_y
WHERE p.depth IS NOT NULL
""")


def _anomaly_sql(group_keys: tuple[str, ...]) -> str:
    keys = "".join(f"{k}, " for k in group_keys)
    pkeys = "".join(f"p.{k}, " for k in group_keys)
    on = "".join(f"p.{k} IS NOT DISTINCT FROM c.{k} AND " for k in group_keys)
    return _with_points(f"""
cells AS (
  SELECT {keys}grid_x, grid_y, CAST(count(*) AS BIGINT) AS cell_points,
         {_dec(_MEAN_DEPTH, 3)} AS cell_avg_depth, {_dec('stddev_samp(depth)', 3)} AS cell_std_depth
  FROM clean_points WHERE grid_x IS NOT NULL AND grid_y IS NOT NULL AND depth IS NOT NULL
  GROUP BY {keys}grid_x, grid_y
), scored AS (
  SELECT {pkeys}p.vertex, p.survey_line,
         {_dec('p.longitude', 6)} AS longitude, {_dec('p.latitude', 6)} AS latitude,
         {_dec('p.depth', 3)} AS depth, c.cell_avg_depth, c.cell_std_depth, c.cell_points,
         p.grid_x, p.grid_y,
         {_dec('p.depth - CAST(c.cell_avg_depth AS DOUBLE)', 3)} AS depth_anomaly
  FROM clean_points p JOIN cells c ON {on}p.grid_x = c.grid_x AND p.grid_y = c.grid_y
  WHERE p.vertex IS NOT NULL AND p.survey_line IS NOT NULL AND p.depth IS NOT NULL
    AND p.longitude IS NOT NULL AND p.latitude IS NOT NULL
)
SELECT * FROM scored WHERE abs(depth_anomaly) > 50
ORDER BY depth_anomaly DESC
""")


DEPTH_ANOMALY_SQL = _anomaly_sql(())
DEPTH_ANOMALY_BY_BOUNDARY_SQL = _anomaly_sql(("boundary_name", "age_type"))


def _boundary_sql(by_survey: bool, more_than: int = 50) -> str:
    keys = ("survey_name, " if by_survey else "") + "boundary_name, age_type"
    return _with_points(f"""
groups AS (
  SELECT {keys}, CAST(count(*) AS BIGINT) AS vertex_count,
         {_rnd('avg(depth)', 2)} AS avg_depth, {_rnd('stddev_samp(depth)', 2)} AS depth_variability,
         {_rnd('avg(longitude)', 6)} AS centroid_longitude, {_rnd('avg(latitude)', 6)} AS centroid_latitude
  FROM clean_points WHERE depth_confidence IN ('H', 'M')
  GROUP BY {keys}
)
SELECT * FROM groups WHERE vertex_count > {more_than} ORDER BY avg_depth DESC
""")


BOUNDARY_DEPTH_SQL = _boundary_sql(False)
BOUNDARY_DEPTH_BY_SURVEY_SQL = _boundary_sql(True)

REGIONAL_COVERAGE_SQL = _with_points(f"""
bins AS (
  SELECT TRY_CAST(trunc(easting / 50000) AS INTEGER) AS region_x,
         TRY_CAST(trunc(northing / 50000) AS INTEGER) AS region_y,
         depth, depth_confidence, longitude, latitude
  FROM clean_points WHERE depth IS NOT NULL
), regions AS (
  SELECT region_x, region_y, CAST(count(*) AS BIGINT) AS n_points, {_rnd('avg(depth)', 2)} AS avg_depth,
         CAST(count(*) FILTER (WHERE depth_confidence = 'H') AS BIGINT) AS high_conf_points,
         {_rnd('avg(longitude)', 6)} AS centroid_longitude, {_rnd('avg(latitude)', 6)} AS centroid_latitude
  FROM bins GROUP BY region_x, region_y
)
SELECT * FROM regions WHERE n_points > 10 ORDER BY n_points DESC
""")

SURVEY_TOP_VERTICES_SQL = f"SELECT * FROM ({SURVEY_SUMMARY_SQL}) WHERE depth_rank <= 10"

SURVEY_SUMMARY_WITH_CATALOG_SQL = f"""
SELECT s.*, c.operator, c.zone FROM ({SURVEY_SUMMARY_SQL}) s LEFT JOIN surveys c ON s.survey_name = c.survey_name"""

REPORT_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER () AS INTEGER) AS position, * FROM (
  SELECT * FROM ({DEPTH_ANOMALY_SQL})
  ORDER BY depth_anomaly DESC, vertex, survey_line, longitude, latitude, depth, cell_avg_depth,
           cell_std_depth NULLS FIRST, cell_points, grid_x, grid_y
  LIMIT 5
)"""
