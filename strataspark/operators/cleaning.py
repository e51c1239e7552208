"""Cleaning of raw depth picks into the processed survey table.

Stages, in order:

1. ``drop_incomplete``: drop picks missing a required measurement or holding NaN in one.
2. ``coerce_numeric``: read the five measurements as doubles; unreadable text becomes
   null and the row stays.
3. Confidence: weight the code (``H`` 1.0, ``M`` 0.5, ``L`` 0.2, else 0.0) and keep
   weights of at least ``min_weight``.
4. Depth: keep picks with depth at least ``min_depth`` (a null depth fails).

Then longitude/latitude are recomputed from the grid coordinates and the 100 m cell
indices are attached. All of it is row-local: no shuffle, one pass over the input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataspark.functions.numeric import (
    bin_index,
    confidence_weight,
    is_nan_value,
    read_number,
)
from strataspark.functions.projection import DEFAULT_ZONE, add_lon_lat
from strataspark.schema import (
    CELL_SIZE_M,
    KNOWN_COLUMNS,
    MEASUREMENT_COLUMNS,
    PROCESSED_COLUMNS,
    REQUIRED_COLUMNS,
)

REJECT_MISSING = "missing_value"
REJECT_CONFIDENCE = "low_confidence"
REJECT_DEPTH = "bad_depth"


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns the cleaning cannot do without."""


def _lookup(df: DataFrame) -> dict[str, str]:
    """Lower-cased name -> actual name; the first spelling wins on a clash."""
    out: dict[str, str] = {}
    for name in df.columns:
        out.setdefault(name.lower(), name)
    return out


def select_known_columns(df: DataFrame, names: Iterable[str] = KNOWN_COLUMNS) -> DataFrame:
    """Keep the known survey columns that are present, in known order, lower-cased.

    Names match case-insensitively; absent known columns stay absent and all other
    columns are dropped.
    """
    present = _lookup(df)
    return df.select(*[F.col(f"`{present[n]}`").alias(n) for n in names if n in present])


def require_columns(df: DataFrame, names: Iterable[str] = REQUIRED_COLUMNS) -> None:
    present = _lookup(df)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")


def drop_incomplete(df: DataFrame, columns: Iterable[str] = MEASUREMENT_COLUMNS) -> DataFrame:
    """Drop rows whose required measurements are null or read as NaN; others pass as-is.

    Malformed text such as ``n/a`` is not missing and is kept here.
    """
    lookup = _lookup(df)
    return df.where(~_incomplete_on(df, [lookup[c] for c in columns]))


def coerce_numeric(df: DataFrame, columns: Iterable[str] = MEASUREMENT_COLUMNS) -> DataFrame:
    """Read ``columns`` as doubles in place; unreadable text becomes null."""
    return df.withColumns({c: read_number(c, df.schema[c].dataType) for c in columns})


def add_confidence_weight(
    df: DataFrame, code: str = "depth_confidence", out: str = "depth_conf_weight"
) -> DataFrame:
    return df.withColumn(out, confidence_weight(code))


def add_grid_cells(
    df: DataFrame, easting: str = "easting", northing: str = "northing", size: float = CELL_SIZE_M,
    x: str = "grid_x", y: str = "grid_y",
) -> DataFrame:
    return df.withColumns({x: bin_index(easting, size), y: bin_index(northing, size)})


def clean_points(
    raw: DataFrame,
    min_weight: float = 0.5,
    min_depth: float = 0.0,
    zone: int = DEFAULT_ZONE,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Turn raw picks into processed survey points.

    ``raw`` may carry any columns; names match the known ones case-insensitively. The
    result has the known columns that were present (lower-cased, known order), then
    ``depth_conf_weight``, ``grid_x`` and ``grid_y``; longitude and latitude are always
    recomputed and appended after the weight if the input had none. Columns listed in
    ``keep`` (for example ``upload_id``) are carried in front.
    """
    require_columns(raw)
    lookup = _lookup(raw)
    carried = [F.col(f"`{lookup[k.lower()]}`").alias(k) for k in keep]
    known = select_known_columns(raw)
    df = raw.select(*carried, *[F.col(f"`{lookup[n]}`").alias(n) for n in known.columns])
    df = drop_incomplete(df)
    df = coerce_numeric(df)
    df = add_confidence_weight(df)
    df = df.where(F.col("depth_conf_weight") >= F.lit(float(min_weight)))
    df = df.where(F.col("depth") >= F.lit(float(min_depth)))
    df = add_lon_lat(df, zone=zone)
    df = add_grid_cells(df)
    # Coordinates keep their place when the input had them; missing ones are appended
    # after the weight, longitude first.
    present = [c for c in KNOWN_COLUMNS if c in known.columns or c not in ("longitude", "latitude")]
    present = [c for c in present if c in df.columns]
    appended = [c for c in ("longitude", "latitude") if c not in known.columns]
    order = [*keep, *present, "depth_conf_weight", *appended, "grid_x", "grid_y"]
    return df.select(*order)


def _stage_flags(df: DataFrame, min_weight: float = 0.5, min_depth: float = 0.0) -> dict[str, Column]:
    """Per-row pass/fail flags of each cleaning stage over a raw (uncleaned) frame."""
    lookup = _lookup(df)
    named = {n: lookup[n] for n in REQUIRED_COLUMNS}
    complete = ~_incomplete_on(df, [named[c] for c in MEASUREMENT_COLUMNS])
    conf_ok = confidence_weight(F.col(f"`{named['depth_confidence']}`")) >= F.lit(float(min_weight))
    depth_value = read_number(F.col(f"`{named['depth']}`"), df.schema[named["depth"]].dataType)
    depth_ok = F.coalesce(depth_value >= F.lit(float(min_depth)), F.lit(False))
    return {"complete": complete, "confident": conf_ok, "deep_enough": depth_ok}


def _incomplete_on(df: DataFrame, actual_names: list[str]) -> Column:
    cond = F.lit(False)
    for name in actual_names:
        dt = df.schema[name].dataType
        c = F.col(f"`{name}`")
        cond = cond | c.isNull() | F.coalesce(is_nan_value(c, dt), F.lit(False))
    return cond


def funnel_counts(raw: DataFrame, group_by: Iterable[str] = (), min_weight: float = 0.5,
                  min_depth: float = 0.0) -> DataFrame:
    """Row counts at each cleaning stage, overall or per ``group_by`` key.

    One aggregation over the raw rows: each count is a conditional count of the rows
    that pass every stage up to it, so the whole funnel costs one scan.
    """
    require_columns(raw)
    flags = _stage_flags(raw, min_weight, min_depth)
    s1 = flags["complete"]
    s2 = s1 & flags["confident"]
    s3 = s2 & flags["deep_enough"]
    aggs = [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(s1).alias("after_null_filter"),
        F.count_if(s2).alias("after_confidence_filter"),
        F.count_if(s3).alias("after_depth_filter"),
    ]
    keys = list(group_by)
    if keys:
        return raw.groupBy(*keys).agg(*aggs)
    return raw.agg(*aggs)


def cleaning_funnel(raw: DataFrame, min_weight: float = 0.5, min_depth: float = 0.0) -> DataFrame:
    """One row: raw, after each filter, and stored row counts of an ingest."""
    return funnel_counts(raw, (), min_weight, min_depth).withColumn(
        "processed_rows", F.col("after_depth_filter")
    )


def reject_reason(raw: DataFrame, min_weight: float = 0.5, min_depth: float = 0.0) -> Column:
    """First cleaning stage a raw row fails, or null for a row that survives."""
    flags = _stage_flags(raw, min_weight, min_depth)
    return (
        F.when(~flags["complete"], F.lit(REJECT_MISSING))
        .when(~flags["confident"], F.lit(REJECT_CONFIDENCE))
        .when(~flags["deep_enough"], F.lit(REJECT_DEPTH))
    )


def quarantine_rejected(raw: DataFrame, min_weight: float = 0.5, min_depth: float = 0.0) -> DataFrame:
    """Every raw row that cleaning drops, unchanged, with the first rule it failed."""
    require_columns(raw)
    reason = reject_reason(raw, min_weight, min_depth)
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


# --- reference SQL (DuckDB dialect) ----------------------------------------------
# Independent statements of what the cleaning steps return, over a view named
# depth_picks; the tests compare the Spark jobs with them.

def sql_number(col: str) -> str:
    """The measurement reading rule on a text column."""
    t = f"trim({col}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match(lower({t}), 'nan|[+-]?inf|[+-]?infinity') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def sql_is_nan_text(col: str) -> str:
    return f"coalesce(lower(trim(CAST({col} AS VARCHAR), ' ')) = 'nan', false)"


def sql_with_lon_lat(select_sql: str, zone_sql: str = "54") -> str:
    """Wrap a query having double columns easting and northing; add longitude, latitude."""
    from strataspark.functions.projection import BETA, DELTA, RECTIFYING_RADIUS_M, SCALE_FACTOR

    scale = repr(SCALE_FACTOR * RECTIFYING_RADIUS_M)
    xip = "xi" + "".join(f" - {b!r} * sin({2 * j} * xi) * cosh({2 * j} * eta)" for j, b in enumerate(BETA, 1))
    etap = "eta" + "".join(f" - {b!r} * cos({2 * j} * xi) * sinh({2 * j} * eta)" for j, b in enumerate(BETA, 1))
    lat = "chi" + "".join(f" + {d!r} * sin({2 * j} * chi)" for j, d in enumerate(DELTA, 1))
    good = "coalesce(p_ok AND isfinite(p_lon) AND isfinite(p_lat), false)"
    return f"""(
WITH p0 AS ({select_sql}),
p1 AS (SELECT *, isfinite(easting) AND isfinite(northing) AS p_ok, ({zone_sql}) * 6 - 183 AS p_lon0,
              (northing - 10000000.0) / {scale} AS xi, (easting - 500000.0) / {scale} AS eta FROM p0),
p2 AS (SELECT *, {xip} AS xip, {etap} AS etap FROM p1),
p3 AS (SELECT *, asin(sin(xip) / cosh(etap)) AS chi FROM p2),
p4 AS (SELECT *, p_lon0 + degrees(atan2(sinh(etap), cos(xip))) AS p_lon, degrees({lat}) AS p_lat FROM p3)
SELECT * EXCLUDE (p_ok, p_lon0, xi, eta, xip, etap, chi, p_lon, p_lat),
       CASE WHEN {good} THEN p_lon END AS longitude, CASE WHEN {good} THEN p_lat END AS latitude
FROM p4)"""


def clean_points_sql(source: str = "depth_picks", keep: tuple[str, ...] = ()) -> str:
    kept = "".join(f"{k}, " for k in keep)
    nan_free = " AND ".join(f"{c} IS NOT NULL AND NOT {sql_is_nan_text(c)}" for c in MEASUREMENT_COLUMNS)
    numbers = ", ".join(f"{sql_number(c)} AS {c}" for c in MEASUREMENT_COLUMNS)
    inner = f"""
SELECT * FROM (
  SELECT {kept}survey_name, survey_line, vertex, segment_id, depth_confidence, boundary_name, age_type,
         {numbers},
         CAST(CASE depth_confidence WHEN 'H' THEN 1.0 WHEN 'M' THEN 0.5 WHEN 'L' THEN 0.2 ELSE 0.0 END AS DOUBLE)
           AS depth_conf_weight
  FROM {source}
  WHERE {nan_free}
) WHERE depth_conf_weight >= 0.5 AND depth >= 0"""
    return f"""
SELECT {kept}survey_name, survey_line, vertex, segment_id, easting, northing, latitude, longitude,
       elevation, aem_dem, depth, depth_confidence, boundary_name, age_type, depth_conf_weight,
       TRY_CAST(trunc(easting / 100) AS INTEGER) AS grid_x, TRY_CAST(trunc(northing / 100) AS INTEGER) AS grid_y
FROM {sql_with_lon_lat(inner)}
"""


CLEAN_POINTS_SQL = clean_points_sql()

_STAGES_SQL = f"""
SELECT *,
  NOT ({' OR '.join(f"{c} IS NULL OR {sql_is_nan_text(c)}" for c in MEASUREMENT_COLUMNS)}) AS s1,
  coalesce(depth_confidence IN ('H', 'M'), false) AS s2,
  coalesce({sql_number('depth')} >= 0, false) AS s3
FROM depth_picks"""

CLEANING_FUNNEL_SQL = f"""
WITH f AS ({_STAGES_SQL})
SELECT CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) FILTER (WHERE s1) AS BIGINT) AS after_null_filter,
       CAST(count(*) FILTER (WHERE s1 AND s2) AS BIGINT) AS after_confidence_filter,
       CAST(count(*) FILTER (WHERE s1 AND s2 AND s3) AS BIGINT) AS after_depth_filter,
       CAST(count(*) FILTER (WHERE s1 AND s2 AND s3) AS BIGINT) AS processed_rows
FROM f"""

FUNNEL_BY_UPLOAD_SQL = f"""
WITH f AS ({_STAGES_SQL})
SELECT upload_id, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) FILTER (WHERE s1) AS BIGINT) AS after_null_filter,
       CAST(count(*) FILTER (WHERE s1 AND s2) AS BIGINT) AS after_confidence_filter,
       CAST(count(*) FILTER (WHERE s1 AND s2 AND s3) AS BIGINT) AS after_depth_filter
FROM f GROUP BY upload_id"""

QUARANTINE_REJECTED_PICKS_SQL = f"""
WITH f AS ({_STAGES_SQL})
SELECT * EXCLUDE (s1, s2, s3),
       CASE WHEN NOT s1 THEN 'missing_value' WHEN NOT s2 THEN 'low_confidence' ELSE 'bad_depth' END AS reason
FROM f WHERE NOT (s1 AND s2 AND s3)"""

SELECT_KNOWN_COLUMNS_SQL = "SELECT " + ", ".join(KNOWN_COLUMNS) + " FROM depth_picks"

DROP_INCOMPLETE_SQL = (
    "SELECT * FROM depth_picks WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND NOT {sql_is_nan_text(c)}" for c in MEASUREMENT_COLUMNS)
)

COERCE_NUMERIC_SQL = (
    "SELECT upload_id, record_no, " + ", ".join(f"{sql_number(c)} AS {c}" for c in MEASUREMENT_COLUMNS)
    + " FROM depth_picks"
)

CONFIDENCE_WEIGHT_SQL = """
SELECT upload_id, record_no, depth_confidence,
       CAST(CASE depth_confidence WHEN 'H' THEN 1.0 WHEN 'M' THEN 0.5 WHEN 'L' THEN 0.2 ELSE 0.0 END AS DOUBLE)
         AS depth_conf_weight
FROM depth_picks"""

REPROJECT_SQL = "SELECT upload_id, record_no, easting, northing, longitude, latitude FROM " + sql_with_lon_lat(
    f"SELECT upload_id, record_no, {sql_number('easting')} AS easting, {sql_number('northing')} AS northing "
    "FROM depth_picks"
)

REPROJECT_BY_SURVEY_ZONE_SQL = (
    "SELECT upload_id, record_no, survey_name, zone, longitude, latitude FROM "
    + sql_with_lon_lat(
        f"SELECT p.upload_id, p.record_no, p.survey_name, CAST(coalesce(s.zone, 54) AS INTEGER) AS zone, "
        f"{sql_number('p.easting')} AS easting, {sql_number('p.northing')} AS northing "
        "FROM depth_picks p LEFT JOIN surveys s ON p.survey_name = s.survey_name",
        zone_sql="zone",
    )
)

GRID_BINS_SQL = f"""
WITH r AS (SELECT upload_id, record_no, {sql_number('easting')} AS e, {sql_number('northing')} AS n FROM depth_picks)
SELECT upload_id, record_no,
       TRY_CAST(trunc(e / 100) AS INTEGER) AS grid_x, TRY_CAST(trunc(n / 100) AS INTEGER) AS grid_y,
       TRY_CAST(trunc(e / 50000) AS INTEGER) AS region_x, TRY_CAST(trunc(n / 50000) AS INTEGER) AS region_y
FROM r"""
