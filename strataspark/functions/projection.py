"""Inverse transverse Mercator (grid eastings/northings to longitude/latitude).

The series is Krueger's, to fourth order in the third flattening n, as set out by
Karney, "Transverse Mercator with an accuracy of a few nanometers", J. Geodesy 85
(2011). It is written as Spark column expressions so reprojection runs in the JVM
over whole partitions, with no per-row Python call.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# GRS80 ellipsoid and the MGA-style grid constants.
SEMI_MAJOR_AXIS_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
SCALE_FACTOR = 0.9996
FALSE_EASTING_M = 500000.0
FALSE_NORTHING_M = 10000000.0
DEFAULT_ZONE = 54


def central_meridian(zone):
    """Central meridian in degrees of a 6-degree zone (a number or a Column)."""
    return zone * 6 - 183


def _series_constants() -> tuple[float, tuple[float, ...], tuple[float, ...]]:
    f = 1.0 / INVERSE_FLATTENING
    n = f / (2.0 - f)
    n2, n3, n4 = n * n, n ** 3, n ** 4
    rectifying_radius = SEMI_MAJOR_AXIS_M / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0)
    beta = (
        n / 2.0 - 2.0 * n2 / 3.0 + 37.0 * n3 / 96.0 - n4 / 360.0,
        n2 / 48.0 + n3 / 15.0 - 437.0 * n4 / 1440.0,
        17.0 * n3 / 480.0 - 37.0 * n4 / 840.0,
        4397.0 * n4 / 161280.0,
    )
    delta = (
        2.0 * n - 2.0 * n2 / 3.0 - 2.0 * n3 + 116.0 * n4 / 45.0,
        7.0 * n2 / 3.0 - 8.0 * n3 / 5.0 - 227.0 * n4 / 45.0,
        56.0 * n3 / 15.0 - 136.0 * n4 / 35.0,
        4279.0 * n4 / 630.0,
    )
    return rectifying_radius, beta, delta


RECTIFYING_RADIUS_M, BETA, DELTA = _series_constants()


def inverse_tm_python(easting: float, northing: float, zone: int = DEFAULT_ZONE) -> tuple[float, float]:
    """Scalar version of the same series, used to check the column expressions."""
    scale = SCALE_FACTOR * RECTIFYING_RADIUS_M
    xi = (northing - FALSE_NORTHING_M) / scale
    eta = (easting - FALSE_EASTING_M) / scale
    xi_p, eta_p = xi, eta
    for j, b in enumerate(BETA, start=1):
        xi_p -= b * math.sin(2 * j * xi) * math.cosh(2 * j * eta)
        eta_p -= b * math.cos(2 * j * xi) * math.sinh(2 * j * eta)
    chi = math.asin(math.sin(xi_p) / math.cosh(eta_p))
    lat = chi + sum(d * math.sin(2 * j * chi) for j, d in enumerate(DELTA, start=1))
    lon = central_meridian(zone) + math.degrees(math.atan2(math.sinh(eta_p), math.cos(xi_p)))
    return lon, math.degrees(lat)


def _double(v: float) -> str:
    """SQL text of a double literal that reads back as exactly ``v``."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _finite_sql(x: str) -> str:
    return f"(abs({x}) < {_double(math.inf)})"


def add_lon_lat(
    df: DataFrame,
    easting: str = "easting",
    northing: str = "northing",
    zone: int | Column = DEFAULT_ZONE,
    longitude: str = "longitude",
    latitude: str = "latitude",
) -> DataFrame:
    """Append (or overwrite) longitude and latitude columns computed from grid coordinates.

    Both outputs are null when either input is null or not finite, or either result is
    not finite; the row always stays. Intermediate terms are materialised as separate
    projections so the plan stays small. The columns are plain projections, so a query
    that never reads them does not compute them; filter on them after ``fence``.

    The series is stated as SQL expression text, so building the plan costs a handful
    of calls into the JVM rather than one per arithmetic step.
    """
    e, n = f"CAST(`{easting}` AS DOUBLE)", f"CAST(`{northing}` AS DOUBLE)"
    scale = _double(SCALE_FACTOR * RECTIFYING_RADIUS_M)
    temp = ["__zone", "__xi", "__eta", "__xip", "__etap", "__ok", "__lon0", "__chi"]
    if isinstance(zone, Column):
        df = df.withColumn("__zone", zone)
        meridian = "CAST(`__zone` * 6 - 183 AS DOUBLE)"
    else:
        meridian = f"CAST({central_meridian(int(zone))} AS DOUBLE)"
    staged = df.withColumns(
        {
            "__ok": F.expr(f"{_finite_sql(e)} AND {_finite_sql(n)}"),
            "__xi": F.expr(f"({n} - {_double(FALSE_NORTHING_M)}) / {scale}"),
            "__eta": F.expr(f"({e} - {_double(FALSE_EASTING_M)}) / {scale}"),
            "__lon0": F.expr(meridian),
        }
    )
    xi_p, eta_p = "`__xi`", "`__eta`"
    for j, b in enumerate(BETA, start=1):
        xi_p += f" - {_double(b)} * sin(`__xi` * {2 * j}) * cosh(`__eta` * {2 * j})"
        eta_p += f" - {_double(b)} * cos(`__xi` * {2 * j}) * sinh(`__eta` * {2 * j})"
    staged = staged.withColumns({"__xip": F.expr(xi_p), "__etap": F.expr(eta_p)})
    staged = staged.withColumn("__chi", F.expr("asin(sin(`__xip`) / cosh(`__etap`))"))
    lat_rad = "`__chi`"
    for j, d in enumerate(DELTA, start=1):
        lat_rad += f" + {_double(d)} * sin(`__chi` * {2 * j})"
    lon_deg = "(`__lon0` + degrees(atan2(sinh(`__etap`), cos(`__xip`))))"
    lat_deg = f"degrees({lat_rad})"
    good = f"coalesce(`__ok` AND {_finite_sql(lon_deg)} AND {_finite_sql(lat_deg)}, false)"
    keep = [c for c in staged.columns if c not in (longitude, latitude) and c not in temp]
    return staged.select(
        *[F.col(f"`{c}`") for c in keep],
        F.expr(f"CASE WHEN {good} THEN {lon_deg} END").alias(longitude),
        F.expr(f"CASE WHEN {good} THEN {lat_deg} END").alias(latitude),
    )


def move_to_zone(df: DataFrame, zone: str, target: int = DEFAULT_ZONE, easting: str = "easting", northing: str = "northing") -> DataFrame:
    """Restate grid coordinates given in the zone of column ``zone`` in the ``target`` zone.

    ``add_lon_lat`` finds the same place for the new coordinates in the target zone as for the
    old ones in their own. Rows that are in the target zone already keep theirs bit for bit.
    The way leads over the conformal sphere, on which both zones are plain transverse Mercator
    maps. Its last step solves the inverse series by iteration: each round leaves less than a
    hundredth of the error, so six rounds reach the precision of a double.
    """
    columns = df.columns
    scale = _double(SCALE_FACTOR * RECTIFYING_RADIUS_M)

    def series(term: str, xi: str, eta: str, sign: str) -> str:
        trig, hyperbolic = ("sin", "cosh") if term == "xi" else ("cos", "sinh")
        return "".join(f" {sign} {_double(b)} * {trig}({2 * j} * {xi}) * {hyperbolic}({2 * j} * {eta})" for j, b in enumerate(BETA, start=1))

    # Rows of the target zone are null from here on, so nothing is worked out for them.
    df = df.withColumns({
        "__xi": F.expr(f"CASE WHEN `{zone}` <> {target} THEN (`{northing}` - {_double(FALSE_NORTHING_M)}) / {scale} END"),
        "__eta": F.expr(f"CASE WHEN `{zone}` <> {target} THEN (`{easting}` - {_double(FALSE_EASTING_M)}) / {scale} END"),
    })
    df = df.withColumns({"__x": F.expr("__xi" + series("xi", "__xi", "__eta", "-")), "__y": F.expr("__eta" + series("eta", "__xi", "__eta", "-"))})
    df = df.withColumns({
        "__chi": F.expr("asin(sin(__x) / cosh(__y))"),
        "__lon": F.expr(f"atan2(sinh(__y), cos(__x)) + radians(CAST((`{zone}` - {target}) * 6 AS DOUBLE))"),
    })
    df = df.withColumns({"__x": F.expr("atan2(sin(__chi), cos(__chi) * cos(__lon))"), "__y": F.expr("atanh(cos(__chi) * sin(__lon))")})
    df = df.withColumns({"__xi": F.col("__x"), "__eta": F.col("__y")})
    for _ in range(6):
        df = df.withColumns({"__xi": F.expr("__x" + series("xi", "__xi", "__eta", "+")), "__eta": F.expr("__y" + series("eta", "__xi", "__eta", "+"))})
    return df.withColumns({
        easting: F.expr(f"coalesce(__eta * {scale} + {_double(FALSE_EASTING_M)}, `{easting}`)"),
        northing: F.expr(f"coalesce(__xi * {scale} + {_double(FALSE_NORTHING_M)}, `{northing}`)"),
    }).select(*columns)


def fence(df: DataFrame, columns: list[str]) -> DataFrame:
    """Re-emit ``columns`` through a generator so later filters on them stay above it.

    The optimizer otherwise rewrites a filter on a computed column into the whole
    expression below it (for reprojected coordinates, the full series evaluated once
    more inside the filter). Use it right before filtering on such columns; consumers
    that never read the columns still prune the computation away.
    """
    rest = [c for c in df.columns if c not in columns]
    pair = F.struct(*[F.col(c).alias(c) for c in columns])
    return df.select(*rest, F.inline(F.array(pair))).select(*df.columns)
