"""Reprojection against known points and an independent forward projection."""

from __future__ import annotations

import math

import pytest

from strataspark.functions.projection import (
    FALSE_EASTING_M,
    FALSE_NORTHING_M,
    INVERSE_FLATTENING,
    SCALE_FACTOR,
    SEMI_MAJOR_AXIS_M,
    add_lon_lat,
    inverse_tm_python,
)

KNOWN = [
    (500000.0, 10000000.0, 141.000000000, 0.000000000),
    (500000.0, 7000000.0, 141.000000000, -27.122469642),
    (250000.0, 6200000.0, 138.283270782, -34.311158968),
    (750000.0, 8000000.0, 143.361997920, -18.074252809),
    (758173.797, 5828674.340, 143.926495525, -37.652821140),
]


def forward_tm(lon: float, lat: float, lon0: float = 141.0) -> tuple[float, float]:
    """Forward transverse Mercator with Krueger's alpha series (Karney 2011, eq. 35).

    Its coefficients are independent of the inverse series under test, so a round trip
    checks both the inverse coefficients and their use.
    """
    f = 1 / INVERSE_FLATTENING
    e = math.sqrt(f * (2 - f))
    n = f / (2 - f)
    a_rect = SEMI_MAJOR_AXIS_M / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    alpha = (
        n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
        13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
        61 * n ** 3 / 240 - 103 * n ** 4 / 140,
        49561 * n ** 4 / 161280,
    )
    phi, lam = math.radians(lat), math.radians(lon - lon0)
    t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
    xi_p = math.atan2(t, math.cos(lam))
    eta_p = math.asinh(math.sin(lam) / math.sqrt(t * t + math.cos(lam) ** 2))
    xi = xi_p + sum(a * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p) for j, a in enumerate(alpha, 1))
    eta = eta_p + sum(a * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p) for j, a in enumerate(alpha, 1))
    return FALSE_EASTING_M + SCALE_FACTOR * a_rect * eta, FALSE_NORTHING_M + SCALE_FACTOR * a_rect * xi


@pytest.mark.parametrize("easting,northing,lon,lat", KNOWN)
def test_known_points(spark, easting, northing, lon, lat):
    df = spark.createDataFrame([(easting, northing)], "easting double, northing double")
    row = add_lon_lat(df).first()
    assert abs(row.longitude - lon) < 1e-8 and abs(row.latitude - lat) < 1e-8
    plon, plat = inverse_tm_python(easting, northing)
    assert abs(plon - row.longitude) < 1e-12 and abs(plat - row.latitude) < 1e-12


@pytest.mark.parametrize("easting,northing", [(250000.0, 6200000.0), (750000.0, 8000000.0), (420000.0, 7500000.0)])
def test_round_trip_through_forward_projection(easting, northing):
    lon, lat = inverse_tm_python(easting, northing)
    e2, n2 = forward_tm(lon, lat)
    assert abs(e2 - easting) < 1e-3 and abs(n2 - northing) < 1e-3


def test_unusable_inputs_give_nulls_and_keep_rows(spark):
    rows = [(None, 7000000.0), (500000.0, float("nan")), (float("inf"), 7000000.0), (1e12, 7000000.0)]
    out = add_lon_lat(spark.createDataFrame(rows, "easting double, northing double")).collect()
    assert len(out) == 4
    assert all(r.longitude is None and r.latitude is None for r in out)


def test_zone_column_moves_central_meridian(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(500000.0, 7000000.0, 55)], "easting double, northing double, zone int")
    row = add_lon_lat(df, zone=F.col("zone")).first()
    assert abs(row.longitude - 147.0) < 1e-9
