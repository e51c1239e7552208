"""One master table of current picks, with catalogue names and one projection zone for all surveys."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataspark.functions.projection import DEFAULT_ZONE, add_lon_lat, central_meridian, fence, move_to_zone
from strataspark.operators.cleaning import add_grid_cells, sql_with_lon_lat
from strataspark.operators.uploads import CATALOGUE_ENTRIES_SQL, add_catalogue_entry, plausible_position
from strataspark.plans.publish import store_points
from strataspark.plans.stored import store
from strataspark.plans.upsert import INGEST_UPSERT_BY_FILE_SQL, UPSERT_COLUMNS
from strataspark.sources.files import write_report
from strataspark.sources.tables import store_and_read_back

MASTER_COLUMNS = (*UPSERT_COLUMNS[:7], "zone", *UPSERT_COLUMNS[7:])

#: Farther from the central meridian than this, in degrees, the projection is not accurate.
MAX_LONGITUDE_OFFSET = 30.0


def curate_points(points: DataFrame, surveys: DataFrame, table: str, review_path: str, work_path: str) -> DataFrame:
    """Replace the master ``table`` by the current ``points`` of all deliveries and return it.

    ``points`` are cleaned points with ``upload_id``, ``file_stem`` and ``record_no``. Each gets
    the name and the ``zone`` of its survey in the catalogue; without an entry it keeps its name
    and counts as zone 54. Longitude and latitude follow from that zone. Easting, northing and
    the grid cell are restated in zone 54, where surveys of different zones can be compared.
    Rows that are equal in every column are kept once.

    Points whose position cannot be right, or is too far from zone 54 to be restated in it,
    go unchanged to the review table at ``review_path``, with the ``zone`` found for them.
    The points are worked out once and kept at ``work_path``.
    """
    named = add_catalogue_entry(points, surveys, ("zone",))
    zoned = named.withColumn("zone", F.coalesce("entry.zone", F.lit(DEFAULT_ZONE)).cast("int"))
    placed = add_lon_lat(zoned, zone=F.col("zone"))
    near = F.abs(F.col("longitude") - central_meridian(DEFAULT_ZONE)) <= MAX_LONGITUDE_OFFSET
    usable = F.coalesce(plausible_position(F.col("easting"), F.col("northing")) & near, F.lit(False))
    stored = store_points(placed.withColumn("usable", usable), work_path)

    write_report(stored.where("not usable").select(*points.columns, "zone"), review_path)
    def restated(rows: DataFrame) -> DataFrame:
        known = rows.withColumn("survey_name", F.coalesce("entry.survey_name", "survey_name"))
        return add_grid_cells(move_to_zone(known, "zone")).select(*MASTER_COLUMNS)

    alone, repeated = split_repeated(stored.where("usable"), ["upload_id", "record_no"])
    return store_and_read_back(restated(alone).union(restated(repeated).distinct()), table)


def split_repeated(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``keys`` occur once, and those whose keys occur again, null equal to null.

    Only the second kind can hold equal rows, so the first need not be compared in full.
    """
    again = store(rows.groupBy(*keys).agg(F.count("*").alias("times")).where("times > 1")).alias("again")
    same = reduce(and_, [F.col(f"rows.{k}").eqNullSafe(F.col(f"again.{k}")) for k in keys])
    return rows.alias("rows").join(again, same, "left_anti"), rows.alias("rows").join(again, same, "left_semi")


# --- reference SQL (DuckDB dialect) over views depth_picks, uploads and surveys ----------


def _master_points_sql() -> str:
    """The zone 54 position comes from longitude and latitude here, by the forward series."""
    from strataspark.functions.projection import INVERSE_FLATTENING, RECTIFYING_RADIUS_M, SCALE_FACTOR

    f = 1 / INVERSE_FLATTENING
    n, ecc = f / (2 - f), math.sqrt(f * (2 - f))
    alpha = (
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
        61 * n**3 / 240 - 103 * n**4 / 140,
        49561 * n**4 / 161280,
    )
    xi = "x" + "".join(f" + {a!r} * sin({2 * j} * x) * cosh({2 * j} * y)" for j, a in enumerate(alpha, 1))
    eta = "y" + "".join(f" + {a!r} * cos({2 * j} * x) * sinh({2 * j} * y)" for j, a in enumerate(alpha, 1))
    scale = repr(SCALE_FACTOR * RECTIFYING_RADIUS_M)
    source = f"""
SELECT p.* EXCLUDE (longitude, latitude, grid_x, grid_y, survey_name), coalesce(c.survey_name, p.survey_name) AS survey_name,
       CAST(coalesce(c.zone, 54) AS INTEGER) AS zone
FROM ({INGEST_UPSERT_BY_FILE_SQL}) p LEFT JOIN ({CATALOGUE_ENTRIES_SQL}) c ON c.stored_name = p.survey_name
WHERE easting >= 100000 AND easting < 900000 AND northing >= 1000000 AND northing < 10000000"""
    columns = ", ".join(MASTER_COLUMNS)
    return f"""
WITH g AS (SELECT *, radians(longitude - 141) AS lon, sin(radians(latitude)) AS s
           FROM {sql_with_lon_lat(source, zone_sql="zone")} WHERE abs(longitude - 141) <= 30),
c AS (SELECT *, sinh(atanh(s) - {ecc!r} * atanh({ecc!r} * s)) AS t FROM g),
m AS (SELECT *, atan2(t, cos(lon)) AS x, asinh(sin(lon) / sqrt(t * t + cos(lon) ** 2)) AS y FROM c),
e AS (SELECT * REPLACE (CASE WHEN zone = 54 THEN easting ELSE 500000 + {scale} * ({eta}) END AS easting,
                        CASE WHEN zone = 54 THEN northing ELSE 10000000 + {scale} * ({xi}) END AS northing) FROM m),
k AS (SELECT *, CAST(trunc(easting / 100) AS INTEGER) AS grid_x, CAST(trunc(northing / 100) AS INTEGER) AS grid_y FROM e)
SELECT DISTINCT {columns} FROM k"""


MASTER_POINTS_SQL = _master_points_sql()
