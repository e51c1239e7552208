"""Queries without a closed-form statement, checked against brute force or their guarantees."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strataspark.operators import  modeling
from strataspark.operators.cleaning import clean_points
from strataspark.sources.tables import read_table


@pytest.fixture(scope="module")
def points(spark, small_folder):
    return clean_points(read_table(spark, small_folder, "depth_picks")).cache()


@pytest.fixture(scope="module")
def local_points(points):
    return points.select("survey_name", "grid_x", "grid_y", "depth", "boundary_name").collect()


def _components(cells_):
    parent = {c: c for c in cells_}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for (x, y) in cells_:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                o = (x + dx, y + dy)
                if o in parent:
                    parent[find(o)] = find((x, y))
    groups = defaultdict(list)
    for c in cells_:
        groups[find(c)].append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_depth_model_beats_mean(spark, scale):
    import os

    from conftest import data_dir

    pts = clean_points(read_table(spark, os.path.join(data_dir(), scale), "depth_picks"), keep=("record_no",))
    rows = modeling.depth_model_by_boundary(pts).collect()
    assert rows
    assert sum(r.rmse_model < r.rmse_baseline for r in rows) > len(rows) / 2
    for r in rows:
        assert r.n_train >= 100 and r.n_test >= 20
        assert r.rmse_model <= r.rmse_baseline + 1e-9


def test_depth_surface_grid_keeps_picked_cells(points):
    grid = modeling.depth_surface_grid(points, cell_size=1000.0, radius=1)
    picked = grid.where(~F.col("filled"))
    own = points.where(F.col("boundary_name").isNotNull()).groupBy(
        "boundary_name", "age_type", (F.col("easting") / 1000).cast("int").alias("grid_x"),
        (F.col("northing") / 1000).cast("int").alias("grid_y")).agg(F.avg("depth").alias("d"))
    joined = picked.join(own, ["boundary_name", "age_type", "grid_x", "grid_y"])
    assert joined.where(F.abs(F.col("depth") - F.col("d")) > 1e-9).count() == 0
    assert grid.where(F.col("filled")).count() > 0


def test_depth_surface_has_no_gap_at_the_origin(spark):
    # Made-up picks on both sides of zero.
    places = [(-1500.0, -0.5), (-1.0, 999.0), (0.0, -1000.0), (2500.0, 10.0)]
    points = spark.createDataFrame([("b", "TOP", e, n, 10.0 * i) for i, (e, n) in enumerate(places)], "boundary_name string, age_type string, easting double, northing double, depth double")
    own = {r.depth: r for r in modeling.depth_surface_grid(points, cell_size=1000.0).where("not filled").collect()}
    assert len(own) == len(places)
    for i, (easting, northing) in enumerate(places):
        row = own[10.0 * i]
        assert -500 <= easting - row.centre_easting < 500 and -500 <= northing - row.centre_northing < 500


def test_depth_domains_cover_points(points):
    out = modeling.depth_domain_clusters(points, k=4)
    finite = points.where(F.col("easting").isNotNull() & F.col("northing").isNotNull()
                          & ~F.isnan("easting") & ~F.isnan("northing")
                          & (F.abs("easting") < float("inf")) & (F.abs("northing") < float("inf")))
    assert out.count() == finite.count()
    assert out.select("domain").distinct().count() <= 4


def test_depth_domains_read_points_once(spark):
    read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    columns = "'s' survey_name, id survey_line, id vertex, 'b' boundary_name, 'TOP' age_type, id % 7 * 1e3D easting, id % 5 * 1e3D northing, 140D longitude, -30D latitude, id % 11 * 1D depth"
    points = spark.range(300).selectExpr(*columns.split(", "))
    assert modeling.depth_domain_clusters(points.mapInArrow(watched, points.schema), k=3).count() == 300
    assert read.value == 300
