"""A hand-made survey file whose every row exercises a cleaning rule or report threshold."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strataspark.operators import charts, reports
from strataspark.operators.cleaning import MissingColumnsError
from strataspark.plans.ingest import ingest_survey
from strataspark.sources.tables import truncate

# Made-up picks: the NOTE column says what each row is for and must be dropped;
# LONGITUDE holds a wrong value that must be overwritten and LATITUDE is absent.
EDGE_CSV = """SURVEY_NAME,SURVEY_LINE,VERTEX,SEGMENT_ID,EASTING,NORTHING,LONGITUDE,ELEVATION,AEM_DEM,DEPTH,DEPTH_CONFIDENCE,BOUNDARY_NAME,AGE_TYPE,NOTE
A,1,1,1,500010,7000010,0,90,100,10,H,B1,BASE,residual of exactly -50
A,1,2,2,500020,7000020,0,80,100,20,M,B1,BASE,weight of exactly 0.5
A,1,3,3,500000,7000000,0,-50,100,150,H,B1,BASE,positive anomaly on a cell corner
A,2,1,4,500110,7000010,0,120,150,30,H,B1,TOP,lone point in its cell and cause of a rank tie
B,3,1,5,250000,6200000,0,100,100,0,H,,BASE,zero depth and negative anomaly
B,3,,6,250010,6200010,0,-100,100,200,M,,BASE,counts in its cell but is not reported
B,4,2,7,-50,7000000,0,95,100,5,H,B2,TOP,grid_x is 0 rather than -1
A,1,4,8,500030,7000030,0,90,100,10,L,B1,BASE,low confidence
A,1,5,9,500030,7000030,0,90,100,10,h,B1,BASE,lower-case confidence
A,1,6,10,500030,7000030,0,90,100,10,,B1,BASE,missing confidence
A,1,7,11,500030,7000030,0,90,100,-0.5,H,B1,BASE,negative depth
A,1,8,12,500030,7000030,0,90,,10,H,B1,BASE,missing terrain height
A,1,9,13,500030,7000030,0,90,100,NaN,H,B1,BASE,NaN depth
"""


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)
    return folder


@pytest.fixture
def edge_points(spark, scratch_dir):
    folder = _write(os.path.join(scratch_dir, "landing"), "survey.csv", EDGE_CSV)
    table, funnel = ingest_survey(spark, folder, "survey.edge_points", show=0)
    return table, funnel


def test_funnel_and_columns(edge_points):
    table, funnel = edge_points
    assert (funnel.raw_rows, funnel.after_null_filter, funnel.after_confidence_filter,
            funnel.after_depth_filter, funnel.processed_rows) == (13, 11, 8, 7, 7)
    assert "note" not in table.columns and "latitude" in table.columns
    assert table.columns[-4:] == ["depth_conf_weight", "latitude", "grid_x", "grid_y"]
    assert table.columns.index("longitude") == 6
    assert sorted(r.segment_id for r in table.collect()) == [1, 2, 3, 4, 5, 6, 7]
    grid = {r.segment_id: (r.grid_x, r.grid_y) for r in table.collect()}
    assert grid[7] == (0, 70000)


def test_survey_summary_ties(edge_points):
    rows = reports.survey_summary(edge_points[0]).collect()
    got = [(r.survey_name, r.vertex, r.avg_depth, r.max_elevation, r.depth_rank) for r in rows]
    assert got == [
        ("A", 3, Decimal("150.000"), -50.0, 1),
        ("A", 1, Decimal("20.000"), 120.0, 2),
        ("A", 2, Decimal("20.000"), 80.0, 3),
        ("B", None, Decimal("200.000"), -100.0, 1),
        ("B", 2, Decimal("5.000"), 95.0, 2),
        ("B", 1, Decimal("0.000"), 100.0, 3),
    ]


def test_depth_anomaly(edge_points):
    rows = reports.depth_anomaly(edge_points[0]).collect()
    got = [(r.vertex, r.survey_line, r.longitude, r.latitude, r.depth, r.cell_avg_depth, r.cell_std_depth,
            r.cell_points, r.grid_x, r.grid_y, r.depth_anomaly) for r in rows]
    assert got == [
        (3, 1, Decimal("141.000000"), Decimal("-27.122470"), Decimal("150.000"), Decimal("60.000"),
         Decimal("78.102"), 3, 5000, 70000, Decimal("90.000")),
        (1, 3, Decimal("138.283271"), Decimal("-34.311159"), Decimal("0.000"), Decimal("100.000"),
         Decimal("141.421"), 2, 2500, 62000, Decimal("-100.000")),
    ]
    schema = {f.name: f.dataType.simpleString() for f in reports.depth_anomaly(edge_points[0]).schema.fields}
    assert schema["longitude"] == "decimal(10,6)" and schema["depth_anomaly"] == "decimal(10,3)"


def test_boundary_depth_with_low_threshold(edge_points):
    rows = reports.boundary_depth(edge_points[0], more_than=0).collect()
    got = [(r.boundary_name, r.age_type, r.vertex_count, r.avg_depth, r.depth_variability,
            r.centroid_longitude, r.centroid_latitude) for r in rows]
    assert got == [
        (None, "BASE", 2, 100.0, 141.42, 138.283327, -34.311115),
        ("B1", "BASE", 3, 60.0, 78.1, 141.000101, -27.122379),
        ("B1", "TOP", 1, 30.0, None, 141.00111, -27.122379),
        ("B2", "TOP", 1, 5.0, None, 135.96235, -27.032113),
    ]
    assert reports.boundary_depth(edge_points[0]).count() == 0


def test_regional_coverage_with_low_threshold(edge_points):
    regions = reports.regional_coverage(edge_points[0], more_than=0)
    got = [(r.region_x, r.region_y, r.n_points, r.avg_depth, r.high_conf_points, r.centroid_longitude,
            r.centroid_latitude) for r in regions.collect()]
    assert got == [
        (10, 140, 4, 52.5, 3, 141.000353, -27.122379),
        (5, 124, 2, 100.0, 1, 138.283327, -34.311115),
        (0, 140, 1, 5.0, 1, 135.96235, -27.032113),
    ]
    ratios = [r.conf_ratio for r in charts.regional_quality(regions).collect()]
    assert ratios == [75.0, 50.0, 100.0]
    assert reports.regional_coverage(edge_points[0]).count() == 0


def test_missing_depth_column_fails_and_keeps_table(spark, scratch_dir, edge_points):
    header, *rows = EDGE_CSV.strip().split("\n")
    cut = header.split(",").index("DEPTH")
    text = "\n".join(",".join(v for i, v in enumerate(line.split(",")) if i != cut) for line in [header, *rows])
    folder = _write(os.path.join(scratch_dir, "no_depth"), "survey.csv", text + "\n")
    with pytest.raises(MissingColumnsError):
        ingest_survey(spark, folder, "survey.edge_points", show=0)
    assert spark.table("survey.edge_points").count() == 7


def test_second_ingest_replaces_first(spark, scratch_dir, edge_points):
    header, *rows = EDGE_CSV.strip().split("\n")
    folder = _write(os.path.join(scratch_dir, "second"), "survey.csv", "\n".join([header, *rows[:2]]) + "\n")
    table, funnel = ingest_survey(spark, folder, "survey.edge_points", show=0)
    assert funnel.raw_rows == 2 and table.count() == 2


def test_truncate_keeps_schema(spark, edge_points):
    rows_left, columns_kept = truncate(spark, "survey.edge_points")
    assert rows_left == 0 and columns_kept == len(edge_points[0].columns)
    with pytest.raises(ValueError):
        truncate(spark, "survey.no_such_table")
    assert not spark.catalog.tableExists("survey.no_such_table")


def test_unreadable_text_rules(spark):
    from strataspark.functions.numeric import read_number

    # Made-up measurement texts covering each reading rule.
    texts = [" +1.5E2 ", "4.5670E1", "45,67", "n/a", "#VALUE!", "-", "?", "", "NaN", "nan", "-Infinity",
             "+inf", "1.5d", ".5", "5.", "-9999", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.n for r in df.select(read_number("v").alias("n")).collect()]
    expected = [150.0, 45.67, None, None, None, None, None, None, float("nan"), float("nan"),
                float("-inf"), float("inf"), None, 0.5, 5.0, -9999.0, None]
    for g, e in zip(got, expected):
        if e is not None and e != e:
            assert g != g
        else:
            assert g == e


def test_grid_index_truncates_toward_zero(spark):
    from strataspark.functions.numeric import bin_index

    df = spark.createDataFrame([(-50.0,), (-150.0,), (150.0,), (float("nan"),), (1e300,), (None,)], "e double")
    got = [r.g for r in df.select(bin_index("e", 100).alias("g")).collect()]
    assert got == [0, -1, 1, None, None, None]


def test_anomaly_rounding_boundary(spark):
    # One made-up cell with depths 0 and 100.0004: both residuals round to 50.000 in size.
    rows = [("S", 1, i, 1.0, 1.0, 100.0, 100.0, d, "H", "B", "BASE") for i, d in ((1, 0.0), (2, 100.0004))]
    pts = spark.createDataFrame(
        rows, "survey_name string, survey_line bigint, vertex bigint, longitude double, latitude double, "
              "easting double, northing double, depth double, depth_confidence string, boundary_name string, "
              "age_type string",
    ).withColumn("grid_x", F.lit(1)).withColumn("grid_y", F.lit(1))
    assert reports.depth_anomaly(pts).count() == 0
