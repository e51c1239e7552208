"""The master table: every point is either curated or set aside for review."""

from __future__ import annotations

from pyspark.sql import functions as F

from strataspark.functions.projection import add_lon_lat, move_to_zone
from strataspark.operators.uploads import add_catalogue_entry
from strataspark.plans import jobs
from strataspark.plans.curation import curate_points, split_repeated
from strataspark.plans.upsert import clean_latest
from strataspark.sources.files import read_report
from strataspark.sources.tables import read_table


def test_moved_coordinates_are_the_same_place(spark):
    corners = [(zone, e, n) for zone in (50, 53, 54, 55, 58) for e in (100000.0, 500000.0, 899999.0) for n in (1500000.0, 6123456.7, 9999999.0)]
    there = spark.createDataFrame(corners, "zone int, easting double, northing double")
    old = add_lon_lat(there.withColumns({"e": F.col("easting"), "n": F.col("northing")}), zone=F.col("zone"), longitude="lon", latitude="lat")
    for row in add_lon_lat(move_to_zone(old, "zone")).collect():
        assert abs(row.longitude - row.lon) < 1e-11 and abs(row.latitude - row.lat) < 1e-11, row
        if row.zone == 54:
            assert (row.easting, row.northing) == (row.e, row.n)


def test_exact_catalogue_name_comes_first(spark):
    surveys = spark.createDataFrame([("North", 53), ("NORTH", 55), ("South", None)], "survey_name string, zone int")
    names = spark.createDataFrame([("North",), (" north ",), ("south",), ("East",), (None,)], "survey_name string")
    found = {r.survey_name: r.entry and tuple(r.entry) for r in add_catalogue_entry(names, surveys, ("zone",)).collect()}
    assert found == {"North": ("North", 53), " north ": ("NORTH", 55), "south": ("South", None), "East": None, None: None}


def test_points_without_a_usable_position_are_set_aside(spark, odd_folder, scratch_dir):
    picks, uploads, surveys = (read_table(spark, odd_folder, name) for name in ("depth_picks", "uploads", "surveys"))
    points = clean_latest(picks, uploads)
    review = f"{scratch_dir}/review"
    master = curate_points(points, surveys, "survey.master_points_test", review, f"{scratch_dir}/points")
    aside = read_report(spark, review)
    assert aside.columns == [*points.columns, "zone"]
    assert aside.where("easting >= 100000 and easting < 900000 and northing >= 1000000 and northing < 10000000").isEmpty()
    key = ["upload_id", "record_no"]
    assert master.select(key).union(aside.select(key)).distinct().count() == points.select(key).distinct().count()
    assert master.count() == master.distinct().count()
    again = curate_points(points.limit(0), surveys, "survey.master_points_test", review, f"{scratch_dir}/points")
    assert again.isEmpty() and read_report(spark, review).isEmpty()


def test_unlisted_picks_are_set_aside(spark, small_folder):
    jobs.ingest_upsert_by_file_job(spark, small_folder)
    picks = read_table(spark, small_folder, "depth_picks")
    aside = spark.table("survey.unlisted_picks")
    counts = {r.upload_id: r.n_rows for r in jobs.orphan_picks_job(spark, small_folder).collect()}
    assert counts and counts == {r.upload_id: r["count"] for r in aside.groupBy("upload_id").count().collect()}
    assert aside.columns == picks.columns


def test_levelled_points_are_stored(spark, small_folder):
    offsets = {(r.survey_name, r.survey_line): r.line_offset for r in jobs.line_leveling_job(spark, small_folder).collect()}
    points = spark.table("survey.leveled_points").collect()
    assert len(points) == jobs.clean_points_job(spark, small_folder).count()
    for row in points:
        assert row.leveled_depth == row.depth + offsets.get((row.survey_name, row.survey_line), 0.0)


def test_only_rows_with_repeated_keys_are_compared_in_full(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (1, None, "d"), (2, None, "e"), (2, None, "e")], "upload_id long, record_no long, depth string")
    alone, repeated = split_repeated(rows, ["upload_id", "record_no"])
    assert sorted(r.depth for r in alone.collect()) == ["a", "d"]
    assert sorted(r.depth for r in repeated.collect()) == ["b", "c", "e", "e"]
