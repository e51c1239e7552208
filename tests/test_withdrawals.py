"""Withdrawn uploads stay out, and equal points are sampled one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from strataspark.plans import jobs
from strataspark.plans.upsert import read_upserted, upsert_latest_files
from strataspark.plans.withdrawals import standing_uploads, withdraw_uploads
from strataspark.sources.files import read_report
from strataspark.sources.tables import read_table


def test_second_withdrawal_and_later_merges_change_nothing(spark, small_folder, scratch_dir):
    picks, uploads = (read_table(spark, small_folder, name) for name in ("depth_picks", "uploads"))
    table, register, reports = (f"{scratch_dir}/{name}" for name in ("points", "withdrawn", "reports"))
    merged = upsert_latest_files(spark, picks, uploads, table, reset=True)
    current = [r.upload_id for r in merged.select("upload_id").distinct().orderBy("upload_id").limit(3).collect()]
    n_rows = merged.where(F.col("upload_id") == current[0]).count()
    # Made up for the test: a newer version of the first file, of which no picks came in.
    kept, late = current.pop(0), 10**9
    newer = uploads.where(F.col("upload_id") == kept).limit(1).withColumns({"upload_id": F.lit(late).cast("long"), "uploaded_at": F.expr("uploaded_at + interval 9000 days")})
    uploads = uploads.union(newer.select(uploads.columns))
    faulty = spark.createDataFrame([(u,) for u in [*current, late, -5]], "upload_id long")
    before = merged.count() - n_rows
    changes = withdraw_uploads(picks, uploads, faulty, table, register, reports).collect()
    assert {r.upload_before for r in changes} == {*current, late}
    assert [(r.upload_after, r.rows_before, r.rows_after) for r in changes if r.upload_before == late] == [(kept, 0, n_rows)]

    standing = standing_uploads(spark, uploads, register)
    rows = lambda: sorted(map(tuple, read_upserted(spark, table, standing, merged.withColumn("merge_batch", F.lit(0)).schema).collect()), key=str)
    left = rows()
    assert len(left) - before == sum(r.rows_after - r.rows_before for r in changes)
    assert not {r[0] for r in left} & set(current)
    report = read_report(spark, f"{reports}/boundary_depth").collect()
    assert withdraw_uploads(picks, uploads, faulty, table, register, reports).isEmpty()
    assert rows() == left and read_report(spark, f"{reports}/boundary_depth").collect() == report
    upsert_latest_files(spark, picks.where(F.col("upload_id").isin(current)), standing, table, merge_id=7)
    assert rows() == left


def test_equal_points_are_drawn_separately(spark, small_folder, scratch_dir):
    pick = read_table(spark, small_folder, "depth_picks").where("depth_confidence = 'H' and try_cast(depth as double) > 0").limit(1)
    pick.crossJoin(spark.range(20000)).drop("id").write.parquet(f"{scratch_dir}/depth_picks.parquet")
    assert jobs.clean_points_job(spark, scratch_dir).count() == 20000
    assert 140 < jobs.sample_points_for_map_job(spark, scratch_dir).count() < 260
