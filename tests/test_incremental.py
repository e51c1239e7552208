"""New uploads enter the processed table and the reports once, even if a run is stopped."""

from __future__ import annotations

import pytest
from oracle import normalise
from pyspark.sql import functions as F

from strataspark.operators.cleaning import clean_points
from strataspark.plans import incremental, publish
from strataspark.sources.files import read_report
from strataspark.sources.tables import read_table, replace_table, table_location


def test_stopped_refresh_can_be_repeated(spark, small_folder, scratch_dir, monkeypatch):
    picks, uploads = (read_table(spark, small_folder, name) for name in ("depth_picks", "uploads"))
    cutoff = uploads.agg(F.percentile_approx("uploaded_at", 0.7)).first()[0]
    newer = uploads.where(F.col("uploaded_at") > F.lit(cutoff))
    table, reports = "survey.refreshed_points", f"{scratch_dir}/reports"
    replace_table(clean_points(picks.join(newer, "upload_id", "left_anti")), table)
    before = spark.table(table).count()
    publish.publish_reports(spark.table(table), reports, show=0)
    refresh = lambda: dict(incremental.refresh_after_uploads(spark, picks, uploads, cutoff, reports, table))

    def stop(*args, **options):
        raise RuntimeError("stopped")

    # Stopped before the new points are in place, then before the reports are published.
    for module, name, after in ((incremental, "move", before), (publish, "publish_reports", None)):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(module, name, stop)
            refresh()
        assert after in (None, spark.table(table).count())
    found = refresh()
    expected = clean_points(picks)
    assert normalise(spark.table(table).collect()) == normalise(expected.collect())
    assert found.pop("processed_table") == expected.count() > before
    for name, report in publish.REPORTS.items():
        wanted = report(expected).collect()
        assert found[name] == len(wanted) and normalise(read_report(spark, f"{reports}/{name}").collect()) == normalise(wanted)
    # With nothing new, no file is written again.
    files = lambda: sorted(f for name in publish.REPORTS for f in read_report(spark, f"{reports}/{name}").inputFiles())
    written = files()
    refresh()
    assert files() == written and spark.table(table).count() == expected.count()


def test_table_name_stays_while_its_rows_are_replaced(spark, monkeypatch):
    table = "survey.replaced_points"
    replace_table(spark.range(5), table)
    first = table_location(spark, table)
    dropped = []
    run = spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: (dropped.append(text) if text.startswith("DROP") else None) or run(text, *a, **k))
    replace_table(spark.range(7), table)
    assert not dropped and spark.table(table).count() == 7 and table_location(spark, table) != first
    replace_table(spark.range(3).selectExpr("id", "'x' as name"), table)
    assert spark.table(table).columns == ["id", "name"] and spark.table(table).count() == 3
