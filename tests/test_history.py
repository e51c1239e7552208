"""The history of picks, by made-up versions of one file."""

from __future__ import annotations

import datetime as dt

from strataspark.operators.history import pick_history
from strataspark.operators.uploads import PICK_CONTENT_COLUMNS
from strataspark.sources.tables import read_table


def _day(number: int) -> dt.datetime:
    return dt.datetime(2024, 1, number)


def _history(spark, folder, held: dict[int, list[float]], versions: int):
    """The history of picks told apart by latitude, where version ``v`` holds ``held[v]``."""
    schema = read_table(spark, folder, "depth_picks").select("upload_id", "record_no", *PICK_CONTENT_COLUMNS).schema
    place = schema.names.index("latitude")
    rows = [tuple(v if i == 0 else n if i == 1 else latitude if i == place else None for i in range(len(schema))) for v, held_now in held.items() for n, latitude in enumerate(held_now)]
    uploads = spark.createDataFrame([(v, f"north_2024010{v}_000000.csv", _day(v)) for v in range(1, versions + 1)], "upload_id long, file_name string, uploaded_at timestamp")
    return pick_history(spark.createDataFrame(rows, schema), uploads)


def test_runs_end_where_a_version_lacks_the_pick(spark, odd_folder):
    held = {1: [1.0, 2.0, 2.0, 0.0], 2: [1.0, 1.0, -0.0], 4: [1.0, 2.0], 5: [2.0, 2.0]}
    found = sorted((r.latitude, r.first_upload_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in _history(spark, odd_folder, held, 5).collect())
    assert found == [(0.0, 1, 1, 3), (1.0, 1, 1, 3), (1.0, 4, 4, 5), (2.0, 1, 1, 2), (2.0, 4, 4, None)]


def test_no_group_is_gathered_in_memory(spark, odd_folder):
    plan = _history(spark, odd_folder, {1: [1.0]}, 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_set" not in plan and "collect_list" not in plan
