"""Joining rows to the statistics of their group when one group holds a large share of all rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from strataspark.operators.reports import join_statistics


def test_rows_of_a_dense_group_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 7, id % 50) as x", "if(id % 3 = 0, null, 'a') as kind")
    stats = rows.groupBy("x", "kind").agg(F.count("*").alias("n"), F.sum("id").alias("total")).where("x <> 9")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_statistics(rows, stats, "n", ["kind"], ["x"], dense_rows=500)
        found = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    sizes, totals = Counter(), Counter()
    for i, x, kind in rows.collect():
        sizes[x, kind] += 1
        totals[x, kind] += i
    assert Counter((r.id, r.x, r.kind, r.n, r.total) for r in found) == Counter((i, x, kind, sizes[x, kind], totals[x, kind]) for i, x, kind in rows.collect() if x != 9)
    tasks = Counter(r.task for r in found if r.x == 7 and r.kind == "a")
    assert len(tasks) == 8 and max(tasks.values()) < 2 * sum(tasks.values()) / 8
    assert all(len({r.task for r in found if (r.x, r.kind) == (x, "a")}) == 1 for x in (1, 3))
