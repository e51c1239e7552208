from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strataspark.llm import hard_negatives


def by_brute_force(rows, anchors):
    found = set()
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v))
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fit = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            found |= {(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("tile", [64, hard_negatives.TILE])
def test_same_rows_as_comparing_all(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 60, (6, 12))
    rows = [(i, int(rng.integers(0, 3)), np.floor(centres[i % 6] * rng.choice([0.2, 1, 1, 3]) + rng.normal(0, 15, 12)).astype(int).tolist()) for i in range(500)]
    rows += [(500 + i, r[1], r[2]) for i, r in enumerate(rows[:60])]  # ties
    rows += [(700, 1, [0] * 12), (701, 9, [1] * 12), (702, 1, [3, 4]), (703, 2, [3, 4]), (704, 1, [3, 4])]
    odd = [(None, 1, [1] * 12), (801, None, [1] * 12), (800, 1, None), (802, 1, [None] * 12), rows[5]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, label int, vector array<long>, rank string").repartition(4)
    got = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).collect()
    want = by_brute_force(rows, {r[0] for r in rows if r[0] % 10 == 0})
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want


def test_pruning_skips_most_rows_of_clustered_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 100, (20, 16))
    rows = np.floor(centres[np.arange(4000) % 20] + rng.normal(0, 5, (4000, 16)))
    tile = hard_negatives.Tile(np.arange(4000), np.zeros(4000, np.int64), rows)
    products = rows @ rows[0]
    least = float(np.sort(products)[-20])
    found = tile.candidates(rows[0], least)
    assert set(np.flatnonzero(products >= least)) <= set(found.tolist()) and len(found) < 1000


def test_empty_table(spark):
    table = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).collect() == []
