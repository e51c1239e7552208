from __future__ import annotations

import random

from strataspark.plans.components import connected_components


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    links += [(5, 4), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {n: n for link in links if None not in link and link[0] != link[1] for n in link}
    for _ in root:
        for a, b in links:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    assert got == root


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
