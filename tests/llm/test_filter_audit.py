from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from strataspark.llm import jobs
from strataspark.llm.filter_audit import audit_filters, text_failures


def test_totals_of_all_orders_against_running_the_filters(spark):
    rng = random.Random(1)
    words = ["alpha", "beta", "GAMMA", "#", "delta"] + [f"w{i}" for i in range(150)]
    texts = [None, "", "", *[" ".join(rng.choices(words, k=rng.choice([5, 99, 100, 130, 400]))) for _ in range(40)]]
    texts += rng.choices(texts, k=30)
    rows = [(i, t, rng.choice(["en", "de", None]), 0) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(rows), 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part int").repartition(5)
    failing = text_failures(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(failing, list("ABCDE"), losses=["good", "toxic"]).collect()}

    marks, seen, described = {i: (q, t) for i, q, t in labels}, set(), []
    for i, text, lang, _ in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(found) < 100,
            "B": 100 * len(set(found)) < 80 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        described.append((lang or "", {f for f, failed in fails.items() if failed}, *marks.get(i, (0, 0))))
    assert len(got) == 3 * 120 * 5
    shapley = {}
    for part in ("en", "de", ""):
        own = [d for d in described if d[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                row = got[part, "".join(order), step]
                failing_it = [d for d in own if f in d[1]]
                assert (row.kept, row.removed, row.redundant) == (len(left), len(gone), len(failing_it) - len(gone))
                assert row.unique_fails == sum(d[1] == {f} for d in own)
                assert (row.good_lost, row.toxic_lost) == (sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone))
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    assert all(r.shapley == shapley[part, r.filter] for (part, _, _), r in got.items())


def test_empty_table_and_other_numbers_of_filters(spark):
    docs = spark.createDataFrame([], "x boolean, y boolean, part string")
    assert audit_filters(docs, ["x", "y"]).collect() == []
    docs = spark.createDataFrame([(None, True, None), (None, True, None)], docs.schema)
    rows = {(r.filter_order, r.step): (r.part, r.removed, r.kept) for r in audit_filters(docs, ["x", "y"]).collect()}
    assert rows == {("xy", 1): ("", 0, 2), ("xy", 2): ("", 2, 0), ("yx", 1): ("", 2, 0), ("yx", 2): ("", 0, 0)}
    with pytest.raises(ValueError):
        audit_filters(docs, ["y", "x"])


def test_job_over_odd_rows(spark, odd_folder):
    assert jobs.audit_text_filters(spark, odd_folder).count() % 600 == 0
