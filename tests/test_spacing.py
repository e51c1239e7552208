"""Gaps between survey lines, on vertices made up for the test."""

from __future__ import annotations

import math
import random

from strataspark.operators.spacing import gaps_to_other_lines

SCHEMA = "survey_name string, survey_line long, vertex long, easting double, northing double"


def _gap(place, course):
    legs = list(zip(course, course[1:])) or [(course[0], course[0])]
    best = math.inf
    for (ax, ay), (bx, by) in legs:
        length = math.hypot(bx - ax, by - ay)
        t = 0.0 if length == 0 else min(1.0, max(0.0, ((place[0] - ax) * (bx - ax) + (place[1] - ay) * (by - ay)) / length**2))
        best = min(best, math.hypot(place[0] - ax - t * (bx - ax), place[1] - ay - t * (by - ay)))
    return best


def test_gaps_match_a_plain_loop(spark):
    draw = random.Random(5)
    lines = {(survey, line): [(draw.uniform(0, width), draw.uniform(-width, width)) for _ in range(draw.randint(1, 9))]
             for survey, width in (("dense", 300.0), ("wide", 900000.0)) for line in range(7)}
    lines["far", 1], lines["far", 2] = [(0.0, 0.0), (0.0, 0.0), (50.0, 0.0)], [(700000.0, 8000000.0)]
    lines["alone", 1] = [(0.0, 0.0), (10.0, 0.0)]
    rows = [(survey, line, i, x, y) for (survey, line), course in lines.items() for i, (x, y) in enumerate(course)]
    found = {(r.survey_name, r.survey_line, r.vertex): r.gap_m for r in gaps_to_other_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows) - 2
    for survey, line, i, x, y in rows:
        if survey != "alone":
            want = min(_gap((x, y), course) for (s, other), course in lines.items() if s == survey and other != line)
            assert math.isclose(found[survey, line, i], want, rel_tol=1e-9, abs_tol=1e-6), (survey, line, i)


def test_no_vertices(spark):
    assert gaps_to_other_lines(spark.createDataFrame([], SCHEMA)).isEmpty()
