"""Hard negatives against plain scoring of all pairs."""

from __future__ import annotations

import random
from math import floor, inf, isfinite, nan

import pytest

from songline.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score long, rows string, key string"


def plain(rows, anchors, positives, negatives, band, scale):
    usable = {(i, l, tuple(floor(scale * x) for x in v)) for i, v, l in rows
              if None not in (i, v, l) and all(x is not None and isfinite(x) for x in v)}
    found = []
    for own, label, vector in usable:
        if own not in anchors:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in usable if i != own)
        for high, positive, _ in [row for row in ranked if row[2] == label][:positives]:
            inside = [row for row in ranked if row[2] != label and band[0] * -high <= 100 * -row[0] <= band[1] * -high]
            found += [(own, positive, rank, i, -high, -s) for rank, (s, i, _) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("positives, negatives, band, scale", [(5, 5, (80, 100), 256), (2, 3, (50, 110), 4)])
def test_equals_plain_scoring(spark, positives, negatives, band, scale):
    draw = random.Random(3)
    # Few distinct components, so that many scores tie.
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(19)], i % 4) for i in range(240)]
    rows += [(1000, None, 1), (1001, [0.5] * 19, None), (1002, [nan] + [0.5] * 18, 1), (1003, [None] + [0.5] * 18, 1),
             (1004, [inf] + [0.5] * 18, 2), (1005, [], 1), (1006, [1.0, 1.0], 2), (1007, [0.0] * 19, 3), (None, [0.5] * 19, 1)]
    rows += rows[:20] + rows[:5]
    table = spark.createDataFrame([(*row, 7, "x", None) for row in rows], SCHEMA).repartition(5)
    anchors = {i for i in range(0, 1010, 7)} | {1006, 1007}
    got = hard_negatives(table, table.filter(table.vec_id.isin(anchors)), positives=positives, negatives=negatives, band=band,
                         scale=scale)
    assert sorted(map(tuple, got.collect())) == plain(rows, anchors, positives, negatives, band, scale)


def test_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], 1, 0, "", "")], SCHEMA)
    assert hard_negatives(none, none).count() == hard_negatives(one, none).count() == hard_negatives(one, one).count() == 0
