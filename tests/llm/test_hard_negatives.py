"""Mined negatives against scores of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidyrent.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, vector string, rank string"


def plain_mining(rows, anchors):
    usable = [(i, label, np.array([math.floor(256 * x) for x in v])) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, own, vector in (row for row in usable if row[0] in anchors):
        scored = sorted((-int(vector @ v), i, label) for i, label, v in usable if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == own][:5]:
            fitting = [s for s in scored if s[2] != own and -50 * top <= -100 * s[0] <= -95 * top]
            for rank, (score, negative, _) in enumerate(fitting[:3], 1):
                yield anchor, positive, rank, negative, -top, -score


def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (4, 12))
    rows = [(i, int(rng.integers(4)), (centres[i % 4] + rng.normal(0, 0.1, 12)).astype(np.float32).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[8][2]) for i in range(20)]
    return rows + [(500, None, rows[0][2]), (501, 1, None), (502, 1, [None] * 12), (503, 1, [float("nan")] * 12), (504, 1, [float("inf")] * 12)]


def test_negatives_are_those_of_all_pairs(spark, monkeypatch):
    rows = vectors()
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    expected = sorted(plain_mining(rows, range(0, 600, 20)))
    assert expected
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect())) == expected
    # Several sets of anchors give the same result.
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 5000)
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect())) == expected


def test_bounds_hold():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-50, 50, (2, 200, 13)).astype(float)
    for segments in (1, 3, 13, 16):
        (ma, sa), (mb, sb) = (np.hsplit(hard_negatives.summarise(v, segments), 2) for v in (a, b))
        middle, reach = (ma * mb).sum(axis=1), (sa * sb).sum(axis=1) + 1e-6
        assert (np.abs((a * b).sum(axis=1) - middle) <= reach).all()


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, 1, [1.0, 2.0], "", "")], SCHEMA)
    for table in (one, one.limit(0)):
        assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 2 == 0).isEmpty()
