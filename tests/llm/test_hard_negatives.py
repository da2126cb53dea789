"""Mined negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives


def brute_force(rows, anchors):
    """(anchor, positive, rank, negative, both scores) by plain inner products."""
    usable = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        key = (label, [math.floor(256 * x) for x in vector])
        usable[i] = min(key, usable.get(i, key))
    found = set()
    for a in anchors & usable.keys():
        label, vector = usable[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in usable.items())
        for p, positive in [(p, i) for p, i in scores if i != a and usable[i][0] == label][:5]:
            hard = [(s, i) for s, i in scores if usable[i][0] != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard, 1)}
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 4)
    made = np.random.default_rng(3)
    centres = made.normal(size=(4, 12))
    # Invented vectors around four centres, with ties, repeated ids and odd values.
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] + made.normal(size=12) / 2], int(i % 4 if i % 7 else i % 3))
            for i in range(300)]
    rows += [(400 + i, rows[8][1], i % 3) for i in range(12)]
    rows += [(8, rows[9][1], 0), (500, None, 1), (501, rows[3][1], None), (None, rows[3][1], 1), (502, [math.nan] * 12, 1),
             (503, [None] * 12, 1), (504, [math.inf] + [0.0] * 11, 1), (505, [1.0, -2.0], 2), (510, [], 2), (520, [0.0] * 12, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("clash"))
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    expected = brute_force(rows, {i for i in range(0, 600, 10)})
    assert len(expected) > 300
    assert sorted(map(tuple, found)) == sorted(expected)


def test_without_anchors_or_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
