from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import negatives


def plain(rows, anchors):
    """All scores of all pairs, as whole numbers."""
    rows = [(i, y, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, y in rows]
    out = []
    for a, label, own in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(p * q for p, q in zip(own, v, strict=True)), i, y) for i, y, v in rows if i != a and len(v) == len(own))
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            inside = [(n, i) for n, i, y in scored if y != label and -80 * s <= -100 * n <= -100 * s][:5]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_negatives_equal_plain_scoring(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "SLICE_VALUES", 1000)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=16)).tolist(), i // 5 % 3) for i in range(400)]
    rows[20] = (20, rows[40][1], 1)
    rows += [(400, [0.0] * 16, 1), (401, [1.0, 2.0], 1), (402, [1.0, 2.5], 1), (403, [1.1, 1.9], 2)]
    odd = [(500, None, 1), (501, [None] * 16, 1), (502, [float("nan")] * 16, 1), (503, [float("inf")] * 16, 2), (504, rows[3][1], None), (505, [], 1)]
    df = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<float>, label int, id string").repartition(3)
    found = negatives.hard_negatives(df, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == 401))
    expected = plain(rows, {*range(0, 401, 20), 401})
    assert sorted(tuple(row) for row in found.collect()) == expected and expected


def test_bounds_hold_and_reject_other_clusters():
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * (np.repeat(np.eye(8), 50, axis=0) + 0.05 * rng.normal(size=(400, 8))))
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors / norms[:, None] @ negatives.spread_directions(vectors).T, -1, 1))
    rejected = 0
    for i in range(0, 400, 7):
        low, high = negatives.score_bounds(norms, angles, norms[i], angles[i])
        scores = vectors @ vectors[i]
        assert (low <= scores).all() and (scores <= high).all()
        rejected += (high < 0.8 * scores[i]).mean()
    assert rejected / 58 > 0.8


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(df, F.lit(True)).count() == 0
