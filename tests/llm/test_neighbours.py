from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lectern.llm import neighbours


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(600, 24)).astype(np.float32)]
    vectors[50] = vectors[7] = vectors[3]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string")
    found = neighbours.nearest(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    base = np.array(vectors)
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    expected = []
    for q in range(0, 600, 10):
        score = np.round(unit @ unit[q], 12)
        order = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        expected += [(q, rank + 1, i) for rank, i in enumerate(order)]
    same = sum((row["query_id"], row["rank"], row["vec_id"]) == e for row, e in zip(found, expected, strict=True))
    assert same >= 0.99 * len(expected)
    assert [row["vec_id"] for row in found if row["query_id"] == 50][:2] == [3, 7]


def test_few_candidates_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert [tuple(row)[:3] for row in neighbours.nearest(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0
