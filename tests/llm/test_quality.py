from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import quality
from tests.llm.rows import ODD_TEXTS, documents


def test_held_out_labels_are_recognised(spark, data_root):
    base = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.learn_quality(docs.filter("doc_id % 3 <> 1"), labels.filter("doc_id % 3 <> 1"))
    scored = quality.score_quality(docs.filter("doc_id % 3 = 1"), model).join(labels, "doc_id")
    right = {row["quality"]: row["right"] for row in scored.groupBy("quality").agg(
        F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("double")).alias("right")).collect()}
    assert right[1] > 0.98 and right[0] > 0.95


def test_bad_texts_are_found_without_negative_labels():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(1, 1, (3000, 6)), rng.normal(-1, 1, (1000, 6))
    model = quality.fit_unbiased(good[:1000], np.concatenate([good[1000:], bad]), 2 / 3)
    assert ((good @ model.weights + model.offset) > 0).mean() > 0.95
    assert ((bad @ model.weights + model.offset) < 0).mean() > 0.95


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS + ["a fair text", "A FAIR TEXT"] * 5)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(10, 20)] + [(3, None)], "doc_id long, quality int")
    rows = quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()
    assert len(rows) == 20 and all(0 <= row["score"] <= 1 for row in rows)
    assert quality.learn_quality(docs, labels.limit(0)) is None
    assert quality.learn_quality(docs.limit(0), labels) is None
    assert {row["score"] for row in quality.score_quality(docs, None).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), None).count() == 0
    with pytest.raises(ValueError):
        quality.score_quality(docs, None, score="size")
