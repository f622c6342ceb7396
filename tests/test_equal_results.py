"""Results that must not depend on how a job gets there: stored grids, landing order, partial sums, odd JSON tails."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from lectern.functions.opinion import is_corrupt
from lectern.operators import clusters as cl
from lectern.operators import metadata as md
from lectern.operators import text as tx
from lectern.operators import topics as tp
from lectern.plans import corpus as cp
from lectern.plans import topics
from lectern.streaming import ledger
from tests.test_streaming import _land


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_ledger_is_the_same_in_any_landing_order(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/fetch_log.parquet")
    found = []
    for name, order in (("up", [0, 1, 2, 3]), ("down", [3, 2, 1, 0])):
        landing, work = str(tmp_path / name), str(tmp_path / f"{name}-work")
        os.makedirs(landing)
        for part in order:
            _land(log.filter(F.floor(F.col("seq") / 80) == part if part < 3 else F.col("seq") >= 240), landing, f"{part}.parquet")
            out = ledger.ingest_responses(spark, landing, f"{sf001}/ledger.parquet", f"{work}/appended", f"{work}/cp", max_files=1)
        found.append(rows_of(out))
    assert found[0] == found[1]


def test_similarity_equals_plain_cosine(spark):
    rng = np.random.default_rng(1)
    table = rng.random((2, 5, 40)) * (rng.random((2, 5, 40)) < 0.3)
    table[0, 4] = 0
    rows = [(f"m{m}", t, f"w{w}", float(table[m, t, w])) for m, t, w in np.ndindex(table.shape)]
    weights = spark.createDataFrame(rows, "label string, topic_id int, term string, weight double").repartition(4)
    for model, df in (([], weights.filter("label = 'm1'").drop("label")), (["label"], weights)):
        found = {(row["label"] if model else "m1", row["topic_a"], row["topic_b"]): row["similarity"]
                 for row in cl.topic_similarity(df, model).collect()}
        expected = {}
        for m in ((0, 1) if model else (1,)):
            for a, b in combinations(range(5), 2):
                size = np.linalg.norm(table[m, a]) * np.linalg.norm(table[m, b])
                expected[f"m{m}", a, b] = table[m, a] @ table[m, b] / size if size else 0.0
        assert found.keys() == expected.keys()
        np.testing.assert_allclose([found[k] for k in expected], list(expected.values()), rtol=1e-12, atol=1e-15)


def test_vectors_and_topic_weights(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, []), (3, ["c", "b"]), (4, ["unknown"])], "doc_id long, tokens array<string>")
    vocab = tx.build_vocabulary(docs.filter("doc_id < 4"))
    ids = {row["term"]: row["term_id"] for row in vocab.collect()}
    vectors = tp.to_vectors(docs, vocab)
    assert {row["doc_id"]: dict(zip(row["features"].indices.tolist(), row["features"].values.tolist(), strict=True)) for row in vectors.collect()} \
        == {1: {ids["a"]: 2.0, ids["b"]: 1.0}, 3: {ids["b"]: 1.0, ids["c"]: 1.0}}
    model = tp.fit_lda(vectors, tp.GridPoint(0, 2, "symmetric", "symmetric"))
    found = {(row["topic_id"], row["term_id"]): row["weight"] for row in tp.topic_term_weights(model, vocab).collect()}
    expected = {(row["topic"], i): w for row in model.describeTopics(3).collect() for i, w in zip(row["termIndices"], row["termWeights"], strict=True)}
    assert found.keys() == expected.keys()
    np.testing.assert_allclose([found[k] for k in expected], list(expected.values()), rtol=1e-9)


def test_collapse_sorts_by_no_text(spark):
    df = spark.createDataFrame([("k", 2, "b", None), ("k", 1, "a", ""), ("k", 3, "a", "x" * 9), ("l", 4, "", None)], "key string, n int, u string, v string")
    out = md.collapse_duplicates(df, "key", "n")
    assert {tuple(row) for row in out.collect()} == {("k", "a; b", "x" * 9), ("l", None, None)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [" in line]
    assert "xxhash64(_cell" in plan and sorts and not any("_v#" in line for line in sorts)


def test_corpus_is_also_written_as_csv(spark, sf0001, tmp_path):
    corpus = cp.prepare_corpus(spark, sf0001, str(tmp_path))
    assert rows_of(corpus) == rows_of(cp.read_corpus_csv(spark, f"{tmp_path}/corpus_csv")) != []


def test_stored_grid_gives_the_same_labels_without_fitting(spark, sf0001, tmp_path, monkeypatch):
    points = tp.grid_points(ks=[3, 4], alphas=["symmetric"], betas=["symmetric"])
    fresh = topics.label_documents_lda(spark, sf0001, str(tmp_path / "grid"), points)
    monkeypatch.setattr(tp, "fit_lda", None)
    stored = topics.label_documents_lda(spark, sf0001, str(tmp_path / "labels"), grid=str(tmp_path / "grid"))
    assert rows_of(fresh) == rows_of(stored) != []
    assert topics.discover_topics(spark, sf0001, grid=str(tmp_path / "grid")).count() > 0
    assert topics.topic_trends(spark, sf0001, grid=str(tmp_path / "grid")).count() > 0
    listed = topics.topic_reading_list(spark, sf0001, grid=str(tmp_path / "grid"))
    assert listed.count() == listed.select("cluster_id", "rank").distinct().count() > 0
