from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import LocalLDAModel

from lectern.operators import text as tx
from lectern.operators import topics as tp
from lectern.operators import variational as va


def test_exp_digamma():
    # digamma(1) = -0.5772156649, digamma(1/2) = -1.9635100260, digamma(10) = 2.2517525891
    np.testing.assert_allclose(np.log(va.exp_digamma(np.array([1.0, 0.5, 10.0]))), [-0.5772156649, -1.9635100260, 2.2517525891], atol=1e-8)


def test_mixtures_settle_where_plain_steps_do():
    rng = np.random.default_rng(3)
    weights = rng.dirichlet(np.full(30, 0.1), (12, 4)).swapaxes(1, 2)
    counts = rng.integers(0, 6, (12, 30)).astype(float)
    alphas = np.full((12, 4), 0.25)
    gamma = np.ones(alphas.shape)
    for _ in range(3000):
        shares = va.exp_digamma(gamma)
        gamma = alphas + shares * np.einsum("dn,dnk->dk", counts / np.einsum("dnk,dk->dn", weights, shares), weights)
    found, _ = va.fit_mixtures(weights, alphas, counts)
    np.testing.assert_allclose(found, va.exp_digamma(gamma), atol=0.05)


def random_documents(words: int, likeness: float = 0.05):
    """Random term weights of six topics, low priors and term counts of 40 documents, made up for the test."""
    rng = np.random.default_rng(5)
    weights = rng.dirichlet(np.full(50, likeness), (40, 6)).swapaxes(1, 2)
    return weights, np.full((40, 6), 0.01), rng.multinomial(words, np.full(50, 0.02), 40).astype(float)


def test_no_topic_gets_more_than_all_tokens_of_a_document(monkeypatch):
    weights, alphas, counts = random_documents(300, likeness=100)
    tried = []
    exp_digamma = va.exp_digamma
    monkeypatch.setattr(va, "exp_digamma", lambda x: tried.append(x.max(initial=0)) or exp_digamma(x))
    va.fit_mixtures(weights, alphas, counts)
    assert max(tried) <= 300.02


@pytest.mark.parametrize("words", [300, 50_000])
def test_single_precision_gives_the_mixtures_of_double_precision(monkeypatch, words):
    weights, alphas, counts = random_documents(words)
    shares, ratios = va.fit_mixtures(weights, alphas, counts)
    monkeypatch.setattr(va, "SINGLE_TOKENS", 0)
    exact, _ = va.fit_mixtures(weights, alphas, counts)
    np.testing.assert_allclose(shares, exact, atol=0.05)
    # Every token belongs to some topic.
    np.testing.assert_allclose((shares * np.einsum("dn,dnk->dk", ratios, weights)).sum(axis=1), words)


def test_a_grid_takes_few_jobs_and_mllib_loads_its_models(spark, tmp_path):
    docs = spark.range(60).selectExpr("id AS doc_id", "transform(sequence(1, 30), i -> concat('t', (id % 3) * 5 + i % 5)) AS tokens")
    vocab = tx.build_vocabulary(docs)
    vectors = tp.to_vectors(docs, vocab)
    points = tp.grid_points(ks=[3], alphas=["symmetric", "asymmetric", 0.1, 0.5], betas=["symmetric", 0.01])
    passes = []
    one_pass = va._one_pass
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(va, "_one_pass", lambda *args: passes.append(args) or one_pass(*args))
        top = tp.fit_grid(vectors, points, vocab, str(tmp_path), 5)
    assert len(passes) == tp.PASSES
    for p in points:
        model = tp.load_grid_model(str(tmp_path), p.label)
        assert isinstance(model, LocalLDAModel) and model.getK() == 3 and model.vocabSize() == 15
        described = {(p.label, row["topic"], i) for row in model.describeTopics(5).collect() for i in row["termIndices"]}
        assert described == {row for row in top if row[0] == p.label} and len(described) == 15


def test_refits_with_other_seeds_share_their_passes(spark, monkeypatch):
    docs = spark.range(30).selectExpr("id AS doc_id", "transform(sequence(1, 20), i -> concat('t', (id % 2) * 4 + i % 4)) AS tokens")
    vectors = tp.to_vectors(docs, tx.build_vocabulary(docs))
    passes = []
    one_pass = va._one_pass
    monkeypatch.setattr(va, "_one_pass", lambda *args: passes.append(args) or one_pass(*args))
    rows = tp.refit_top_terms(vectors, tp.GridPoint(0, 2, "symmetric", "symmetric"), (1, 2, 3), 4)
    assert len(passes) == tp.PASSES
    assert sorted(row[:3] for row in rows) == [(seed, topic, place) for seed in (1, 2, 3) for topic in (0, 1) for place in range(4)]
