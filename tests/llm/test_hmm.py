from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lectern.llm import hmm
from tests.llm.rows import ODD_TEXTS, documents, sentence


def test_counts_and_base_score_equal_brute_force(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [sentence(rng, rng.randrange(400)) for _ in range(60)]

    def words(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]

    counts = Counter(word for i, text in enumerate(texts) if i % 4 for word in words(text))
    total, distinct = sum(counts.values()), len(counts)
    rows = hmm.score_texts(documents(spark, texts), F.col("doc_id") % 4 != 0, rounds=2).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
        assert row["score"] < 0


def test_likelihood_sums_over_all_state_paths():
    rng = np.random.default_rng(1)
    start, steps, emits = rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 9, 3)
    texts = [rng.integers(0, 9, n) for n in (1, 5, 64, 65, 200, 1000)]
    offsets = np.cumsum([0, *map(len, texts)])
    found = hmm.log_likelihood(hmm.Model(start, steps, emits), np.concatenate(texts), offsets)
    for text, value in zip(texts, found, strict=True):
        state, log = start, 0.0
        for c in text:
            state = state @ steps * emits[:, c]
            log += math.log(state.sum())
            state = state / state.sum()
        assert math.isclose(value, log, rel_tol=1e-9)


def test_expected_counts_equal_enumeration():
    rng = np.random.default_rng(2)
    model = hmm.Model(rng.dirichlet([1] * 2), rng.dirichlet([1] * 2, 2), rng.dirichlet([1] * 4, 2))
    text = np.array([0, 3, 1, 2])
    opening, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 4))
    total = 0.0
    for path in np.ndindex(*[2] * 5):
        p = model.start[path[0]] * np.prod([model.steps[a, b] * model.emits[b, c]
                                           for a, b, c in zip(path, path[1:], text, strict=False)])
        total += p
        opening[path[0]] += p
        for a, b, c in zip(path, path[1:], text, strict=False):
            moves[a, b] += p
            emitted[b, c] += p
    found = hmm.expected_counts(model, text, np.array([0, 4]))
    for own, expected in zip(found, (opening, moves, emitted), strict=True):
        np.testing.assert_allclose(own, expected / total, rtol=1e-9)


def test_expected_counts_of_long_texts_equal_plain_steps():
    """Texts longer than a segment are learnt from as a whole."""
    rng = np.random.default_rng(3)
    model = hmm.Model(rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 9, 3))
    texts = [rng.integers(0, 9, n) for n in (200, 1, 64, 65, 128, 700)]
    opening, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 9))
    for text in texts:
        ahead, back = [model.start], [np.ones(3)]
        for c in text:
            state = ahead[-1] @ model.steps * model.emits[:, c]
            ahead.append(state / state.sum())
        for c in text[::-1]:
            state = model.steps @ (model.emits[:, c] * back[-1])
            back.append(state / state.sum())
        back.reverse()
        opening += ahead[0] * back[0] / (ahead[0] @ back[0])
        for t, c in enumerate(text):
            pairs = ahead[t][:, None] * model.steps * model.emits[:, c] * back[t + 1]
            moves += pairs / pairs.sum()
            emitted[:, c] += pairs.sum(axis=0) / pairs.sum()
    found = hmm.expected_counts(model, np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    for own, expected in zip(found, (opening, moves, emitted), strict=True):
        np.testing.assert_allclose(own, expected, rtol=1e-7)


def test_model_beats_the_unigram_on_texts_it_has_not_seen(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = hmm.score_texts(docs, F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0")
    assert held.agg(F.sum("score") - F.sum("base_score")).first()[0] > 0


def test_empty_tables(spark):
    docs = documents(spark, ["a b", None])
    assert hmm.score_texts(docs.limit(0), F.lit(True), rounds=1).count() == 0
    rows = hmm.score_texts(docs, F.lit(False), rounds=1).collect()
    assert [row["n_known"] for row in rows] == [0, 0]


def test_tokens_of_an_empty_text_are_its_end():
    hashes, classes, offsets = hmm.tokens(pa.array(["", None]))
    assert len(set(hashes.tolist())) == 1 and classes.tolist() == [hmm.END_CLASS] * 2 and offsets.tolist() == [0, 1, 2]
