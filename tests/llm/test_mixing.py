from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lectern.llm import mixing
from tests.llm.rows import ODD_TEXTS, documents, sentence


def brute_force_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free = {}, set(names)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}
        free -= over


def test_targets_and_words_taken(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [sentence(rng, rng.randrange(600)) for _ in range(400)]
    sources = [rng.choice(["b", "a", "B", "é", None, "", "hot", "hot", "hot", "hot"]) for _ in texts]
    docs = documents(spark, texts, sources)
    mix = mixing.mix_sources(docs)
    rows = mix.documents.collect()
    sizes = defaultdict(int)
    for row in rows:
        assert row["size"] == len((texts[row["doc_id"]] or "").replace(" ", "_").split())
        sizes[sources[row["doc_id"]]] += row["size"]
    expected = brute_force_targets(dict(sizes))
    taken, repeats = Counter(), Counter()
    for span in mix.spans.collect():
        taken[sources[span["doc_id"]]] += span["n_words"]
        for word in range(span["first_word"], span["first_word"] + span["n_words"]):
            repeats[span["doc_id"], word] += 1
    assert max(repeats.values()) <= 3
    for row in rows:
        assert row["target"] == pytest.approx(expected[row["source"]])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 0.5
    again = mixing.mix_sources(docs.repartition(5)).spans
    assert sorted(again.collect()) == sorted(mix.spans.collect())
    words = sum(len(row["text"].replace(" ", "_").split()) for row in mixing.mixed_documents(docs, mix).collect())
    assert words == sum(taken.values())


def test_small_sources_meet_their_targets(spark):
    rng = random.Random(8)
    sizes = {"a": 1, "b": 42, "c": 100, "d": 300, "e": 513, "f": 40_000}
    docs = documents(spark, [sentence(rng, n) for n in sizes.values()], list(sizes))
    taken = Counter()
    for span in mixing.mix_sources(docs).spans.collect():
        taken[list(sizes)[span["doc_id"]]] += span["n_words"]
    assert taken == {source: pytest.approx(target, abs=0.5) for source, target in brute_force_targets(sizes).items()}


@pytest.mark.parametrize("size", [1, 2, 3, 100, 257, 4096])
def test_permutation_takes_every_block_once(size):
    assert sorted(mixing.permute(np.arange(size), size, 9)) == list(range(size))


def test_tables_without_words(spark):
    docs = documents(spark, [None, " "])
    assert mixing.mix_sources(docs).spans.count() == 0
    assert mixing.mix_sources(docs.limit(0)).documents.count() == 0
