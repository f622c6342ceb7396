from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lectern.llm import minhash
from lectern.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, sentence


def brute_force_classes(texts):
    bags = []
    for text in texts:
        words = (text or "").lower().split()
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])
        bags.append(Counter(grams))
    df = Counter(gram for bag in bags for gram in bag)
    n = len(texts)
    weigh = [{g: c * (1 + math.log(n / df[g]) / math.log(n)) for g, c in bag.items()} for bag in bags]
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(n):
        for j in range(i):
            shared = sum(min(w, weigh[j][g]) for g, w in weigh[i].items() if g in weigh[j])
            if shared and shared >= 0.8 * (sum(weigh[i].values()) + sum(weigh[j].values()) - shared) - 1e-9:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(n)]


def test_classes_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [text for text in ODD_TEXTS if text != "é ü 漢字 😀"]
    for _ in range(40):
        words = sentence(rng, 200).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            edited = list(words)
            for _ in range(rng.choice([0, 1, 2, 15])):
                edited[rng.randrange(len(edited))] = "changed"
            texts.append("  ".join(edited).upper())
    found = {row["doc_id"]: row for row in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i]["class_id"] for i in range(len(texts))] == brute_force_classes(texts)
    assert all(row["kept"] == (row["class_id"] == row["doc_id"]) for row in found.values())


def test_samples_agree_as_often_as_texts_are_similar():
    rng = random.Random(5)
    words = sentence(rng, 400).split()
    texts = [" ".join(words), " ".join(words[:300] + sentence(rng, 100).split())]
    found, counts, offsets = minhash.shingles(pa.array(texts))
    weights = np.where(found % np.uint64(2) == 0, 1.0, 2.0) * counts
    sides = [dict(zip(found[a:b], weights[a:b], strict=True)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    keys = set(sides[0]) | set(sides[1])
    pairs = [(sides[0].get(k, 0), sides[1].get(k, 0)) for k in keys]
    expected = sum(map(min, pairs)) / sum(map(max, pairs))
    samples = minhash.weighted_samples(found, weights, offsets, 2000)
    assert abs((samples[0] == samples[1]).mean() - expected) < 0.05


@pytest.mark.parametrize("n", [20, 200])
def test_unique_shingles_weigh_alike_as_the_corpus_grows(spark, n):
    docs = spark.range(n).selectExpr("array_join(transform(sequence(1, 10000), i -> hex(xxhash64(id, i))), ' ') as text")
    found, counts, _ = minhash.shingles(pa.array([docs.first()["text"]]))
    weights = minhash._weights(found, counts, minhash.document_frequencies(docs), n)
    assert 1.9 < weights.mean() <= 2


def test_one_large_class_and_an_empty_table(spark):
    rng = random.Random(6)
    words = sentence(rng, 150).split()
    texts = []
    for _ in range(300):
        edited = list(words)
        edited[rng.randrange(150)] = sentence(rng, 1)
        texts.append(" ".join(edited))
    docs = documents(spark, texts)
    assert {row["class_id"] for row in minhash.near_duplicates(docs).collect()} == {0}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowd_of_copies_near_the_threshold_stays_together(spark):
    rng = random.Random(9)
    words = sentence(rng, 300, 5000).split()
    texts = []
    for _ in range(240):
        edited = list(words)
        for _ in range(rng.randrange(2, 5)):
            edited[rng.randrange(300)] = f"own{rng.random()}"
        texts.append(" ".join(edited))
    expected = brute_force_classes(texts)
    found = {row["doc_id"]: row["class_id"] for row in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert len(set(expected)) > 1
    assert [found[i] for i in range(len(texts))] == expected


def test_two_documents_alone_in_a_band_are_compared_whatever_their_samples(spark):
    size = minhash.BANDS * minhash.BAND_ROWS
    rows = [(1, bytes(size), [5, 10]), (2, bytes([1] * size), [5, 20]), (3, bytes([2] * size), [7, 30])]
    samples = spark.createDataFrame(rows, "id long, samples binary, bands array<long>")
    assert [tuple(row) for row in minhash.candidate_pairs(samples).collect()] == [(1, 2)]


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (9, 9)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), **dict.fromkeys(range(200, 203), 200)}
