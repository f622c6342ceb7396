"""The registered queries on small tables made up for the tests, against results worked out from plain definitions."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from lectern.llm import bpe, queries
from tests.llm.rows import ODD_TEXTS, documents, sentence


def fold(doc_id: int, n: int) -> int:
    return crc32(str(doc_id).encode()) % n


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    passage = sentence(rng, 60)
    made = [sentence(rng, rng.choice([5, 80, 300])) for _ in range(60)]
    return [*ODD_TEXTS, *made, f"{made[3]} {passage}", f"{passage} {made[4]}", made[7], made[7] + " ", made[8].replace(" ", "\n")]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    rng = np.random.default_rng(5)
    documents(spark, texts, [None if i % 9 == 0 else f"s{i % 3}" for i in range(len(texts))]).selectExpr(
        "doc_id", "text", "if(doc_id % 2 = 0, 'en', 'fr') as lang", "source", "char_length(text) as n_chars").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(rng.normal(size=(120, 8)))], "vec_id long, embedding array<float>, label int") \
        .write.parquet(f"{base}/embeddings.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(10, 60)], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    return base


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_token_digests(spark, folder, texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    rows = by_id(queries.token_digests(spark, folder))
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert tuple(rows[i]) == (i, len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest((text or "").encode()))


def test_folds_and_ranges_of_learnt_queries(spark, folder, texts):
    likelihoods, languages, quality = (by_id(query(spark, folder)) for query in (queries.text_likelihoods, queries.document_languages, queries.text_quality))
    for i, text in enumerate(texts):
        assert likelihoods[i]["held_out"] == (fold(i, 7) == 2) and likelihoods[i]["n_tokens"] == len((text or "").encode().split()) + 1
        assert languages[i]["held_out"] == (fold(i, 5) == 0)
        assert (languages[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        assert quality[i]["held_out"] == (fold(i, 3) == 1) and quality[i]["predicted"] == int(quality[i]["score"] >= 0.5)
    learnt = sum(len((t or "").encode().split()) + 1 for i, t in enumerate(texts) if fold(i, 7) != 2)
    assert {row["train_tokens"] for row in likelihoods.values()} == {learnt}


def test_exact_copies(spark, folder, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault("".join((text or "").translate({c: None for c in (9, 10, 11, 12, 13, 32)})), []).append(i)
    rows = by_id(queries.exact_copies(spark, folder))
    for key, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert tuple(rows[i]) == (i, keep, len(members), i == keep, digest(key.encode()))


def test_repeated_passages(spark, folder, texts):
    rows = by_id(queries.repeated_passages(spark, folder))
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[j:j + 50]) for j in range(len(words) - 49)]
        gone = {k for j, window in enumerate(windows) if window in seen for k in range(j, j + 50)}
        seen |= set(windows)
        assert tuple(rows[i]) == (i, len(words), len(gone), digest(b" ".join(w for j, w in enumerate(words) if j not in gone)))


def test_source_mix_meets_its_targets(spark, folder, texts):
    rows = by_id(queries.source_mix(spark, folder))
    sizes, taken, target = Counter(), Counter(), {}
    for i, text in enumerate(texts):
        source = None if i % 9 == 0 else f"s{i % 3}"
        assert rows[i]["size"] == len((text or "").encode().split()) and rows[i]["taken"] <= 3 * rows[i]["size"]
        sizes[source] += rows[i]["size"]
        taken[source] += rows[i]["taken"]
        target[source] = rows[i]["target"]
    assert {rows[i]["source_size"] for i in range(len(texts))} == set(sizes.values())
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and abs(sum(target.values()) - sum(sizes.values())) < 1e-6


def test_nearest_vectors(spark, folder):
    vectors = np.array([row["embedding"] for row in spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for q in (0, 50, 100):
        cosines = units @ units[q]
        expected += [(q, rank, i) for rank, i in enumerate([i for i in np.argsort(-cosines) if i != q][:5], 1)]
    assert sorted(tuple(row)[:3] for row in queries.nearest_vectors(spark, folder).collect()) == expected


def test_pipeline_drops_copies_and_shared_lines(spark, tmp_path):
    rng = random.Random(9)
    plain = [sentence(rng, 120, 5000) for _ in range(40)]
    texts = [f"{text}\nall rights reserved by the makers" for text in plain] + [plain[5], plain[6] + " w1", None, ""]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 20}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/full/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/full/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, f"{tmp_path}/full")
        kept.append({row["doc_id"]: row["text"] for row in docs.collect()})
    assert not {42, 43} & set(kept[0]) and len(kept[0]) >= 41
    assert sum("all rights reserved" in text for text in kept[1].values()) == 1
    assert set(kept[0]) - set(kept[2]) == {40, 41} & set(kept[0])
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
