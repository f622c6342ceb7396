from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lectern.llm import ranking
from tests.llm.rows import ODD_TEXTS, documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def plain_search(texts, queries, k):
    docs = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    sizes = {i: sum(c.values()) for i, c in docs.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in docs.values() for t in c)
    out = []
    for item, query in enumerate(queries):
        score = Counter()
        for t in terms(query):
            w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            for i, c in docs.items():
                if c[t]:
                    score[i] += w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * sizes[i] * n // total)))
        best = sorted((-s, i) for i, s in score.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("shard_bytes", [2_000, 8_000_000])
def test_search_equals_plain_scoring(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(ranking, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranking, "BLOCK", 8)
    rng = random.Random(4)
    texts = [*ODD_TEXTS, *(" ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.choice((3, 20, 200)))) for _ in range(400))]
    texts += texts[30:45] + ["W1, w1;W2-w3_w4"]
    queries = ["w1 w2 w3 w3 w17", sentence(rng, 30, 400), texts[40], "É 漢字 absent", "", None, "!!", "w5", "a A x"]
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    found = ranking.rank_documents(documents(spark, texts), asked, 7).orderBy("item_id", "rank").collect()
    assert [tuple(row) for row in found] == plain_search(texts, queries, 7)


def test_empty_tables(spark):
    docs = documents(spark, ["a b"])
    asked = spark.createDataFrame([(0, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), asked).count() == 0
    assert ranking.rank_documents(docs, asked.limit(0)).count() == 0


def test_low_blocks_stay_packed(monkeypatch):
    """Once rare terms fill the result, blocks of a frequent term are read for candidates alone."""
    ids, texts = np.arange(2000), ["the rare thing" if i in (3, 900) else "the the cat" for i in range(2000)]
    rows = ranking._shard(ids, ranking.pa.array(texts), None)
    sizes = np.frombuffer(rows[0][5], np.int64)
    names = [field.split()[0] for field in ranking.INDEX.split(", ")]
    lists = [ranking.Postings(dict(zip(names, row, strict=True)), sizes, lambda n, size: 1000 * n // (n + size)) for row in rows[1:]]
    read = []
    unpack = ranking.Postings.unpack
    monkeypatch.setattr(ranking.Postings, "unpack", lambda self, blocks: read.append(len(blocks)) or unpack(self, blocks))
    found, _ = ranking.best_documents([(1000 if p.n == 2 else 1, p) for p in lists if p.n != 1998], 2000, 2)
    assert found.tolist() == [3, 900]
    assert sum(read) <= 4
