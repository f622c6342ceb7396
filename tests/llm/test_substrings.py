from __future__ import annotations

import random

from lectern.llm import substrings
from tests.llm.rows import ODD_TEXTS, documents, sentence


def brute_force(texts, n=50):
    seen, out = set(), []
    for text in texts:
        words = [w.decode() for w in (text or "").encode().split()]
        windows = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + n)}
        seen |= set(windows)
        out.append((len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return out


def test_kept_words_equal_brute_force(spark):
    rng = random.Random(8)
    passages = [sentence(rng, rng.choice([49, 50, 51, 80, 300])) for _ in range(12)] + ["a " * 120, "a b " * 60]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else sentence(rng, rng.randrange(60)) for _ in range(rng.randrange(1, 6))]
        if rng.random() < 0.2:
            parts.append(rng.choice(texts) or "")
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    rows = {row["doc_id"]: row for row in substrings.remove_duplicate_passages(documents(spark, texts)).collect()}
    assert [(rows[i]["n_words"], rows[i]["n_removed"], rows[i]["text"]) for i in range(len(texts))] == brute_force(texts)


def test_empty_table(spark):
    assert substrings.remove_duplicate_passages(documents(spark, ["a"]).limit(0)).count() == 0
