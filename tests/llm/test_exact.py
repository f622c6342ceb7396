from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from lectern.llm import exact
from tests.llm.rows import ODD_TEXTS, documents, sentence


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    base = [sentence(rng, n) for n in (3, 40, 400, 4000)]
    texts = ODD_TEXTS + base + [base[3][:48 * 16] + "x", base[3] + "y", base[3][:-1]]
    texts += [rng.choice(base).replace(" ", rng.choice(["  ", "\n", "\t", ""])) for _ in range(60)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append(i)
    rows = {row["doc_id"]: row for row in exact.exact_duplicates(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for key, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert tuple(rows[i]) == (i, keep, len(members), i == keep, hashlib.sha256(key.encode()).hexdigest())


def test_empty_table(spark):
    assert exact.exact_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
