"""Reports on small tables made up for the tests, with results worked out by hand or by plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from lectern.operators import audits, citations, related
from lectern.operators.keywords import distinctive_terms
from lectern.operators.related import related_documents
from lectern.plans.topics import match_topics


def test_distinctive_terms_equal_plain_counts(spark):
    docs = [("a", ["tax", "tax", "law"]), ("b", ["law", "art", "art"]), ("c", ["art", "law", "song"]), ("d", []), ("e", ["tax"] * 9)]
    members = [("a", "x"), ("a", "x"), ("b", "y"), ("c", "y"), ("c", "z"), ("d", "z")]
    found = distinctive_terms(spark.createDataFrame(docs, "doc_id string, tokens array<string>"),
                              spark.createDataFrame(members, "doc_id string, group string"), 2)
    own = {g: Counter(t for d, tokens in docs if (d, g) in members for t in tokens) for g in "xyz"}
    total = Counter(t for d, tokens in docs if d != "e" for t in tokens)
    expected = []
    for g, counts in own.items():
        n1, n = sum(counts.values()), sum(total.values())
        scored = []
        for t, c in counts.items():
            other, r = total[t] - c, total[t] / n
            if c / n1 > other / (n - n1):
                scored.append((-2 * (c * math.log(c / (n1 * r)) + (other * math.log(other / ((n - n1) * r)) if other else 0)), t, c, other))
        expected += [(g, rank, t, c, other, round(-s, 9)) for rank, (s, t, c, other) in enumerate(sorted(scored)[:2], 1)]
    assert sorted((*row[:5], round(row[5], 9)) for row in found.collect()) == expected


def test_authorities_are_found_as_written(spark):
    texts = [("1", "See 640 F.3d 1101, 640F.3d 1101; 17 U.S.C. &sect; 107a. and 17 U.S.C.§107a, not X640 F.3d 1 nor 5 F.3d 7b nor 5 F.4d 7"),
             ("2", "640 F.3d\n1101 and 9 F.2d 8"), ("3", None), ("4", "no authority")]
    known = [("7", ["640 F.3d 1101", None]), ("8", ["640 F.3d 1101"]), ("2", ["9 F.2d 8"]), (None, ["17 U.S.C. § 107a"]), ("9", None)]
    found = citations.cited_authorities(spark.createDataFrame(texts, "case_id string, opinion_text string"),
                                        spark.createDataFrame(known, "case_id string, citation array<string>"))
    assert sorted(tuple(row) for row in found.collect()) == [
        ("1", "17 U.S.C. § 107a", "statute", 2, [], 1), ("1", "640 F.3d 1101", "decision", 2, ["7", "8"], 2),
        ("2", "640 F.3d 1101", "decision", 1, ["7", "8"], 2)]


def test_changed_hits(spark):
    saved = spark.createDataFrame([("1", "A", ["x", "y"], 3), ("1", "A", ["y"], 3), ("2", "B", None, 1), ("3", "C", [], None), (None, "D", None, 1)],
                                  "case_id string, case_name string, citation array<string>, cite_count long")
    new = spark.createDataFrame([("1", "A", ["y", "x", ""], "3"), ("3", "c", ["z"], ""), ("4", "E", None, None)],
                                "case_id string, case_name string, citation array<string>, cite_count string")
    found = audits.compare_hits(saved, new, ["case_name", "citation", "cite_count"])
    assert sorted(tuple(row) for row in found.collect()) == [
        ("1", "same", []), ("2", "gone", []), ("3", "changed", ["case_name", "citation"]), ("4", "new", [])]


def test_links_name_the_first_fault(spark):
    bodies = [("5", '{"cluster_id":5,"id":50}', "ok"), (" 5 ", '{"cluster_id":5,"id":50}', "no_hit"), ("5", '{"cluster_id":6,"id":50}', "other_case"),
              ("5", '{"cluster_id":5,"id":51}', "unlisted"), ("5", '{"id":"50"}', "unlisted"), ("5", '{"cluster_id":99999999999999999999,"id":50}', "ok"),
              ("5", '{"cluster_id":5,"id":50', "corrupt"), ("5", "[1]", "unlisted"), ("7", '{"cluster_id":7.5,"id":1}', "unlisted"), ("8", '{"id":1}', "no_hit")]
    ledger = spark.createDataFrame([(c, b) for c, b, _ in bodies], "case_id string, response_data string")
    hits = spark.createDataFrame([(5, [(50,), (52,)]), (5, None), (7, []), (None, [(51,)])], "cluster_id long, opinions array<struct<id:bigint>>")
    found = audits.link_cases(ledger, hits).collect()
    assert sorted((row["case_id"], row["link"]) for row in found) == sorted((c, link) for c, _, link in bodies)


def test_topics_are_matched_by_shared_terms(spark):
    topics = spark.createDataFrame([(0, ["a", "b"]), (1, ["c", "d"]), (2, ["e", "f"])], "topic_id int, top_terms array<string>")
    refits = spark.createDataFrame([(1, 0, ["b", "c"]), (1, 1, ["c", "b"]), (1, 2, ["d", "c"]), (2, 0, ["x", "y"]), (2, 1, ["a", "b"])],
                                   "seed int, topic_id int, top_terms array<string>")
    found = {(row["topic_id"], row["seed"]): (row["match_terms"], row["n_shared"], row["mean_shared"]) for row in match_topics(topics, refits).collect()}
    assert found == {(0, 1): (["b", "c"], 1, 1.5), (0, 2): (["a", "b"], 2, 1.5), (1, 1): (["d", "c"], 2, 1.0), (1, 2): (["x", "y"], 0, 1.0),
                     (2, 1): (["b", "c"], 0, 0.0), (2, 2): (["x", "y"], 0, 0.0)}


def _cosines(docs):
    """Similarity of every two documents, by plain Python."""
    counts = {d: Counter(tokens) for d, tokens in docs if tokens}
    n_with = Counter(t for c in counts.values() for t in c)
    weights = {d: {t: k * math.log(len(counts) / n_with[t]) for t, k in c.items()} for d, c in counts.items()}
    norms = {d: math.sqrt(sum(x * x for x in w.values())) for d, w in weights.items()}
    return {(a, b): sum(x * weights[b].get(t, 0) for t, x in weights[a].items()) / (norms[a] * norms[b])
            for a in weights for b in weights if a != b and norms[a] and norms[b]}


@pytest.mark.parametrize("lengths", [(256,), (2, 6), ()])
def test_related_documents_equal_brute_force(spark, lengths):
    # Invented words: frequent and rare ones, a crowd of copies, a document apart, and empty ones.
    rng = random.Random(3)
    docs = [(i, ["all"] + [f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randint(1, 25))]) for i in range(50)]
    docs += [(50 + i, ["all", "same", "text", "w1"]) for i in range(12)]
    docs += [(70, ["all", "apart"]), (71, ["all"]), (72, []), (73, None)]
    found = related_documents(spark.createDataFrame(docs, "doc_id long, tokens array<string>"), 5, lengths=lengths).collect()
    true = _cosines(docs)
    rows = {}
    for row in sorted(found, key=lambda r: (r["doc_id"], r["rank"])):
        assert row["similarity"] == pytest.approx(true[row["doc_id"], row["related_id"]], abs=1e-9)
        rows.setdefault(row["doc_id"], []).append(row)
    for doc, _ in docs:
        best = sorted((s for (a, _), s in true.items() if a == doc and s > 0), reverse=True)[:5]
        mine = rows.get(doc, [])
        assert [r["rank"] for r in mine] == list(range(1, len(best) + 1))
        assert len({r["related_id"] for r in mine}) == len(mine)
        assert [r["similarity"] for r in mine] == pytest.approx(best, abs=1e-9)


def test_related_documents_store_no_table_of_pairs(spark, tmp_path, monkeypatch):
    # Invented words that most documents share, so that every document is somewhat like every other.
    rng = random.Random(8)
    docs = [(i, rng.choices([f"w{j}" for j in range(25)], k=40)) for i in range(300)]
    monkeypatch.setattr(related, "run_folder", lambda _, name: str(tmp_path / name))
    monkeypatch.setattr(related, "PIECE", 7, raising=False)
    found = related_documents(spark.createDataFrame(docs, "doc_id long, tokens array<string>"), 5).collect()
    true = {}
    for (a, _), s in _cosines(docs).items():
        true.setdefault(a, []).append(s)
    best = sorted((a, round(s, 8)) for a, scores in true.items() for s in sorted(scores)[-5:])
    assert sorted((row["doc_id"], round(row["similarity"], 8)) for row in found) == best
    stored = {path.parent for path in tmp_path.rglob("_SUCCESS")}
    assert stored and max(spark.read.parquet(str(path)).count() for path in stored) <= 300 * 25
