"""Sketch-based reports against exact counts on the same data."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from lectern.operators import text as tx
from lectern.plans import text as jobs


def _exact_counts(spark, base):
    docs = tx.drop_short_documents(spark.read.parquet(f"{base}/documents.parquet").select("source", "text"))
    toks = tx.remove_stopwords(tx.tokenize(docs, "text", "tokens", keep=["source"]),
                               spark.read.parquet(f"{base}/stop_terms.parquet"))
    return {(r.source, r.term): r.cnt for r in tx.term_counts(toks, ["source"]).collect()}


def test_approx_top_terms_within_bounds(spark, sf001):
    exact = _exact_counts(spark, sf001)
    per_source = defaultdict(dict)
    for (s, t), c in exact.items():
        per_source[s][t] = c
    got = defaultdict(dict)
    for r in jobs.approx_top_terms_by_source(spark, sf001).collect():
        got[r.source][r.term] = r.cnt
    for s, counts in per_source.items():
        n = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c10 = ranked[min(9, len(ranked) - 1)]
        for term, cnt in got[s].items():
            assert abs(cnt - counts[term]) <= 0.001 * n
            assert counts[term] >= c10 - 0.002 * n
        for term, cnt in counts.items():
            if cnt > c10 + 0.002 * n:
                assert term in got[s]


def test_distinct_term_estimate_within_five_percent(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    toks = tx.remove_stopwords(tx.tokenize(docs, "text", "tokens", keep=["source"]),
                               spark.read.parquet(f"{sf001}/stop_terms.parquet"))
    exact = {r.source: r.n for r in toks.select("source", F.explode("tokens").alias("t"))
             .groupBy("source").agg(F.count_distinct("t").alias("n")).collect()}
    est = {r.source: r.n_terms_estimate for r in jobs.vocabulary_size_estimate(spark, sf001).collect()}
    assert set(est) == set(exact)
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.05 * n
