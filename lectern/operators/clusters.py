"""Topic clusters: cosine similarity, average-linkage merging and cluster summaries.

Topic tables are long: ``(model columns..., topic_id, term, weight)``.  The
vocabulary-sized work (the similarity join) runs on Spark; only the K x K
similarity matrix of each model enters a Python worker for the merge loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.operators.ordering import top_n_per_group

SIMILARITY_THRESHOLD = 0.7
TERMS_PER_CLUSTER = 10


def topic_similarity(weights: DataFrame, model: list[str] | None = None) -> DataFrame:
    """Cosine similarity of every pair of topics within a model (0 with no shared term).

    All weights of a term are brought together once.  Every task then adds up
    the products of all pairs of topics over its terms, so what it sends on is
    one small table for each model, however large the vocabulary.
    """
    model = model or []
    norms = weights.groupBy(*model, "topic_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    by_term = weights.groupBy(*model, "term").agg(F.collect_list("topic_id").alias("topics"),
                                                  F.collect_list(F.col("weight").cast("double")).alias("weights")).drop("term")

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, terms in frame.groupby(model, dropna=False) if model else [((), frame)]:
                ids, place = np.unique(np.concatenate(terms["topics"].to_list()), return_inverse=True)
                table = np.zeros((len(terms), len(ids)))
                np.add.at(table, (np.repeat(np.arange(len(terms)), terms["topics"].str.len()), place), np.concatenate(terms["weights"].to_list()))
                first, second = np.triu_indices(len(ids), 1)
                yield pd.DataFrame({**dict(zip(model, key, strict=True)), "topic_a": ids[first], "topic_b": ids[second],
                                    "dot": (table.T @ table)[first, second]})

    kinds = {f.name: f.dataType for f in weights.schema.fields}
    schema = T.StructType([*[T.StructField(c, kinds[c]) for c in model], T.StructField("topic_a", kinds["topic_id"]),
                           T.StructField("topic_b", kinds["topic_id"]), T.StructField("dot", T.DoubleType())])
    dots = by_term.mapInPandas(products, schema).groupBy(*model, "topic_a", "topic_b").agg(F.sum("dot").alias("dot"))
    na = norms.select(*model, F.col("topic_id").alias("topic_a"), F.col("norm").alias("n_a"))
    nb = norms.select(*model, F.col("topic_id").alias("topic_b"), F.col("norm").alias("n_b"))
    pairs = (na.join(nb, model) if model else na.crossJoin(nb)).filter(F.col("topic_a") < F.col("topic_b"))
    sim = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0),
                 F.coalesce(F.col("dot"), F.lit(0.0)) / (F.col("n_a") * F.col("n_b"))).otherwise(F.lit(0.0))
    return pairs.join(dots, model + ["topic_a", "topic_b"], "left").select(
        *model, "topic_a", "topic_b", sim.alias("similarity"))


def _make_average_linkage():
    """Build the merge loop as a closure, so it ships to Python workers by value."""

    def average_linkage(topics: list[int], sims: dict[tuple[int, int], float],
                        threshold: float = SIMILARITY_THRESHOLD) -> dict[int, int]:
        """Topic -> cluster id (smallest member) by average linkage on distance 1 - similarity.

        Merging stops when the smallest mean distance between clusters is not
        strictly below ``1 - threshold``; equal means merge the lowest ids first.
        """
        cut = 1.0 - threshold
        clusters = {t: [t] for t in sorted(topics)}

        def dist(x: int, y: int) -> float:
            return 1.0 - sims.get((min(x, y), max(x, y)), 0.0)

        while len(clusters) > 1:
            best = None
            ids = sorted(clusters)
            for i, ci in enumerate(ids):
                for cj in ids[i + 1:]:
                    ms, mt = clusters[ci], clusters[cj]
                    d = sum(dist(x, y) for x in ms for y in mt) / (len(ms) * len(mt))
                    if best is None or d < best[0] - 1e-15:
                        best = (d, ci, cj)
            if best is None or not best[0] < cut:
                break
            _, ci, cj = best
            clusters[ci] = clusters[ci] + clusters.pop(cj)
        return {t: cid for cid, members in clusters.items() for t in members}

    return average_linkage


average_linkage = _make_average_linkage()


def cluster_topics(similarity: DataFrame, topics: DataFrame, model: list[str] | None = None,
                   threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """(model..., topic_id, cluster_id) for every topic of each model.

    ``topics`` lists each model's topic ids, so that a topic with no
    similarity row still gets its own cluster.  Each model's K x K matrix is
    merged in one Python task; it grows with K squared, not with the corpus.
    """
    model = model or []
    key = model or ["_model"]
    t = topics.select(*model, F.col("topic_id").cast("int").alias("topic_id"))
    s = similarity.select(*model, "topic_a", "topic_b", "similarity")
    if not model:
        t = t.withColumn("_model", F.lit(0))
        s = s.withColumn("_model", F.lit(0))
    rows = (t.select(*key, F.col("topic_id").alias("topic_a"), F.lit(None).cast("int").alias("topic_b"),
                     F.lit(None).cast("double").alias("similarity"))
             .unionByName(s.select(*key, F.col("topic_a").cast("int"), F.col("topic_b").cast("int"),
                                   F.col("similarity").cast("double"))))
    schema_fields = [f for f in rows.schema.fields if f.name in key]
    out_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema_fields) + \
        ", topic_id int, cluster_id int"

    link = average_linkage

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        singles = pdf[pdf["topic_b"].isna()]
        pairs = pdf[pdf["topic_b"].notna()]
        topic_ids = sorted(set(int(x) for x in singles["topic_a"]))
        sims = {(int(a), int(b)): float(v) for a, b, v in zip(pairs["topic_a"], pairs["topic_b"], pairs["similarity"])}
        labels = link(topic_ids, sims, threshold)
        cols = {k: [pdf[k].iloc[0]] * len(topic_ids) for k in key}
        cols["topic_id"] = topic_ids
        cols["cluster_id"] = [labels[x] for x in topic_ids]
        return pd.DataFrame(cols)

    result = rows.groupBy(*key).applyInPandas(merge, out_schema)
    return result.drop("_model") if not model else result


def cluster_members(topic_clusters: DataFrame, model: list[str] | None = None) -> DataFrame:
    """Member topic ids (ascending) and their number for each cluster."""
    model = model or []
    return (topic_clusters.groupBy(*model, "cluster_id")
            .agg(F.sort_array(F.collect_set(F.col("topic_id").cast("int"))).alias("topic_ids"))
            .withColumn("num_topics", F.size("topic_ids").cast("int")))


def cluster_centroids(weights: DataFrame, topic_clusters: DataFrame, model: list[str] | None = None) -> DataFrame:
    """Unweighted mean of member topics' term weights; a topic lacking a term counts 0."""
    model = model or []
    sizes = topic_clusters.groupBy(*model, "cluster_id").agg(F.count_distinct("topic_id").alias("_k"))
    return (weights.join(F.broadcast(topic_clusters.select(*model, "topic_id", "cluster_id")), model + ["topic_id"])
                   .groupBy(*model, "cluster_id", "term").agg(F.sum("weight").alias("_s"))
                   .join(F.broadcast(sizes), model + ["cluster_id"])
                   .select(*model, "cluster_id", "term", (F.col("_s") / F.col("_k")).alias("weight")))


def cluster_coherence(per_topic: DataFrame, topic_clusters: DataFrame, model: list[str] | None = None) -> DataFrame:
    """Mean coherence of each cluster's member topics (the merged topic is not rescored)."""
    model = model or []
    return (per_topic.join(topic_clusters.select(*model, "topic_id", "cluster_id"), model + ["topic_id"])
                     .groupBy(*model, "cluster_id").agg(F.avg("topic_coherence").alias("average_topic_coherence")))


def cluster_top_terms(centroids: DataFrame, n: int = TERMS_PER_CLUSTER, model: list[str] | None = None) -> DataFrame:
    """(cluster, rank, term, weight): heaviest merged terms, ties by term."""
    model = model or []
    return top_n_per_group(centroids.filter(F.col("weight") > 0), model + ["cluster_id"],
                           [F.col("weight").desc(), F.col("term").asc()], n)


def joined_terms(top: DataFrame, sep: str, out: str, model: list[str] | None = None) -> DataFrame:
    """A cluster's ranked terms joined in rank order."""
    model = model or []
    items = F.array_sort(F.collect_list(F.struct("rank", "term")))
    return top.groupBy(*model, "cluster_id").agg(
        F.array_join(F.transform(items, lambda s: s["term"]), sep).alias(out))


def cluster_summaries(members: DataFrame, coherence: DataFrame, top: DataFrame,
                      model: list[str] | None = None) -> DataFrame:
    """(cluster_id, num_topics, average_topic_coherence, top_terms joined with '; ')."""
    model = model or []
    terms = joined_terms(top, "; ", "top_terms", model)
    return (members.select(*model, "cluster_id", "num_topics")
                   .join(coherence, model + ["cluster_id"], "left")
                   .join(terms, model + ["cluster_id"], "left")
                   .select(*model, F.col("cluster_id").cast("int"), F.col("num_topics").cast("int"),
                           "average_topic_coherence", "top_terms"))
