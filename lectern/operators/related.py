"""Documents most alike in wording: exact nearest neighbours by TF-IDF cosine."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.ordering import assign_positions, top_n_per_group
from lectern.operators.text import term_counts
from lectern.session import run_folder

ROUNDING = 1e-9
# A similarity is kept to this step, so that equal documents are equally alike whatever the order of a sum.
STEP = 2.0 ** -44
# Terms that at least this share of the documents have are multiplied as full columns.
FREQUENT = 0.05
# Weights of a block of documents, and documents that are multiplied at once.
BLOCK_WEIGHTS = 4_000_000
PIECE = 512


def related_documents(docs: DataFrame, n: int = 5, doc_id: str = "doc_id", tokens: str = "tokens",
                      lengths: tuple[int, ...] = ()) -> DataFrame:
    """(doc_id, related_id, rank, similarity): the ``n`` documents of highest cosine above 0 for each document.

    A document weighs a term by its count times ln(documents / documents with the
    term).  Documents without tokens, or with only terms that all have, are
    related to none.  Ties go to the lower id.

    Blocks of documents are multiplied with each other, and a block sends on no
    more than ``n`` rows for each document, so the result is exact and what is
    stored stays small.

    Where most documents have telling words of their own, ``lengths`` saves much
    of that.  Documents then first meet the heads, of these lengths, of their
    terms' lists of documents by weight; the last weight of a head bounds what
    any document further down can add.  Where this bound leaves no room for a
    closer one, the document is done.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "related")

    # Tables are stored before they are joined, so that Spark splits a term that most documents have.
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored(term_counts(docs.select(F.col(doc_id).alias("doc"), F.col(tokens).alias("tokens")), ["doc"]), "counts")
    n_docs = counts.select("doc").distinct().count()
    spread = counts.groupBy("term").agg(F.count("*").alias("n_with")).filter(F.col("n_with") < n_docs)
    spread = stored(assign_positions(spread, [F.col("n_with").desc(), F.col("term")], "number"), "spread")
    raw = counts.join(spread, "term").withColumn("raw", F.col("cnt") * F.ln(F.lit(n_docs) / F.col("n_with")))
    length = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("doc")))
    weights = stored(raw.select("doc", "term", F.col("number").cast("int").alias("number"), (F.col("raw") / length).alias("weight")), "weights")

    waiting, found = weights, None
    for step, size in enumerate(lengths):
        pairs = stored(likely_pairs(waiting, stored(list_heads(weights, size), f"heads{step}"), n), f"pairs{step}")
        done = similarities(pairs.filter("done").select("doc", "other"), weights)
        found = done if found is None else found.unionByName(done)
        waiting = weights.join(pairs.filter("not done").select("doc").distinct(), "doc", "left_semi")
    if not lengths or not waiting.isEmpty():
        met = closest_in_blocks(weights, waiting.select("doc").distinct(), n, spread.filter(F.col("n_with") >= FREQUENT * n_docs).count())
        found = met if found is None else found.unionByName(met)

    scored = top_n_per_group(found, ["doc"], [F.col("similarity").desc(), F.col("other")], n)
    return scored.select(F.col("doc").alias(doc_id), F.col("other").alias("related_id"), "rank", "similarity")


def closest_in_blocks(weights: DataFrame, waiting: DataFrame, n: int, frequent: int) -> DataFrame:
    """(doc, other, similarity): the ``n`` closest to each waiting document in every block of documents.

    Every two blocks meet in one group.  Its rows are two blocks at most, and
    its products are made for ``PIECE`` documents at a time.  Terms are numbered by the
    documents that have them; the first ``frequent`` ones are full columns.
    """
    kinds = {f.name: f.dataType.simpleString() for f in weights.schema.fields}

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), ("doc", "ascending")]).combine_chunks()
        lists = rows.column("terms").combine_chunks()
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        terms = lists.flatten().field("number").to_numpy()
        values = lists.flatten().field("weight").to_numpy()
        blocks = rows.column("block").to_numpy()
        second = int(np.searchsorted(blocks, blocks[0], "right"))
        alone = rows.column("x")[0].as_py() == rows.column("y")[0].as_py()
        best, places = np.zeros((len(rows), n)), np.zeros((len(rows), n), dtype=np.int64)

        def piece(low: int, high: int) -> tuple:
            """Full columns of frequent terms, and the other terms in order with their documents and weights."""
            span = slice(offsets[low], offsets[high])
            doc = np.repeat(np.arange(high - low), np.diff(offsets[low:high + 1]))
            common = terms[span] < frequent
            full = np.zeros((high - low, frequent))
            full[doc[common], terms[span][common]] = values[span][common]
            order = np.argsort(terms[span][~common], kind="stable")
            return full, *(x[~common][order] for x in (terms[span], doc, values[span]))

        def product(one: tuple, two: tuple) -> np.ndarray:
            (full, term, doc, value), (other_full, other_term, other_doc, other_value) = one, two
            low, high = np.searchsorted(other_term, term, "left"), np.searchsorted(other_term, term, "right")
            met = high - low
            mine = np.repeat(np.arange(len(term)), met)
            theirs = np.arange(len(mine)) + np.repeat(low - np.cumsum(met) + met, met)
            rare = np.bincount(doc[mine] * len(other_full) + other_doc[theirs], value[mine] * other_value[theirs], len(full) * len(other_full))
            out = full @ other_full.T + rare.reshape(len(full), -1)
            return np.rint(out / STEP) * STEP

        def keep(low: int, start: int, alike: np.ndarray) -> None:
            """Let the columns of ``alike``, documents from ``start`` on, compete for the places of the rows from ``low`` on."""
            row, span = np.arange(len(alike)), slice(low, low + len(alike))
            new = []
            for _ in range(min(n, alike.shape[1])):
                at = alike.argmax(axis=1)
                new.append((alike[row, at], start + at))
                alike[row, at] = 0
            both = np.column_stack([best[span], *(x for x, _ in new)])
            order = np.argsort(-both, axis=1, kind="stable")[:, :n]
            best[span] = np.take_along_axis(both, order, 1)
            places[span] = np.take_along_axis(np.column_stack([places[span], *(x for _, x in new)]), order, 1)

        for low in range(0, second, PIECE):
            high = min(low + PIECE, second)
            one = piece(low, high)
            for start in range(low if alone else second, len(rows), PIECE):
                alike = product(one, piece(start, min(start + PIECE, len(rows))))
                if start == low:
                    np.fill_diagonal(alike, 0)
                else:
                    keep(start, low, alike.T.copy())
                keep(low, start, alike)

        row, place = np.nonzero((best > 0) & rows.column("waits").to_numpy()[:, None])
        ids = rows.column("doc")
        return pa.table({"doc": ids.take(pa.array(row)), "other": ids.take(pa.array(places[row, place])), "similarity": best[row, place]})

    spark = weights.sparkSession
    folder = run_folder(spark, "related-blocks")
    listed = weights.groupBy("doc").agg(F.collect_list(F.struct("number", "weight")).alias("terms"))
    listed.join(waiting.withColumn("waits", F.lit(True)), "doc", "left").withColumn(
        "waits", F.coalesce("waits", F.lit(False))).write.parquet(folder)
    # Enough groups for all cores, and more where blocks would get too large.
    blocks = max(math.ceil(weights.count() / BLOCK_WEIGHTS), math.ceil(math.sqrt(6 * spark.sparkContext.defaultParallelism)))
    block = F.pmod(F.xxhash64("doc"), F.lit(blocks))
    rows = spark.read.parquet(folder).withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = rows.withColumn("x", F.least("block", "with")).withColumn("y", F.greatest("block", "with")).drop("with")
    return rows.groupBy("x", "y").applyInArrow(compare, f"doc {kinds['doc']}, other {kinds['doc']}, similarity double")


def list_heads(weights: DataFrame, size: int) -> DataFrame:
    """(term, place, other, other_weight, rest): the ``size`` heaviest documents of each term.

    ``rest`` is the most that a document outside the head can weigh the term.
    """
    heads = top_n_per_group(weights, ["term"], [F.col("weight").desc(), F.col("doc")], size, "place")
    whole = Window.partitionBy("term")
    rest = F.when(F.count("*").over(whole) < size, 0.0).otherwise(F.min("weight").over(whole))
    return heads.select("term", "place", F.col("doc").alias("other"), F.col("weight").alias("other_weight"), rest.alias("rest"))


def likely_pairs(waiting: DataFrame, lists: DataFrame, n: int) -> DataFrame:
    """(doc, other, done): pairs that can be among a document's ``n`` closest; one not done can have closer ones elsewhere."""
    most = F.col("weight") * F.col("rest")
    pairs = waiting.join(lists, "term").groupBy("doc", "other").agg(
        F.sum(F.col("weight") * F.col("other_weight")).alias("least"), F.sum(most).alias("seen"),
        F.sum(F.when(F.col("place") == 1, most).otherwise(0.0)).alias("share"))
    same_doc = Window.partitionBy("doc")
    # Every list has one first place, so these shares add up to the bound for documents in no head.
    bounded = pairs.withColumn("unseen", F.sum("share").over(same_doc)).filter("doc <> other")
    ranked = bounded.withColumn("place", F.row_number().over(same_doc.orderBy(F.col("least").desc(), "other")))
    nth = F.coalesce(F.max(F.when(F.col("place") == n, F.col("least"))).over(same_doc), F.lit(0.0))
    most_alike = F.col("least") + F.col("unseen") - F.col("seen")
    return (ranked.withColumn("nth", nth).filter(most_alike >= F.col("nth") - ROUNDING)
                  .select("doc", "other", (F.col("unseen") <= F.col("nth") + ROUNDING).alias("done")))


def similarities(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """(doc, other, similarity) over all terms that both documents of a pair have."""
    theirs = weights.select(F.col("doc").alias("other"), "term", F.col("weight").alias("other_weight"))
    return (pairs.join(weights, "doc").join(theirs, ["other", "term"]).groupBy("doc", "other")
                 .agg(F.sum(F.col("weight") * F.col("other_weight")).alias("similarity")))
