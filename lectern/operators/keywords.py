"""Words that set groups of documents apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.ordering import top_n_per_group
from lectern.operators.text import term_counts


def distinctive_terms(docs: DataFrame, members: DataFrame, n: int = 10, doc_id: str = "doc_id", group: str = "group",
                      tokens: str = "tokens") -> DataFrame:
    """(group, rank, term, cnt, other_cnt, score): the ``n`` terms that mark each group most, by log-likelihood ratio.

    ``members`` says which documents belong to which groups; a document can be
    in several.  A group is compared with the documents outside it, of those in
    any group.  Only terms that are more frequent inside qualify.
    """
    counts = term_counts(docs.join(members.select(doc_id).distinct(), doc_id, "left_semi"), [doc_id], tokens)
    totals = counts.groupBy("term").agg(F.sum("cnt").alias("all_cnt"))
    inside = counts.join(members.select(doc_id, group).distinct(), doc_id).groupBy(group, "term").agg(F.sum("cnt").alias("cnt"))
    sizes = inside.groupBy(group).agg(F.sum("cnt").alias("n1"))
    everything = totals.agg(F.sum("all_cnt").alias("n"))
    other = F.col("all_cnt") - F.col("cnt")
    # One row for each group and one in all: small beside the terms.
    rows = (inside.join(totals, "term").join(sizes, group).join(F.broadcast(everything), F.lit(True))
                  .select(group, "term", "cnt", other.alias("other_cnt"), "n1", (F.col("n") - F.col("n1")).alias("n2")))
    usual = (F.col("cnt") + F.col("other_cnt")) / (F.col("n1") + F.col("n2"))
    rest = F.when(F.col("other_cnt") == 0, 0.0).otherwise(F.col("other_cnt") * F.ln(F.col("other_cnt") / (F.col("n2") * usual)))
    marked = rows.filter("n2 > 0 and cnt * n2 > other_cnt * n1").withColumn(
        "score", 2 * (F.col("cnt") * F.ln(F.col("cnt") / (F.col("n1") * usual)) + rest))
    return top_n_per_group(marked, [group], [F.col("score").desc(), F.col("term")], n).select(
        group, "rank", "term", "cnt", "other_cnt", "score")
