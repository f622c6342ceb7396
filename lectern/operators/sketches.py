"""Bounded-memory estimates for sizing work on very large corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.ordering import top_n_per_group


def distinct_terms_estimate(docs: DataFrame, group: list[str], tokens: str = "tokens",
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms per group (relative standard error ``rsd``).

    The sketches merge across partitions, so a hot group costs one sketch per task.
    """
    return (docs.select(*group, F.explode(tokens).alias("term"))
                .groupBy(*group)
                .agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_estimate")))


def approx_top_terms(docs: DataFrame, group: str, tokens: str = "tokens", n: int = 10,
                     max_tracked: int = 10_000) -> DataFrame:
    """Approximate top-``n`` terms per group from frequent-items sketches.

    Each task builds a sketch of at most ``max_tracked`` items per group and the
    sketches merge, so a hot group never gathers its tokens in one place.  A
    count is off by at most 3.5 / max_tracked of the group's tokens (with the
    default, 0.035%), and a group with few distinct terms is counted exactly.
    Candidates are ranked again by (count desc, term) so that ties are stable.
    """
    k = min(max_tracked, 10 * n)
    sketch = F.expr(f"approx_top_k(term, {k}, {max_tracked})")
    top = (docs.select(group, F.explode(tokens).alias("term"))
               .groupBy(group).agg(sketch.alias("_top"))
               .select(group, F.explode("_top").alias("_t"))
               .select(group, F.col("_t.item").alias("term"), F.col("_t.count").cast("bigint").alias("cnt")))
    ranked = top_n_per_group(top, [group], [F.col("cnt").desc(), F.col("term").asc()], n)
    return ranked.select(group, F.col("rank").cast("int"), "term", "cnt")
