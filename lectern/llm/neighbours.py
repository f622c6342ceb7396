"""Nearest neighbours by cosine with randomly rotated one-bit codes (Gao and Long 2024).

A unit vector is rotated at random and kept as the signs of its components,
packed to bits, with one correction scalar.  Codes give an unbiased estimate
of an inner product and a bound on its error.  Only vectors whose upper bound
reaches the k-th best lower bound are compared in full, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.ordering import top_n_per_group

# Standard errors that the bound allows for; a neighbour beyond it is missed about once in 10,000 times.
ERRORS = 4.0
SLICE_ROWS = 8192
QUERY_ROWS = 8192
SEED = 11


@cache
def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([SEED, dimensions]).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of each rotated vector, and the inner product of code and unit vector."""
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector")
        sizes = lists.value_lengths().to_numpy()
        codes, factors = np.empty(len(sizes), dtype=object), np.zeros(len(sizes))
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            vectors = lists.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)
            packed, factors[rows] = encode(vectors)
            codes[rows] = [row.tobytes() for row in packed]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(factors)],
                                         names=[*batch.schema.names, "code", "factor"])


def estimate(codes: np.ndarray, factors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines, queries by vectors, and the error bound of each vector."""
    dimensions = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    turned = (queries / np.linalg.norm(queries, axis=1, keepdims=True) @ rotation(dimensions)).astype(np.float32)
    guess = turned @ signs.T / (np.sqrt(dimensions) * factors).astype(np.float32)
    bound = ERRORS * np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors / np.sqrt(max(dimensions - 1, 1))
    return guess, bound + 1e-5


def nearest(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors of every row where ``queries`` holds.

    Ties go to the smaller id.  Vectors that are null, empty, zero or hold a
    null or non-finite component take no part; only vectors of equal length
    are compared.  Every slice of vectors meets every slice of queries once,
    and sends on ``k`` rows a query.  ``vec_id`` must be unique.
    """
    def compare(near: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(near) and len(asked):
            near = near.sort_values("id")
            ids, base = near["id"].to_numpy(), np.stack(near["vector"].to_numpy())
            codes = np.frombuffer(b"".join(near["code"]), dtype=np.uint8).reshape(len(near), -1)
            factors, norms = near["factor"].to_numpy(), np.sqrt((base * base).sum(axis=1))
            for at in range(0, len(asked), 128):
                numbers = asked["id"].to_numpy()[at:at + 128]
                query = np.stack(asked["vector"].to_numpy()[at:at + 128])
                guess, bound = estimate(codes, factors, query)
                low = guess - bound
                own = numbers[:, None] == ids
                low[own] = -np.inf
                least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(query), -np.inf)
                chosen = (guess + bound >= least[:, None]) & ~own
                for i, row in enumerate(chosen):
                    rows = np.flatnonzero(row)
                    score = (base[rows] * query[i]).sum(axis=1) / (norms[rows] * np.sqrt((query[i] * query[i]).sum()))
                    best = np.argsort(-score, kind="stable")[:k]
                    out.append(pd.DataFrame({"query_id": numbers[i], "vec_id": ids[rows[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"),
                             queries.alias("asked"))
                     .filter(finite & F.exists("vector", lambda x: x != 0)))
    counts = usable.agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).first()
    slices, groups = counts["n"] // SLICE_ROWS + 1, counts["asked"] // QUERY_ROWS + 1
    sliced = F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice")
    grouped = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")
    dims = F.size("vector").alias("dims")
    coded = usable.select("id", "vector").mapInArrow(_codes, "id long, vector array<double>, code binary, factor double")
    left = coded.select(dims, sliced, each(groups).alias("group"), "*")
    right = usable.filter("asked").select(dims, each(slices).alias("slice"),
                                          grouped, "id", "vector")
    keys = ["dims", "slice", "group"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    return top_n_per_group(found, ["query_id"], [F.col("score").desc(), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")
