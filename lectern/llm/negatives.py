"""Hard negatives by angular triangle filtering.

Every vector is stored with its norm and its angles to a few reference
directions.  Two vectors' angles to one direction bound the angle between them,
so cosine intervals times norms bound a score without touching components.
Only vectors whose bounds reach into a wanted window of scores get an exact
integer inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.ordering import top_n_per_group
from lectern.session import run_folder

SCALE = 256
REFERENCES = 8
# Vectors of each length from which the reference directions are chosen.
REFERENCE_SAMPLE = 256
# Components of the vectors that one task compares, and the most anchors it is given.
SLICE_VALUES = 1 << 19
TASK_ANCHORS = 4096
ANGLE_ERROR = 1e-6
SEED = 13


def spread_directions(vectors: np.ndarray, n: int = REFERENCES) -> np.ndarray:
    """Unit vectors of up to ``n`` rows, each far from those before it."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(n, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def score_bounds(norms: np.ndarray, angles: np.ndarray, norm: float, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each row with one vector, rounding errors allowed for."""
    apart = np.abs(angles - own).max(axis=1) - ANGLE_ERROR
    around = angles + own
    most = np.minimum(around, 2 * np.pi - around).min(axis=1) + ANGLE_ERROR
    size = norms * norm
    error = size * 1e-9 + 1
    return np.cos(np.minimum(most, np.pi)) * size - error, np.cos(np.maximum(apart, 0)) * size + error


def measured_vectors(vectors: DataFrame, anchors: Column, vec_id: str, embedding: str, label: str, scale: int) -> DataFrame:
    """(id, label, anchor, dims, vector, norm, angles) of the rows that take part, stored in a new folder."""
    spark = vectors.sparkSession
    finite = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), anchors.alias("anchor"),
                            F.col(embedding).cast("array<double>").alias("raw"))
                    .filter(F.col("label").isNotNull() & finite)
                    .select("id", "label", "anchor", F.size("raw").alias("dims"), F.transform("raw", lambda x: F.floor(x * scale)).alias("vector")))
    sample = top_n_per_group(whole.filter(F.exists("vector", lambda x: x != 0)), ["dims"], [F.xxhash64("id", F.lit(SEED)), F.col("id")], REFERENCE_SAMPLE)
    known: dict[int, list] = {}
    for row in sample.select("dims", "rank", "vector").collect():
        known.setdefault(row["dims"], []).append((row["rank"], row["vector"]))
    directions = spark.sparkContext.broadcast(
        {dims: spread_directions(np.array([v for _, v in sorted(rows)], dtype=np.float64)) for dims, rows in known.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, sizes = batch.column("vector"), batch.column("dims").to_numpy()
            norms, angles = np.zeros(len(sizes)), np.empty(len(sizes), dtype=object)
            for dims in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == dims)
                own = lists.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), dims).astype(np.float64)
                norms[rows] = np.linalg.norm(own, axis=1)
                units = own / np.maximum(norms[rows], 1)[:, None]
                # A zero vector scores 0 at any angle.
                found = np.arccos(np.clip(units @ directions.value[dims].T, -1, 1)) if dims in directions.value else np.zeros((len(rows), 1))
                angles[rows] = list(found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms), pa.array(angles.tolist(), pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, "norm", "angles"])

    folder = run_folder(spark, "measured")
    whole.mapInArrow(run, "id long, label long, anchor boolean, dims int, vector array<long>, norm double, angles array<double>").write.parquet(folder)
    return spark.read.parquet(folder)


def _compare(measured: DataFrame, anchors: DataFrame, choose: Callable, schema: str) -> DataFrame:
    """Bring every slice of vectors together with every group of anchors of the same length.

    ``choose`` gets the columns of a slice, one anchor, and the bounds of its scores.
    """
    def run(near: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(near) and len(asked):
            near = near.sort_values("id")
            ids, labels, norms = (near[c].to_numpy() for c in ("id", "label", "norm"))
            vectors, angles = (np.stack(near[c].to_numpy()) for c in ("vector", "angles"))
            for anchor in asked.itertuples():
                low, high = score_bounds(norms, angles, anchor.norm, anchor.angles)
                out += choose(anchor, ids, labels, low, high, lambda rows, own=anchor.vector: vectors[rows] @ own)
        return pd.concat(out) if out else pd.DataFrame({field.split()[0]: [] for field in schema.split(", ")})

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    slices = (measured.agg(F.sum("dims")).first()[0] or 0) // SLICE_VALUES + 1
    groups = anchors.count() // TASK_ANCHORS + 1
    left = measured.select(F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"), each(groups).alias("group"), "*")
    right = anchors.select(each(slices).alias("slice"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), "*")
    keys = ["dims", "slice", "group"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, schema)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   most_percent: int = 100, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                   scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components count as ``floor(scale * x)``, scores are inner products of
    these.  The positives of a row where ``anchors`` holds are its best other
    rows of the same label.  A positive's negatives are the best rows of other
    labels that score between ``least_percent`` and ``most_percent`` of it.
    Ties go to the smaller id.  Rows with a null label or vector, or a
    component that is null or not finite, take no part; vectors of different
    length are never compared.  ``vec_id`` must be unique, and inner products
    must fit into 64 bits.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "positives")
    measured = measured_vectors(vectors, anchors, vec_id, embedding, label, scale)
    # Renewed columns, so that the two sides of a comparison can be told apart.
    asked = measured.filter("anchor").select(*[F.col(c).alias(c) for c in measured.columns])

    def same_label(anchor, ids, labels, low, high, score) -> list[pd.DataFrame]:
        rows = np.flatnonzero((labels == anchor.label) & (ids != anchor.id))
        if len(rows) > positives:
            rows = rows[high[rows] >= np.partition(low[rows], -positives)[-positives]]
        scores = score(rows)
        best = _best(ids[rows], scores, positives)
        return [pd.DataFrame({"id": anchor.id, "positive": ids[rows[best]], "score": scores[best]})]

    def other_label(anchor, ids, labels, low, high, score) -> list[pd.DataFrame]:
        wanted = np.zeros(len(ids), dtype=bool)
        for top in anchor.scores:
            wanted |= (100 * high >= least_percent * top) & (100 * low <= most_percent * top)
        rows = np.flatnonzero(wanted & (labels != anchor.label))
        scores, out = score(rows), []
        for positive, top in zip(anchor.positives, anchor.scores, strict=True):
            inside = np.flatnonzero((100 * scores >= least_percent * top) & (100 * scores <= most_percent * top))
            best = inside[_best(ids[rows[inside]], scores[inside], negatives)]
            out.append(pd.DataFrame({"anchor_id": anchor.id, "positive_id": positive, "negative_id": ids[rows[best]],
                                     "positive_score": top, "negative_score": scores[best]}))
        return out

    found = _compare(measured, asked, same_label, "id long, positive long, score long")
    top_n_per_group(found, ["id"], [F.col("score").desc(), F.col("positive")], positives).write.parquet(folder)
    near = spark.read.parquet(folder).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive", "score"))).alias("near"))
    windows = asked.join(near, "id").select("*", F.col("near.positive").alias("positives"), F.col("near.score").alias("scores")).drop("near")
    found = _compare(measured, windows, other_label,
                     "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return top_n_per_group(found, ["anchor_id", "positive_id"], [F.col("negative_score").desc(), F.col("negative_id")], negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
