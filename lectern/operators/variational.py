"""Online variational Bayes for many LDA models at once (Hoffman, Blei and Bach 2010).

Models that differ in priors or seed read the same documents.  Models of one
topic count are therefore fitted in groups: each pass sends a group's topics
to the tasks, which fit the documents' mixtures in batches, and the tasks'
sums of topic weights are added up on the executors.  Steps and settings are
those of MLlib's online optimizer with every document in every pass, and the
result is stored as MLlib stores a model, so that MLlib loads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import MatrixUDT, VectorUDT
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lectern.session import run_folder

# Mean change of a document's mixture below which it counts as settled.
SETTLED = 1e-3
# Rounds after which only plain steps are taken.
EXTRAPOLATED = 200
# Tokens of a document up to which single precision tells small changes of its mixture from rounding.
SINGLE_TOKENS = 2000
# Least share and weight in single precision: below any that matters, and their product is not rounded to zero.
FLOOR = 1e-18
GAMMA_SHAPE = 100.0
# Topics fitted together, and topic weights that a group has on the driver, if it has more than one model.
GROUP_TOPICS = 80
GROUP_WEIGHTS = 1_000_000
# Topic weights of a batch of documents.
BATCH_WEIGHTS = 400_000
MODEL = T.StructType([
    T.StructField("vocabSize", T.IntegerType()), T.StructField("topicsMatrix", MatrixUDT()),
    T.StructField("docConcentration", VectorUDT()), T.StructField("topicConcentration", T.DoubleType()),
    T.StructField("gammaShape", T.DoubleType())])


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for x > 0: the asymptotic series at x + 6, taken back six steps."""
    t = x * (x + 5)
    back = (2 * x + 5) * (1 / t + 1 / (t + 4) + 1 / (t + 6))
    y = x + 6
    z = 1 / (y * y)
    return y * np.exp(-0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - back)


def fit_mixtures(weights: np.ndarray, alphas: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Topic shares and the counts' ratios to their expectation, for many documents.

    ``weights`` is (documents, terms, topics), ``counts`` (documents, terms)
    with zeros as padding.  Two steps at a time foretell where a mixture goes
    (squared extrapolation, Varadhan and Roland 2008), which saves most steps;
    a document has settled when a plain step hardly moves it.  Steps are taken
    in single precision where that is enough, which halves the memory they read.
    """
    def ratios(shares, w, c):
        return c / ((shares[:, None, :] @ w)[:, 0] + 1e-100)

    def step(gamma):
        shares = exp_digamma(gamma)
        if w.dtype == np.float32:
            shares = np.maximum(shares, FLOOR).astype(np.float32)
        return a + shares * (w @ ratios(shares, w, c)[:, :, None])[:, :, 0]

    settled = np.empty(alphas.shape)
    by_topic, sizes = weights.swapaxes(1, 2), counts.sum(axis=1)
    rows, w, c, a = np.arange(len(counts)), by_topic, counts, alphas
    if sizes.max() <= SINGLE_TOKENS:
        w, c = np.maximum(by_topic, FLOOR, dtype=np.float32, order="C", casting="same_kind"), counts.astype(np.float32)
    gamma, rounds = np.ones(alphas.shape), 0
    while len(rows):
        one = step(gamma)
        settled[rows] = one
        first = one - gamma
        moving = np.abs(first).sum(axis=1) >= SETTLED * first.shape[1]
        if 4 * np.count_nonzero(moving) <= 3 * len(rows):
            rows, w, c, a, gamma, one, first = (x[moving] for x in (rows, w, c, a, gamma, one, first))
        if rounds == EXTRAPOLATED:
            w, c = by_topic[rows], counts[rows]
        two = step(one)
        bend = two - one - first
        rounds += 1
        # Plain steps always settle, so they finish what the longer ones don't.
        far = np.sqrt((first * first).sum(axis=1) / ((bend * bend).sum(axis=1) + 1e-300)) if rounds < EXTRAPOLATED else np.ones(len(rows))
        far = np.maximum(far, 1)[:, None]
        # No topic gets more than all tokens.
        gamma = np.clip(gamma + 2 * far * first + far * far * bend, a, a + sizes[rows, None])
    shares = exp_digamma(settled)
    return shares, ratios(shares, by_topic, counts)


def topic_sums(features: pa.StructArray, topics: np.ndarray, alphas: np.ndarray, sums: np.ndarray) -> None:
    """Add what the documents say about every topic to ``sums``; it and ``topics`` are (models, terms, topics)."""
    ids, values = features.field("indices"), features.field("values")
    offsets = ids.offsets.to_numpy()
    ids, values = ids.values.to_numpy(), values.values.to_numpy()
    models, _, k = topics.shape
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    while len(order):
        # The longest documents left, as many as fit with the padding.
        n = max(1, BATCH_WEIGHTS // (models * k * int(sizes[order[-1]])))
        order, batch = order[:-n], order[-n:]
        width = np.arange(sizes[batch].max())
        inside = width < sizes[batch][:, None]
        places = np.where(inside, offsets[batch][:, None] + width, 0)
        terms, counts = ids[places], np.where(inside, values[places], 0.0)
        weights = topics[:, terms].reshape(-1, len(width), k)
        shares, ratios = fit_mixtures(weights, np.repeat(alphas, len(batch), axis=0), np.tile(counts, (models, 1)))
        shares, ratios = shares.reshape(models, len(batch), 1, k), ratios.reshape(models, len(batch), -1, 1)
        for doc, size in enumerate(sizes[batch]):
            sums[:, terms[doc, :size]] += ratios[:, doc, :size] * shares[:, doc]


def _one_pass(docs: DataFrame, topics: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """Sums of all documents for every model of a group, (models, terms, topics)."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((topics, alphas))
    shape = topics.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            topic_sums(batch.column("features"), *shared.value, sums)
        yield packed(range(shape[0]), sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for model, sums in zip(batch.column("model").to_pylist(), batch.column("sums"), strict=True):
                total[model] = total.get(model, 0) + np.frombuffer(sums.as_buffer())
        if total:
            yield packed(total, total.values())

    def packed(models, sums) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(models), pa.int32()), pa.array([s.tobytes() for s in sums], pa.binary())],
                                          names=["model", "sums"])

    schema = "model int, sums binary"
    found = docs.mapInArrow(count, schema).repartition("model").mapInArrow(add, schema).collect()
    shared.destroy()
    sums = np.zeros(shape)
    for row in found:
        sums[row["model"]] = np.frombuffer(row["sums"]).reshape(shape[1:])
    return sums


def _fit_group(docs: DataFrame, settings: list[LDA], size: int) -> np.ndarray:
    """Topics of models with one topic count, (models, terms, topics)."""
    first = settings[0]
    alphas = np.array([s.getDocConcentration() for s in settings])
    eta = np.array([s.getTopicConcentration() for s in settings])[:, None, None]
    fitted = np.array([np.random.default_rng(s.getSeed()).gamma(GAMMA_SHAPE, 1 / GAMMA_SHAPE, (size, s.getK())) for s in settings])
    for step in range(1, first.getMaxIter() + 1):
        topics = exp_digamma(fitted) / exp_digamma(fitted.sum(axis=1, keepdims=True))
        rate = (first.getLearningOffset() + step) ** -first.getLearningDecay()
        fitted = (1 - rate) * fitted + rate * (eta + topics * _one_pass(docs, topics, alphas))
    return fitted


def save_fitted(spark: SparkSession, settings: LDA, topics: np.ndarray, path: str) -> None:
    """Store the topics, (terms, topics), as an MLlib ``LocalLDAModel``."""
    size, k = topics.shape
    matrix = {"type": 1, "numRows": size, "numCols": k, "colPtrs": None, "rowIndices": None, "values": topics.T.ravel(), "isTransposed": False}
    alphas = {"type": 1, "size": None, "indices": None, "values": settings.getDocConcentration()}
    kinds = [pa.int32(), pa.struct([("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", pa.list_(pa.int32())),
                                    ("rowIndices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_())]),
             pa.struct([("type", pa.int8()), ("size", pa.int32()), ("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))]),
             pa.float64(), pa.float64()]
    row = [size, matrix, alphas, settings.getTopicConcentration(), GAMMA_SHAPE]
    # Written as plain fields and read back as the matrix and the vector that they are.
    folder = run_folder(spark, "topics")
    spark.createDataFrame(pa.table([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], names=MODEL.names)).write.parquet(folder)
    spark.read.schema(MODEL).parquet(folder).write.mode("overwrite").parquet(f"{path}/data")
    DefaultParamsWriter.saveMetadata(settings, path, spark, {"class": "org.apache.spark.ml.clustering.LocalLDAModel"})


def fit_models(vectors: DataFrame, settings: list[LDA], paths: list[str], n_terms: int, parallelism: int) -> list[list[list[int]]]:
    """Fit a model for each of ``settings`` and store it under its path; returns each topic's ``n_terms`` heaviest terms.

    ``vectors`` holds sparse count vectors in ``features`` and should be
    stored.  Models fitted together have the same number of passes and rate.
    """
    spark = vectors.sparkSession
    docs = vectors.select("features").coalesce(spark.sparkContext.defaultParallelism)
    size = vectors.select("features").first()["features"].size
    groups: list[list[int]] = []
    for place in sorted(range(len(settings)), key=lambda i: -settings[i].getK()):
        k = settings[place].getK()
        room = max(1, min(GROUP_TOPICS, GROUP_WEIGHTS // size) // k)
        if groups and len(groups[-1]) < room and settings[groups[-1][0]].getK() == k:
            groups[-1].append(place)
        else:
            groups.append([place])

    def fit(group: list[int]) -> list[tuple[int, list[list[int]]]]:
        found = []
        for place, topics in zip(group, _fit_group(docs, [settings[i] for i in group], size), strict=True):
            save_fitted(spark, settings[place], topics, paths[place])
            found.append((place, np.argsort(-topics, axis=0, kind="stable")[:n_terms].T.tolist()))
        return found

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        heaviest = dict(row for rows in pool.map(fit, groups) for row in rows)
    return [heaviest[i] for i in range(len(settings))]
