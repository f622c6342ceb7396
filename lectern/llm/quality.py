"""Text quality by positive-unlabelled learning (Kiryo and others 2017).

A linear model learns from trusted good texts and from unlabelled ones, good
and bad alike.  With the share of good texts among all, the class prior, the
risk on bad texts follows from both samples.  That estimate cannot truly be
negative; where a step finds it so, the model goes back instead of fitting noise.

Features are independent of the language: shares of pairs of neighbouring kinds
of characters, and how much the words of a text repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.words import slices, split_words

# Texts that the model is fitted on: trusted ones, and unlabelled ones.
TRUSTED_SAMPLE = 4000
UNLABELLED_SAMPLE = 8000
EPOCHS = 30
BATCH = 512
RATE = 0.02
DECAY = 1e-4
SEED = 12
SLICE_BYTES = 1_000_000

# Kinds of bytes; all others, letters beyond ASCII among them, are kind 0.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\v\f\r", b".,", b"!?",
         b"'\"-", b":;", b"()[]{}", b"<>/\\=", b"#$%&*+@^_`|~", bytes([*range(9), *range(14, 32), 127])]
KIND = np.zeros(256, dtype=np.int64)
for number, members in enumerate(KINDS, 1):
    KIND[list(members)] = number
PAIRS = (len(KINDS) + 1) ** 2


@dataclass
class Model:
    """A weight for each feature and an offset; features are taken as they are."""

    weights: np.ndarray
    offset: float


def features(texts: pa.Array) -> np.ndarray:
    """One row for each text; null counts as empty."""
    words = split_words(texts)
    n = len(words.offsets) - 1
    # Every text ends with a newline of its own.
    sizes = np.array([len(value.as_py() or b"") + 1 for value in texts.cast(pa.binary())], dtype=np.int64)
    rows, kinds = np.repeat(np.arange(n), sizes), KIND[words.data]
    inside = rows[1:] == rows[:-1]
    pairs = np.bincount((rows[1:] * PAIRS + kinds[:-1] * (len(KINDS) + 1) + kinds[1:])[inside], minlength=n * PAIRS).reshape(n, PAIRS)

    counts, owner = np.diff(words.offsets), words.rows()
    order = np.lexsort((words.hashes, owner))
    hashes, sorted_owner = words.hashes[order], owner[order]
    first = np.flatnonzero((np.diff(hashes, prepend=~hashes[:1]) != 0) | (np.diff(sorted_owner, prepend=-1) != 0))
    most = np.zeros(n)
    np.maximum.at(most, sorted_owner[first], np.diff(first, append=len(hashes)))
    distinct = np.bincount(sorted_owner[first], minlength=n)
    again = np.bincount(owner[1:][(words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    letters = np.bincount(owner, weights=words.ends - words.starts, minlength=n)
    shares = np.stack([distinct, most, again, letters], axis=1) / np.maximum(counts, 1)[:, None]
    shares[:, 3] = np.log1p(shares[:, 3])
    return np.concatenate([np.sqrt(pairs / np.maximum(sizes - 1, 1)[:, None]), shares, np.log1p(counts)[:, None] / 10], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_unbiased(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative unbiased logistic risk over the rows of two feature tables."""
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    trusted, unlabelled = (trusted - mean) / spread, (unlabelled - mean) / spread
    rng = np.random.default_rng(SEED)
    weights, slope, square, step = np.zeros(trusted.shape[1] + 1), 0.0, 0.0, 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(unlabelled))
        for at in range(0, len(order), BATCH):
            mixed, good = unlabelled[order[at:at + BATCH]], trusted[rng.integers(0, len(trusted), BATCH)]
            z_mixed, z_good = mixed @ weights[:-1] + weights[-1], good @ weights[:-1] + weights[-1]
            bad_risk = np.logaddexp(0, z_mixed).mean() - prior * np.logaddexp(0, z_good).mean()
            by_mixed, by_good = _sigmoid(z_mixed) / len(mixed), -prior * _sigmoid(z_good) / len(good)
            if bad_risk < 0:
                by_mixed, by_good = -by_mixed, -by_good
            else:
                by_good = by_good - prior * _sigmoid(-z_good) / len(good)
            gradient = np.append(mixed.T @ by_mixed + good.T @ by_good + DECAY * weights[:-1], by_mixed.sum() + by_good.sum())
            # Adam.
            step += 1
            slope, square = 0.9 * slope + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
            weights -= RATE * slope / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Model(weights[:-1] / spread, float(weights[-1] - (weights[:-1] * mean / spread).sum()))


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  trusted_sample: int = TRUSTED_SAMPLE, unlabelled_sample: int = UNLABELLED_SAMPLE) -> Model | None:
    """Fit on the texts of ``docs``, of which those labelled 1 in ``labels`` are trusted; None without a trusted text.

    Other labels only count towards the class prior, the share of 1 among
    labelled documents.  Both samples are chosen by hash of the id, so a rerun
    fits the same model.  ``doc_id`` must be unique in both tables.
    """
    ids = docs.select(F.col(doc_id).alias("id"))
    marked = ids.join(labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label")).filter("label is not null"), "id")
    prior = marked.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
    if not prior:
        return None
    order = F.xxhash64("id", F.lit(SEED)), "id"
    chosen = (marked.filter("label = 1").select("id").orderBy(*order).limit(trusted_sample).withColumn("trusted", F.lit(True))
              .union(ids.orderBy(*order).limit(unlabelled_sample).withColumn("trusted", F.lit(False))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("trusted"), pa.array(
                    [row.tobytes() for row in features(part.column("text"))], pa.binary())], names=["id", "trusted", "features"])

    # The samples have a fixed size, so their ids go to every task.
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = sorted(texts.select(F.col("id").cast("long"), "trusted", "text").mapInArrow(run, "id long, trusted boolean, features binary").collect())
    trusted, unlabelled = (np.stack([np.frombuffer(row["features"], np.float32) for row in rows if row["trusted"] == side]) for side in (True, False))
    return fit_unbiased(trusted, unlabelled, prior)


def score_quality(docs: DataFrame, model: Model | None, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a text is good to every row; null counts as an empty text.

    Without a model every score is 0.5.  The new column must not exist.
    """
    if score in docs.columns:
        raise ValueError(f"column exists already: {score}")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                found = np.full(part.num_rows, 0.5) if model is None else _sigmoid(features(part.column(text)) @ model.weights + model.offset)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())], names=[*part.schema.names, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))
