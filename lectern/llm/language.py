"""Language identification by averaged hashed subword embeddings and a linear softmax.

Byte 2- to 4-grams are hashed to embeddings; their mean goes through one
linear layer.  The model is fitted in numpy by stochastic gradient descent on a
bounded sample of labelled documents, ``SAMPLE_PER_LANGUAGE`` for each language.
A part of the sample sets the temperature of the probabilities and the limits
of rejection.

A softmax is as sure of a foreign language as of a learnt one.  So a text is also
measured against how often the predicted language uses each subword: one whose
subwords are much rarer than those of usual texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.words import LOWER, SPACE, slices

SAMPLE_PER_LANGUAGE = 1000
BUCKETS = 1 << 15
DIMENSIONS = 16
EPOCHS = 8
RATE = 4.0
SEED = 5
UNKNOWN = "und"
# A text is foreign if its subwords surprise this much more than those of 99 of 100 known texts, and what short texts
# are allowed on top, divided by the root of their subwords.
FOREIGN = 1.1
SHORT = 6.0


@dataclass
class Model:
    """``table``: every subword's contribution to each language's logit, then how rare it is in each language.

    Predictions with a lower score than ``reject_below`` are rejected, and texts that surprise by more than ``reject_above``.
    """

    languages: list[str]
    table: np.ndarray
    reject_below: float
    reject_above: float


def subwords(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets of the byte 2- to 4-grams of each text, letter case and kind of white space aside."""
    for row, value in enumerate(pc.fill_null(texts, "").cast(pa.binary())):
        data = np.frombuffer(b" " + value.as_py() + b" ", dtype=np.uint8)
        data = np.where(SPACE[data], np.uint8(32), LOWER[data]).astype(np.uint32)
        grams, found = data, []
        for n in (1, 2, 3):
            grams = grams[:-1] << np.uint32(8) | data[n:]
            found.append((grams * np.uint32(2654435769) + np.uint32(n * 0x3C6EF372)) >> np.uint32(17))
        yield row, np.concatenate(found)


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """(lang, buckets, shares): subword frequencies of up to ``per_language`` texts of each language.

    ``docs`` has the columns id, text and lang.  The choice is by hash of the id.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id", F.lit(SEED)), "id")
    chosen = (docs.filter("lang is not null and text is not null").select("id", "lang")
                  .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language).select("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for _, found in subwords(batch.column("text")):
                own, n = np.unique(found, return_counts=True)
                buckets.append(own.astype(np.uint32).tobytes())
                shares.append((n / len(found)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), pa.array(buckets, pa.binary()),
                                              pa.array(shares, pa.binary())], names=["id", "lang", "buckets", "shares"])

    # At most a few thousand ids, so they are sent to every task.
    return docs.join(F.broadcast(chosen), "id", "left_semi").select("id", "lang", "text").mapInArrow(
        run, "id long, lang string, buckets binary, shares binary")


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from the columns text and lang of ``docs``; without labels the model knows no language and rejects nothing."""
    rows = sorted(labelled_sample(docs, per_language).collect(), key=lambda row: row["id"])
    languages = sorted({row["lang"] for row in rows})
    if not rows:
        return Model([], np.zeros((BUCKETS, 0), np.float32), 0.0, np.inf)
    rng = np.random.default_rng(SEED)
    order = rng.permutation(len(rows))
    samples = [(np.frombuffer(rows[i]["buckets"], np.uint32), np.frombuffer(rows[i]["shares"], np.float32),
                languages.index(rows[i]["lang"])) for i in order]
    held = samples[:len(samples) // 5]
    learnt = samples[len(held):]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, (DIMENSIONS, len(languages))).astype(np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(learnt)):
            buckets, shares, label = learnt[i]
            mean = shares @ embeddings[buckets]
            error = -_softmax(mean @ layer)
            error[label] += 1
            embeddings[buckets] += rate * 10 * shares[:, None] * (layer @ error)
            layer += rate * 0.05 * np.outer(mean, error)
    table = embeddings @ layer
    usage = np.full((len(languages), BUCKETS), 1e-3 / BUCKETS)
    for buckets, shares, label in learnt:
        usage[label, buckets] += shares
    rarity = -np.log(usage / usage.sum(axis=1, keepdims=True)).T
    held = held or learnt
    logits = np.array([shares @ table[buckets] for buckets, shares, _ in held])
    labels = np.array([label for _, _, label in held])
    loss, sharpness = min((-np.log(_softmax(logits * s)[np.arange(len(held)), labels] + 1e-12).mean(), s)
                          for s in np.geomspace(0.1, 10, 41))
    chances = _softmax(logits * sharpness)
    right = chances.max(axis=1)[chances.argmax(axis=1) == labels]
    # The rarest subword of a text stands for one of its subwords, so its share gives their number.
    surprise = [shares @ rarity[buckets, label] - SHORT * np.sqrt(shares.min()) for buckets, shares, label in held]
    return Model(languages, np.concatenate([table * sharpness, rarity], axis=1).astype(np.float32), float(min([0.5, *right * 0.9])),
                 float(np.quantile(surprise, 0.99) * FOREIGN))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def identify_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add lang_pred, score and rejected to every row.

    A null text or one without a letter is ``und`` with score 0 and rejected;
    any other gets a learnt language, rejected if its score is too low or its
    subwords are foreign to that language.  A model without languages calls
    every text ``und`` and rejects none.  The new columns must not exist.
    """
    new = {"lang_pred", "score", "rejected"} & set(docs.columns)
    if new:
        raise ValueError(f"columns exist already: {sorted(new)}")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            for part in slices(batch, text):
                known = len(model.languages)
                best, score, surprise = np.full(part.num_rows, known), np.zeros(part.num_rows), np.zeros(part.num_rows)
                lettered = pc.fill_null(pc.match_substring_regex(part.column(text), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                if known:
                    for row, buckets in subwords(part.column(text)):
                        if lettered[row]:
                            counts = np.bincount(buckets, minlength=BUCKETS).astype(np.float32)
                            sums = counts @ model.table / len(buckets)
                            chances = _softmax(sums[:known])
                            best[row] = chances.argmax()
                            score[row] = chances[best[row]]
                            surprise[row] = sums[known + best[row]] - SHORT / np.sqrt(len(buckets))
                rejected = (score < model.reject_below) | (surprise > model.reject_above) | ((best == known) & (known > 0))
                yield pa.RecordBatch.from_arrays([*part.columns, names.take(pa.array(best)), pa.array(score), pa.array(rejected)],
                                                 names=[*part.schema.names, "lang_pred", "score", "rejected"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                                              T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())]))


def learn_and_identify(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> DataFrame:
    """Fit on the documents where ``training`` holds, then identify every document."""
    labelled = docs.filter(training).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    return identify_language(docs, fit(labelled), text)
