"""Hidden Markov language model over word classes.

A latent state emits the class of the next word, given by its last three
bytes, and the word follows from its class with its smoothed training
frequency.  Baum-Welch counts of all training texts are summed across
partitions; they have a fixed size.  Word counts are a table that grows with
the corpus and is joined to blocks of documents, never broadcast.

The likelihood of a text is exact: scaled forward steps over segments of
words give one small matrix each, and their product covers the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.words import mix, slices, split_words
from lectern.session import run_folder

STATES = 6
CLASSES = 4096
ROUNDS = 6
SEGMENT = 64
SLICE_BYTES = 1_000_000
BLOCK_BYTES = 4_000_000
SEED = 3
# The end of a text is a token of its own, with a class of its own.
END_CLASS = CLASSES
END_WORD = np.uint64(0x5EED0FE17D0C0DE5)


@dataclass
class Model:
    """``start``: states before the first token; ``steps``: transitions; ``emits``: class by state."""

    start: np.ndarray
    steps: np.ndarray
    emits: np.ndarray


def tokens(texts: pa.Array, hashed: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of each text's lower-case words and its end, and row offsets."""
    words = split_words(texts, True, hashed)
    ends, starts = words.ends, words.starts
    tail = np.zeros(len(ends), dtype=np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(ends - back, starts)
        tail = tail << np.uint64(8) | words.data[at]
    rows = len(words.offsets) - 1
    stops = words.offsets[1:]
    hashes = np.insert(words.hashes, stops, np.full(rows, END_WORD))
    classes = np.insert((mix(tail) % np.uint64(CLASSES)).astype(np.int32), stops, np.full(rows, END_CLASS, np.int32))
    return hashes, classes, words.offsets + np.arange(rows + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, class, n): occurrences of every word hash, summed within each slice of a task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                hashes, classes, _ = tokens(part.column("text"))
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(classes[first]), pa.array(n.astype(np.int64))],
                                                 names=["word", "class", "n"])

    rows = docs.select("text").mapInArrow(run, "word long, class int, n long")
    return rows.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class Segments:
    """Texts cut into runs of ``SEGMENT`` tokens that are worked on side by side, the longest first.

    ``order``: the segment in each place.  ``firsts``: the first segment of each text.  For each step within the
    segments, ``shown`` has the classes and ``seen`` the emissions, states by segments still going on.
    """

    order: np.ndarray
    firsts: np.ndarray
    shown: list[np.ndarray]
    seen: list[np.ndarray]


def _segments(model: Model, classes: np.ndarray, offsets: np.ndarray) -> Segments:
    sizes = np.diff(offsets)
    counts = -(-sizes // SEGMENT)
    first = np.cumsum(counts) - counts
    place = np.arange(len(classes)) - np.repeat(offsets[:-1], sizes)
    table = np.zeros((int(counts.sum()), SEGMENT), dtype=np.int64)
    table[np.repeat(first, sizes) + place // SEGMENT, place % SEGMENT] = classes
    lengths = np.full(len(table), SEGMENT)
    lengths[first + counts - 1] = sizes - (counts - 1) * SEGMENT
    order = np.argsort(-lengths, kind="stable")
    table = np.ascontiguousarray(table[order].T)
    live = np.searchsorted(-lengths[order], -np.arange(SEGMENT), side="left").tolist()
    shown = [row[:n] for row, n in zip(table, live, strict=True)]
    by_class = np.ascontiguousarray(_relative(model.emits)[0].T)
    return Segments(order, np.append(first, len(order)), shown, [np.ascontiguousarray(by_class.take(row, axis=0).T) for row in shown])


def _relative(emits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Emissions relative to their mean over states, and that mean; products of a segment stay within range."""
    usual = emits.mean(axis=0)
    return emits / usual, usual


def _products(model: Model, segments: Segments) -> np.ndarray:
    """For each segment, what every state before it gives every state after it (second to third axis)."""
    states, order = len(model.steps), segments.order
    now = np.repeat(np.eye(states)[:, :, None], len(order), axis=2)
    product = np.empty((len(order), states, states))
    for t, seen in enumerate(segments.seen):
        now = (model.steps.T @ now.reshape(states, -1)).reshape(now.shape)
        now *= seen[:, None]
        live = segments.seen[t + 1].shape[1] if t + 1 < SEGMENT else 0
        if live < now.shape[2]:
            product[order[live:now.shape[2]]] = now[:, :, live:].T
            now = np.ascontiguousarray(now[:, :, :live])
    return product


def _messages(start: np.ndarray, product: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States before each segment given the text so far, how well they explain the text after it, and each text's log probability."""
    counts = np.diff(firsts)
    texts = np.argsort(-counts, kind="stable")
    alive = np.searchsorted(-counts[texts], -np.arange(counts.max(initial=0)), side="left").tolist()
    before, after = np.empty(product.shape[:2]), np.ones(product.shape[:2])
    now, logs = np.tile(start, (len(counts), 1)), np.zeros(len(counts))
    for j, n in enumerate(alive):
        segment = firsts[texts[:n]] + j
        before[segment] = now[:n]
        step = np.einsum("ik,ikl->il", now[:n], product[segment])
        size = step.sum(axis=1)
        now[:n] = step / size[:, None]
        logs[texts[:n]] += np.log(size)
    for j in range(len(alive) - 1, 0, -1):
        segment = firsts[texts[:alive[j]]] + j
        step = np.einsum("ikl,il->ik", product[segment], after[segment])
        after[segment - 1] = step / step.sum(axis=1, keepdims=True)
    return before, after, logs


def expected_counts(model: Model, classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, transitions and emissions of whole texts, by forward and backward steps.

    Segments run side by side; what comes before and after each is known from the segments' products.
    """
    segments, states = _segments(model, classes, offsets), len(model.steps)
    before, after, _ = _messages(model.start, _products(model, segments), segments.firsts)
    ahead, after = [before[segments.order].T], after[segments.order].T
    for seen in segments.seen:
        ahead.append(model.steps.T @ ahead[-1][:, :seen.shape[1]] * seen)
    moves, shares = np.zeros((states, states)), []
    back = np.ones((states, 0))
    for t in range(SEGMENT - 1, -1, -1):
        seen = segments.seen[t]
        back = np.concatenate([back, after[:, back.shape[1]:seen.shape[1]]], axis=1)
        share = ahead[t + 1] * back
        total = share.sum(axis=0)
        shares.append(share / total)
        into = seen * back
        moves += ahead[t][:, :seen.shape[1]] / total @ into.T
        back = model.steps @ into
    opening = (ahead[0] * back)[:, np.isin(segments.order, segments.firsts[:-1])]
    shown = np.concatenate(segments.shown[::-1])
    emitted = [np.bincount(shown, weights=row, minlength=model.emits.shape[1]) for row in np.concatenate(shares, axis=1)]
    return (opening / opening.sum(axis=0)).sum(axis=1), moves * model.steps, np.array(emitted)


def train(docs: DataFrame, class_counts: np.ndarray, rounds: int = ROUNDS, states: int = STATES) -> Model:
    """Baum-Welch over all texts: every round sums the expected counts of all partitions."""
    usual = (class_counts + 1) / (class_counts.sum() + len(class_counts))
    emits = usual * np.exp(np.random.default_rng(SEED).normal(0, 0.5, (states, len(usual))))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states),
                  emits / emits.sum(axis=1, keepdims=True))
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((states, 1 + states + len(usual)))
            for batch in batches:
                for part in slices(batch, size=SLICE_BYTES):
                    _, classes, offsets = tokens(part.column("text"), hashed=False)
                    opening, moves, emitted = expected_counts(shared.value, classes, offsets)
                    total += np.concatenate([opening[:, None], moves, emitted], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(range(states)), pa.array(list(total), pa.list_(pa.float64()))],
                                             names=["state", "counts"])

        rows = docs.select("text").mapInArrow(run, "state long, counts array<double>")
        sums = rows.select("state", F.posexplode("counts").alias("place", "count")).groupBy("state", "place").agg(F.sum("count").alias("n"))
        total = np.zeros((states, 1 + states + len(usual)))
        for row in sums.collect():
            total[row["state"], row["place"]] = row["n"]
        opening, moves, emitted = total[:, 0] + 0.1, total[:, 1:states + 1] + 0.1, total[:, states + 1:] + 10 * usual
        model = Model(opening / opening.sum(), moves / moves.sum(axis=1, keepdims=True),
                      emitted / emitted.sum(axis=1, keepdims=True))
    return model


def log_likelihood(model: Model, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural log probability of each text's class sequence, summed over all state paths."""
    segments = _segments(model, classes, offsets)
    usual = np.add.reduceat(np.log(_relative(model.emits)[1])[classes], offsets[:-1]) if len(offsets) > 1 else np.zeros(0)
    return usual + _messages(model.start, _products(model, segments), segments.firsts)[2]


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts where ``training`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.
    Tokens are lower-case words and one end; a null text is only an end.
    ``base_score`` is the unigram model with one added to every count.
    Without training texts every word is unknown.  ``doc_id`` must be unique.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "word-counts")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), training.alias("training"))
    learnt = texts.filter("training")
    count_words(learnt).write.parquet(folder)
    counts = spark.read.parquet(folder)
    class_tokens, class_words = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        class_tokens[row["class"]], class_words[row["class"]] = row["n"], row["v"]
    n_train, distinct = int(class_tokens.sum()), int(class_words.sum())
    model = train(learnt, class_tokens, rounds)
    shared = spark.sparkContext.broadcast((model, np.log10(class_tokens + class_words + 1)))

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    placed = texts.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(size // BLOCK_BYTES + 1)).alias("block")).repartition("block")

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks).tolist():
                own = batch.filter(pa.array(blocks == block))
                found = np.unique(np.concatenate([np.unique(tokens(part.column("text"))[0]) for part in slices(own, size=SLICE_BYTES)]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block)), pa.array(found.view(np.int64))],
                                                 names=["block", "word"])

    def score(own: pa.Table, known: pa.Table) -> pa.Table:
        model, log_class = shared.value
        words = known.column("word").to_numpy().view(np.uint64)
        order = np.argsort(words)
        words = np.append(words[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        n = np.append(known.column("n").to_numpy()[order], 0)
        out = []
        for batch in own.combine_chunks().to_batches():
            for part in slices(batch, size=SLICE_BYTES):
                hashes, classes, offsets = tokens(part.column("text"))
                at = np.searchsorted(words, hashes)
                count = np.where(words[at] == hashes, n[at], 0)
                starts, sizes = offsets[:-1], np.diff(offsets)
                logs = np.add.reduceat(np.log10(count + 1.0), starts)
                score = log_likelihood(model, classes, offsets) / np.log(10) + logs - np.add.reduceat(log_class[classes], starts)
                out.append(pa.table({"id": part.column("id"), "n_tokens": sizes,
                                     "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                                     "base_score": logs - sizes * np.log10(n_train + distinct + 1), "score": score}))
        return pa.concat_tables(out) if out else none

    kind = pa.int64()
    none = pa.table({"id": pa.array([], kind), "n_tokens": pa.array([], kind), "n_known": pa.array([], kind),
                     "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})
    known = placed.mapInArrow(words_of, "block long, word long").join(counts.select("word", "n"), "word")
    scored = placed.groupBy("block").cogroup(known.select("block", "word", "n").groupBy("block")).applyInArrow(
        score, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"),
                         "base_score", "score")
