"""Repeated passages by relative Lempel-Ziv parsing against indexed reference blocks.

Content decides where blocks begin: windows of ``window`` words that share
their smallest word 16-gram form a block.  The first document that holds a
block is its reference.  A document is parsed into factors: a block that an
earlier document holds as a whole is copied from there; at the ends of a
repeated passage, where blocks differ, single windows are checked.  Factors
are at least one window long, and every word they cover is a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.words import mix, slices, split_words, window_hashes, window_starts
from lectern.session import run_folder

WINDOW_WORDS = 50
GRAM_WORDS = 16


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` consecutive values."""
    span, out = 1, values
    while 2 * span <= n:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[:len(values) - n + 1], out[n - span:]) if n > span else out


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start within the row, smallest gram and hash of every window."""
    words = split_words(texts)
    starts = window_starts(words.offsets, window)
    if not len(starts):
        return starts, starts, words.hashes[:0], words.hashes[:0]
    grams = window_hashes(words.hashes, GRAM_WORDS)
    rows = words.rows()[starts]
    return (rows, starts - words.offsets[rows], _smallest(grams, window - GRAM_WORDS + 1)[starts],
            window_hashes(words.hashes, window)[starts])


def reference_blocks(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, block, id, start, n): runs of ``n`` windows that share their smallest gram, the anchor.

    ``docs`` has an id and a text column.
    """
    text = docs.columns[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                rows, starts, anchors, hashes = _windows(part.column(1), window)
                if not len(rows):
                    continue
                first = np.flatnonzero((np.diff(anchors, prepend=~anchors[:1]) != 0) | (np.diff(rows, prepend=-1) != 0))
                counts = np.diff(first, append=len(rows))
                # The block's key covers its windows in order.
                place = np.arange(len(rows)) - np.repeat(first, counts)
                keys = mix(np.add.reduceat(mix(hashes + place.astype(np.uint64)), first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[first].view(np.int64)), pa.array(keys.view(np.int64)),
                     part.column(0).cast(pa.int64()).take(pa.array(rows[first])), pa.array(starts[first].astype(np.int32)),
                     pa.array(counts.astype(np.int32))], names=["anchor", "block", "id", "start", "n"])

    return docs.mapInArrow(run, "anchor long, block long, id long, start int, n int")


def anchored_windows(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, window, id, start): windows whose smallest gram is in the row's array ``anchors``.

    ``docs`` has an id, a text and that column.
    """
    text = docs.columns[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(batch.column("anchors").is_valid()), text):
                rows, starts, anchors, hashes = _windows(part.column(1), window)
                lists = part.column("anchors")
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                wanted = mix(lists.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64)
                found = np.flatnonzero(np.isin(mix(anchors) + rows.astype(np.uint64), wanted))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[found].view(np.int64)), pa.array(hashes[found].view(np.int64)),
                     part.column(0).cast(pa.int64()).take(pa.array(rows[found])), pa.array(starts[found].astype(np.int32))],
                    names=["anchor", "window", "id", "start"])

    return docs.mapInArrow(run, "anchor long, window long, id long, start int")


def duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, spans): word ranges, from 0, whose passage also stands in a document of smaller id.

    A span {start, stop} is a run of words that lies in repeated windows of
    ``window`` words.  Documents without one have no row.  Repeats within one
    document don't count.  Null texts have no words.  ``doc_id`` must be unique.

    The first document of every block and window is found with partial minima
    and stored.  Joined back from there, a passage that a third of all documents
    hold is a skewed join, which Spark splits.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def first_documents(df: DataFrame, part: str) -> DataFrame:
        return df.groupBy("anchor", part).agg(F.min("id").alias("reference"), F.max("id").alias("last"))

    texts = docs.select(doc_id, text)
    blocks = reference_blocks(texts, window)
    references = stored(first_documents(blocks, "block"), "blocks")
    shared = references.filter("reference < last").select("anchor", "block", "reference")
    # What is joined back grows with the corpus, so it is never broadcast.
    whole = blocks.join(shared.hint("merge"), ["anchor", "block"]).filter("reference < id").select("id", "start", "n")
    # Different blocks with one anchor can share windows: compare those of their first documents.
    varied = stored(references.groupBy("anchor").agg(F.count("*").alias("blocks")).filter("blocks > 1").select("anchor"), "varied")
    wanted = (references.join(varied.hint("merge"), "anchor").groupBy(F.col("reference").alias(doc_id))
                        .agg(F.collect_set("anchor").alias("anchors")))
    windows = stored(anchored_windows(texts.join(wanted, doc_id, "left"), window), "windows")
    earliest = stored(first_documents(windows, "window").filter("reference < last").select("anchor", "window", "reference"), "earliest")
    single = windows.join(earliest.hint("merge"), ["anchor", "window"]).filter("reference < id").select("id", "start", F.lit(1).alias("n"))
    stop = F.col("start") + F.col("n") + (window - 1)
    found = whole.unionByName(single).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("start", stop.alias("stop")))).alias("spans"))
    return found.select(F.col("id").alias(doc_id), "spans")


def remove_duplicate_passages(docs: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id",
                              text: str = "text") -> DataFrame:
    """Documents without the words of repeated passages, with ``n_words`` and ``n_removed``.

    The words that stay are joined by single spaces.  Every row and other
    column stays; a null text becomes empty.
    """
    new = {"duplicate_spans", "n_words", "n_removed"} & set(docs.columns)
    if new:
        raise ValueError(f"columns exist already: {sorted(new)}")
    spans = duplicate_spans(docs, window, doc_id, text).withColumnRenamed("spans", "duplicate_spans")
    joined = docs.join(spans, doc_id, "left").select(*docs.columns, "duplicate_spans")
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                kept, sizes, removed = [], [], []
                for value, ranges in zip(part.column(text).cast(pa.binary()), part.column("duplicate_spans"), strict=True):
                    words = (value.as_py() or b"").split()
                    sizes.append(len(words))
                    at, left = 0, words
                    if ranges.is_valid:
                        left = []
                        for span in ranges.as_py():
                            left += words[at:span["start"]]
                            at = max(at, span["stop"])
                        left += words[at:]
                    kept.append(b" ".join(left))
                    removed.append(len(words) - len(left))
                columns = part.columns[:-1]
                columns[place] = pa.array(kept, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                                                 names=[*part.schema.names[:-1], "n_words", "n_removed"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(run, schema)
