"""Mix sources to target weights from fixed-length blocks of words.

The documents of a source, laid end to end, are cut into blocks of equal
length.  Every output shard gets a multinomial draw of each source's slots;
a slot's number passes through a pseudorandom permutation of the source's
blocks, and blocks are joined by index.  A source's short last block ends every
pass over it, and its last slot is cut, so that a source of any size gives as
many words as its target, rounded and at least one.  All draws depend on the seed alone,
so a rerun or a recomputed task gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.binding import bind
from lectern.llm.names import free_name
from lectern.operators.ordering import assign_positions
from lectern.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 20
STRETCHES = 4096


@dataclass
class Mix:
    """``documents``: id, size, source, source_size, target.  ``spans``: the words that fill each slot."""

    documents: DataFrame
    spans: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """(source_no, source, source_size, target) from (source, size) rows.

    Sources in code point order, null last, get the weights in turn and share
    the total size.  A target stops at ``repeats`` times its source's size and
    the excess goes to the others by weight, until no target is above.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = assign_positions(totals, [F.col("source").asc_nulls_last()], "source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    folder = run_folder(spark, "sources")
    ranked.withColumn("weight", weight).write.parquet(folder)
    ranked = spark.read.parquet(folder)
    most = F.col("source_size") * repeats
    share, full = 0.0, -1
    while True:
        capped = most <= F.col("weight") * share
        state = ranked.agg(F.count_if(capped).alias("n"), F.sum("source_size").alias("total"),
                           F.sum(F.when(capped, most)).alias("fixed"),
                           F.sum(F.when(~capped, F.col("weight"))).alias("open")).first()
        if state["n"] == full or not state["open"]:
            break
        full, share = state["n"], (state["total"] - (state["fixed"] or 0)) / state["open"]
    target = F.least(most.cast("double"), F.col("weight") * F.lit(float(share)))
    return ranked.select("source_no", "source", "source_size", target.alias("target"))


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)``: a Feistel network that walks on until it is in range."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng([SEED, key]).integers(1, 1 << 62, size=4, dtype=np.uint64)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            spread = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ (spread >> np.uint64(40)) & mask
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of a source's slots each shard gets, and the number of the first."""
    for frame in frames:
        for row in frame.itertuples():
            shards = int(row.shards)
            drawn = np.random.default_rng([SEED, 1, row.source_no]).multinomial(row.slots, np.full(shards, 1 / shards))
            yield pd.DataFrame({"source_no": row.source_no, "blocks": row.blocks, "slots": row.slots, "cut": row.cut,
                                "shard": np.arange(shards), "first": np.cumsum(drawn) - drawn, "n": drawn})[drawn > 0]


def _fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The block of every slot and the words it takes; one full pass over a source ends before the next begins."""
    for frame in frames:
        for row in frame.itertuples():
            slot = np.arange(row.first, row.first + row.n)
            passes = slot // row.blocks
            block = slot % row.blocks
            for p in np.unique(passes):
                own = (passes == p) & (block < row.blocks - 1)
                block[own] = permute(block[own], row.blocks - 1, row.source_no * 64 + int(p))
            yield pd.DataFrame({"source_no": row.source_no, "shard": row.shard, "slot": slot, "repeat": passes,
                                "block": block, "room": np.where(slot == row.slots - 1, row.cut, np.iinfo(np.int64).max)})


def mix_sources(docs: DataFrame, size: Column | None = None, doc_id: str = "doc_id", source: str = "source",
                text: str = "text", block_words: int = BLOCK_WORDS) -> Mix:
    """Plan a mix of all documents' words by source weights.

    ``spans`` has one row for each stretch of a document in a slot: shard,
    source_no, slot, repeat, doc_id, first_word (from 0), n_words.  A null text
    has no words; null is a source of its own.  No word is taken more than
    ``MAX_REPEATS`` times.  ``doc_id`` must be unique.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mix")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long") if size is None else size
    docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size")).write.parquet(folder)
    sizes = spark.read.parquet(folder)
    targets = source_targets(sizes)
    documents = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", sizes["source"], "source_no", "source_size", "target")

    # Word offsets within a source: sums by stretch of documents first, then within each stretch.
    stretch = F.pmod(F.xxhash64("doc_id"), F.lit(STRETCHES))
    laid = documents.filter("size > 0").withColumn("stretch", stretch)
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = (laid.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
                 .select("source_no", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("source_no", "stretch").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = laid.join(bases.hint("merge"), ["source_no", "stretch"]).select("source_no", "doc_id", "size", start.alias("start"))
    block = F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    low = F.greatest(F.col("block") * block_words, F.col("start"))
    high = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    pieces = placed.withColumn("block", block).select(
        "source_no", "block", "doc_id", (low - F.col("start")).alias("first_word"), (high - low).alias("n_words"),
        (low - F.col("block") * block_words).alias("at"))

    words = F.greatest(F.round("target").cast("long"), F.lit(1))
    quotas = targets.filter("source_size > 0").select(
        "source_no", "source_size", F.ceil(F.col("source_size") / block_words).alias("blocks"), words.alias("words")).selectExpr(
        "source_no", "blocks", f"words div source_size * blocks + ceil(words % source_size / {block_words}) as slots",
        f"if(words % source_size = 0, {block_words}, (words % source_size - 1) % {block_words} + 1) as cut")
    shards = quotas.agg(F.ceil(F.sum("slots") / SHARD_BLOCKS).alias("n")).first()["n"] or 1
    dealt = quotas.withColumn("shards", F.lit(int(shards))).mapInPandas(
        _deal, "source_no long, blocks long, slots long, cut long, shard long, first long, n long")
    # These rows are few and small but make many slots each, so the number of partitions is given.
    slots = dealt.repartition(int(shards), "source_no", "shard").mapInPandas(
        _fill, "source_no long, shard long, slot long, repeat long, block long, room long")
    # Both sides grow with the corpus, however small their columns compress.
    spans = slots.join(pieces.hint("merge"), ["source_no", "block"]).filter("at < room").select(
        "shard", "source_no", "slot", "repeat", "doc_id", "first_word", F.least("n_words", F.col("room") - F.col("at")).alias("n_words"))
    return Mix(documents, spans)


def mixed_documents(docs: DataFrame, mix: Mix, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The words that a mix takes, as rows of ``docs``: one row for each document and repeat.

    A document that a repeat takes whole keeps its text as it is; of another,
    the taken words stay, joined by spaces.
    """
    taken_id, whole, spans = (free_name(docs, name) for name in ("taken_id", "whole", "taken_spans"))
    taken = mix.spans.groupBy("doc_id", "repeat").agg(
        F.sum("n_words").alias("taken_words"), F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("taken_spans"))
    taken = taken.join(mix.documents.select("doc_id", "size"), "doc_id").select(
        F.col("doc_id").alias(taken_id), (F.col("taken_words") == F.col("size")).alias(whole), F.col("taken_spans").alias(spans))
    # A long text has many spans, so its words are found once for all of them.
    parts = bind(F.regexp_extract_all(text, F.lit(WORD), 0), lambda words: F.transform(spans, lambda s: F.array_join(
        F.slice(words, (s["first_word"] + 1).cast("int"), s["n_words"].cast("int")), " ")))
    joined = docs.join(taken, docs[doc_id] == taken[taken_id])
    new = F.when(F.col(whole), docs[text]).otherwise(F.array_join(parts, " "))
    return joined.select(*[new.alias(c) if c == text else docs[c] for c in docs.columns])
