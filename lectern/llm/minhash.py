"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

Each document is a weighted set of five-word shingles.  Improved consistent
weighted sampling (Ioffe 2010) draws samples that agree between two documents
with a probability equal to their weighted Jaccard similarity.  Bands of
samples bring candidates together, and the weighted Jaccard similarity of the
whole texts decides.  One document stands for many at first; then all documents
of a band that are still in different classes are compared with each other.

A shingle's weight is its count times 1 + log(N / df) to base N: one that every
document has weighs half as much as one that is unique.  Document frequencies
of all documents are summed in a table of fixed size, ``DF_CELLS``.  What other
shingles usually add to a cell is taken off, so weights stay alike as a corpus
grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.components import connected_components
from lectern.llm.words import mix, slices, split_words, window_hashes
from lectern.session import run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 12
BAND_ROWS = 4
DF_CELLS = 1 << 20
DF_BLOCK = 1 << 12
# Share of equal samples from which a pair is compared in full, and from which one document stands for another.
COMPARED = 0.5
CLOSE = 0.75
# Text of a band's rows that one task compares with as much other text.
BLOCK_BYTES = 8_000_000
SEED = 7


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes with their counts, and row offsets.

    A text of fewer than five words is one shingle of all its words.
    """
    words = split_words(texts, lower=True)
    values = window_hashes(words.hashes, SHINGLE_WORDS) if len(words.hashes) >= SHINGLE_WORDS else words.hashes[:0]
    found, counts, offsets = [], [], [0]
    for low, high in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        if high - low >= SHINGLE_WORDS:
            own, n = np.unique(values[low:high - SHINGLE_WORDS + 1], return_counts=True)
        else:
            own = window_hashes(words.hashes[low:high], high - low) if high > low else values[:0]
            n = np.ones(len(own), dtype=np.int64)
        found.append(own)
        counts.append(n)
        offsets.append(offsets[-1] + len(own))
    return np.concatenate([values[:0], *found]), np.concatenate([np.zeros(0, np.int64), *counts]), np.array(offsets)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Estimated document frequencies by hash cell; the table has ``DF_CELLS`` entries at any corpus size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DF_CELLS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                found, _, _ = shingles(part.column("text"))
                total += np.bincount((found % np.uint64(DF_CELLS)).astype(np.int64), minlength=DF_CELLS)
        yield blocks(total.reshape(-1, DF_BLOCK))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(packed, dtype=np.int64)
        if total:
            yield blocks(np.array(list(total.values())), list(total))

    def blocks(rows: np.ndarray, numbers: list[int] | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(range(len(rows)) if numbers is None else numbers, pa.int32()),
                                           pa.array([row.tobytes() for row in rows], pa.binary())], names=["block", "counts"])

    table = np.zeros(DF_CELLS, dtype=np.int64)
    for row in (docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block")
                    .mapInArrow(add, "block int, counts binary").collect()):
        table[row["block"] * DF_BLOCK:(row["block"] + 1) * DF_BLOCK] = np.frombuffer(row["counts"], dtype=np.int64)
    # Most cells hold rare shingles only, so their median is what a shingle shares its cell with; less than the usual
    # spread above it tells nothing.
    low, usual = np.quantile(table, (0.16, 0.5)).astype(np.int64)
    return np.where(table - usual > usual - low, table - usual, 1)


@cache
def _gamma() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2."""
    x = np.concatenate([np.linspace(0, 1, 20_000, endpoint=False), np.linspace(1, 40, 200_000)])
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


@cache
def _seeds(n: int) -> np.ndarray:
    return np.random.default_rng(SEED).integers(1, 1 << 63, size=(n, 2), dtype=np.uint64) | np.uint64(1)


def weighted_samples(found: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """``n`` consistent weighted samples, as 32-bit keys, of each non-empty row."""
    gamma, log_gamma = _gamma(), np.log(_gamma())
    starts = offsets[:-1][np.diff(offsets) > 0]
    logs = np.log(weights).astype(np.float32)
    out = np.empty((len(starts), n), dtype=np.uint32)
    for j, (plus, times) in enumerate(_seeds(n)):
        x = (found + plus) * times
        x ^= x >> np.uint64(32)
        x *= np.uint64(0x94D049BB133111EB)
        r = gamma[x >> np.uint64(48)]
        beta = ((x >> np.uint64(8)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2 ** -24)
        t = np.floor(logs / r + beta)
        cost = np.exp(log_gamma[(x >> np.uint64(32)) & np.uint64(0xFFFF)] - r * (t - beta + 1))
        name = (x ^ t.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF)
        # Positive floats sort as their bits do, so one minimum finds the cheapest shingle and its name.
        out[:, j] = np.minimum.reduceat(cost.view(np.uint32).astype(np.uint64) << np.uint64(32) | name, starts)
    return out


def _weights(found: np.ndarray, counts: np.ndarray, frequencies: np.ndarray, n_docs: int) -> np.ndarray:
    df = np.minimum(frequencies[(found % np.uint64(DF_CELLS)).astype(np.int64)], n_docs)
    return counts * (1 + np.log(n_docs / df) / np.log(max(n_docs, 2)))


def sample_documents(docs: DataFrame, frequencies, n_docs: int) -> DataFrame:
    """(id, size, copy_a, copy_b, samples, bands) of each document with words.

    ``size`` is in bytes.  Equal word sequences have equal copy keys.  ``samples`` holds a byte of every sample, to estimate similarity.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1_000_000):
                found, counts, offsets = shingles(part.column("text"))
                if not len(found):
                    continue
                samples = weighted_samples(found, _weights(found, counts, frequencies.value, n_docs), offsets, BANDS * BAND_ROWS)
                words = split_words(part.column("text"), lower=True)
                rows = np.flatnonzero(np.diff(words.offsets))
                starts = words.offsets[rows]
                place = np.arange(len(words.hashes)) - np.repeat(starts, np.diff(words.offsets)[rows])
                ordered = mix(words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)),
                     pc.binary_length(part.column("text")).take(pa.array(rows)).cast(pa.int64()), pa.array(np.add.reduceat(ordered, starts).view(np.int64)),
                     pa.array(np.add.reduceat(mix(ordered), starts).view(np.int64)),
                     pa.array([row.tobytes() for row in samples.astype(np.uint8)], pa.binary()),
                     pa.array(list(band_keys(samples).view(np.int64)), pa.list_(pa.int64()))],
                    names=["id", "size", "copy_a", "copy_b", "samples", "bands"])

    return docs.mapInArrow(run, "id long, size long, copy_a long, copy_b long, samples binary, bands array<long>")


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A 64-bit key of each band of each row of samples."""
    keys = np.empty((len(samples), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        keys[:, band] = band + 1
        for column in samples[:, band * BAND_ROWS:(band + 1) * BAND_ROWS].astype(np.uint64).T:
            keys[:, band] = mix(keys[:, band] * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


LINKED = ["band", "id", "samples", "other"]


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the documents of a band with those that stand for it so far.

    Rows come sorted by band.  A row close to an earlier one is linked to it
    and goes no further (``samples`` is null); others stand for the band too.
    Links have the document that stands as ``id`` and whether it is close in
    place of the band.
    """
    band, ids, kept = None, np.zeros(0, np.int64), np.zeros((0, BANDS * BAND_ROWS), np.uint8)
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, new = batch.column("band").to_numpy(), batch.column("id").to_numpy()
        packed = batch.column("samples")
        samples = np.frombuffer(b"".join(packed.to_pylist()), dtype=np.uint8).reshape(len(keys), -1)
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if keys[0] > -1 else keys[0] + 1))
        ends = np.append(starts[1:], len(keys))
        stands = np.ones(len(keys), dtype=bool)
        pairs: list[list[np.ndarray]] = []
        for low, high in zip(starts.tolist(), ends.tolist(), strict=True):
            known = band == keys[low]
            if high - low == 1 and not known:
                continue
            rest = np.arange(low, high)
            for leader, sample in zip(ids, kept, strict=True) if known else ():
                rest = _compare(leader, sample, rest, new, samples, stands, pairs)
            own = []
            while len(rest):
                own.append(rest[0])
                rest = _compare(new[rest[0]], samples[rest[0]], rest[1:], new, samples, stands, pairs)
            if high == len(keys):
                ids = np.concatenate([ids[:len(ids) * known], new[own]])
                kept = np.concatenate([kept[:len(kept) * known], samples[own]])
                band = keys[low]
        if band != keys[-1]:
            band, ids, kept = keys[-1], new[-1:], samples[-1:]
        yield pa.RecordBatch.from_arrays(
            [batch.column("band"), batch.column("id"), pc.if_else(pa.array(stands), packed, pa.scalar(None, pa.binary())),
             pa.nulls(len(keys), pa.int64())], names=LINKED)
        if pairs:
            one, other, close = map(np.concatenate, zip(*pairs, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(close.astype(np.int64)), pa.array(one), pa.nulls(len(one), pa.binary()), pa.array(other)], names=LINKED)


def _compare(leader, sample, rest, ids, samples, stands, pairs) -> np.ndarray:
    """Note the pairs worth comparing in full; the rows that ``leader`` doesn't stand for."""
    equal = (samples[rest] == sample).mean(axis=1)
    worth = equal >= COMPARED
    pairs.append([np.full(np.count_nonzero(worth), leader), ids[rest[worth]], equal[worth] >= CLOSE])
    stands[rest[equal >= CLOSE]] = False
    return rest[equal < CLOSE]


def candidate_pairs(samples: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of documents and those that stand for their bands, if they look alike.

    Bands are thinned inside every input partition first, so a band that very
    many documents share reaches its task as a few rows from each partition.
    A document is paired with the first that is close to it and the first that
    looks less alike; ``links_across`` finds what this leaves apart.  Two
    documents alone in a band are always a pair, however their samples look.
    """
    spark = samples.sparkSession
    folder = run_folder(spark, "bands")
    schema = "band long, id long, samples binary, other long"
    # The same order in every band, so that mostly one document stands for a class of copies in all of them.
    order = "band", F.xxhash64("id"), "id"
    rows = samples.select(F.explode("bands").alias("band"), "id", "samples")
    rows.sortWithinPartitions(*order).mapInArrow(_link, schema).filter(
        "samples is not null or other is not null").write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    far = (near.filter("samples is not null").select("band", "id", "samples").repartition("band")
               .sortWithinPartitions(*order).mapInArrow(_link, schema))
    met = near.unionByName(far).filter("other is not null and other <> id")
    pairs = met.groupBy("other", "band").agg(F.min_by("id", F.struct(F.xxhash64("id"), "id")).alias("id"))
    alone = rows.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n")).filter("n = 2")
    pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).unionByName(
        alone.select("a", "b")).distinct().write.parquet(f"{folder}/pairs")
    return spark.read.parquet(f"{folder}/pairs")


def similar_pairs(pairs: DataFrame, docs: DataFrame, frequencies, n_docs: int, similarity: float) -> DataFrame:
    """The pairs whose texts have at least the given weighted Jaccard similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                one, two = ((found, _weights(found, counts, frequencies.value, n_docs), offsets)
                            for found, counts, offsets in (shingles(part.column("text_a")), shingles(part.column("text_b"))))
                good = np.zeros(part.num_rows, dtype=bool)
                for i in range(part.num_rows):
                    (f, v), (g, w) = ((x[0][x[2][i]:x[2][i + 1]], x[1][x[2][i]:x[2][i + 1]]) for x in (one, two))
                    _, at, to = np.intersect1d(f, g, assume_unique=True, return_indices=True)
                    shared = np.minimum(v[at], w[to]).sum()
                    good[i] = shared >= similarity * (v.sum() + w.sum() - shared) - 1e-9
                yield part.select(["a", "b"]).filter(pa.array(good))

    texts = docs.select("id", "text").repartition("id")
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _joining(pairs: np.ndarray) -> list[int]:
    """Places of the pairs that join what earlier pairs left apart: enough for the same components."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    kept = []
    for place, (a, b) in enumerate(pairs.T.tolist()):
        a, b = root(a), root(b)
        if a != b:
            parent[b] = a
            kept.append(place)
    return kept


def links_across(copies: DataFrame, components: DataFrame, docs: DataFrame, frequencies, n_docs: int,
                 similarity: float) -> DataFrame:
    """Pairs (a, b) of classes that hold similar documents; all documents of a band in different classes are compared on their whole texts.

    The rows outside a band's largest class meet all rows of the band, in
    blocks, so a band of any size is spread over tasks.  A block sends on fewer
    pairs than it has classes.
    """
    def compare(rows: pa.Table) -> pa.Table:
        classes, placing = (rows.column(name).to_numpy() for name in ("class", "placing"))
        found, counts, offsets = shingles(rows.column("text").combine_chunks())
        weights = _weights(found, counts, frequencies.value, n_docs)
        totals = np.add.reduceat(weights, offsets[:-1])
        distinct, cells = np.unique(found, return_inverse=True)
        others = np.flatnonzero(~placing)
        kept = np.repeat(~placing, np.diff(offsets))
        other_cells, other_weights = cells[kept], weights[kept]
        starts = np.cumsum(np.diff(offsets)[others]) - np.diff(offsets)[others]
        one, two, own = [classes[:0]], [classes[:0]], np.zeros(len(distinct))
        for row in np.flatnonzero(placing) if len(others) else ():
            span = slice(offsets[row], offsets[row + 1])
            own[cells[span]] = weights[span]
            shared = np.add.reduceat(np.minimum(own[other_cells], other_weights), starts)
            own[cells[span]] = 0
            good = others[(shared >= similarity * (totals[row] + totals[others] - shared) - 1e-9) & (classes[others] != classes[row])]
            linked = np.unique(classes[good])
            one.append(np.full(len(linked), classes[row]))
            two.append(linked)
        one, two = np.concatenate(one), np.concatenate(two)
        pairs = np.unique(np.stack([np.minimum(one, two), np.maximum(one, two)]), axis=1)
        a, b = pairs[:, _joining(pairs)]
        return pa.table({"a": a, "b": b})

    def numbers(n: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), n - 1)

    placed = copies.select("id", "size", "bands").join(components, "id", "left").select(
        F.explode("bands").alias("band"), "id", "size", F.coalesce("component", "id").alias("class"))
    sizes = placed.groupBy("band", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size")).groupBy("band").agg(
        F.max_by("class", F.struct("size", "class")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("classes"),
        F.sum("size").alias("size"), F.max("size").alias("most"))
    # Two rows alone in a band have been compared already.
    mixed = sizes.filter("classes > 1 and n > 2").select(
        "band", "main", F.ceil(F.col("size") / BLOCK_BYTES).alias("wide"), F.ceil((F.col("size") - F.col("most")) / BLOCK_BYTES).alias("high"))
    x, y = F.pmod(F.xxhash64("id"), "wide"), F.pmod(F.xxhash64("id"), "high")
    met = F.transform(numbers(F.col("high")), lambda i: F.struct(F.lit(False).alias("placing"), x.alias("x"), i.alias("y")))
    meets = F.transform(numbers(F.col("wide")), lambda i: F.struct(F.lit(True).alias("placing"), i.alias("x"), y.alias("y")))
    dealt = placed.join(mixed, "band").withColumn("cell", F.explode(F.when(F.col("class") == F.col("main"), met).otherwise(F.concat(met, meets))))
    rows = dealt.select("band", "cell.*", "id", "class").join(docs.select("id", "text"), "id")
    return rows.groupBy("band", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, class_id, kept) for every document.

    Documents linked by chains of similar pairs form a class, named by its
    smallest id; that document is kept.  Equal word sequences, letter case
    aside, are always one class.  A text without words, null included, is a
    class of its own.  ``doc_id`` must be unique.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "minhash")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    n_docs = max(1, texts.count())
    frequencies = spark.sparkContext.broadcast(document_frequencies(texts))
    sample_documents(texts, frequencies, n_docs).write.parquet(f"{folder}/samples")
    sampled = spark.read.parquet(f"{folder}/samples")
    sampled.groupBy("copy_a", "copy_b").agg(F.min("id").alias("first"), F.min_by(F.struct("size", "samples", "bands"), "id").alias("own")).select(
        F.col("first").alias("id"), "copy_a", "copy_b", "own.*").write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    similar_pairs(candidate_pairs(copies), texts, frequencies, n_docs, similarity).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    across = links_across(copies, connected_components(links), texts, frequencies, n_docs, similarity)
    components = connected_components(links.unionByName(across))
    firsts = sampled.select("id", "copy_a", "copy_b").join(copies.select("copy_a", "copy_b", F.col("id").alias("first")), ["copy_a", "copy_b"])
    classes = firsts.join(components.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("class_id"))
    found = texts.select("id").join(classes, "id", "left").select("id", F.coalesce("class_id", "id").alias("class_id"))
    return found.select(F.col("id").alias(doc_id), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))
