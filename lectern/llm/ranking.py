"""Ranked lexical search by Block-Max MaxScore over a sharded inverted index.

Runs of documents are shards.  A shard keeps one posting list for each term,
cut into blocks, and beside every block the pairs of term count and document
length that can score highest.  These pairs give a block's exact maximum under
any corpus statistics, so shards stay valid when the corpus grows.

A query adds up its lists from the highest bound down until the rest cannot
lift a document into the result.  From then on no new document is taken up, and
block maxima reject most others before their blocks are unpacked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.words import slices, split_words
from lectern.operators.ordering import top_n_per_group
from lectern.session import run_folder

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
BREAKS = np.ones(256, dtype=bool)
BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

BLOCK = 128
SHARD_BYTES = 8_000_000
# Shards that one task searches, and the most queries it is asked.
TASK_SHARDS = 4
TASK_QUERIES = 4096
# Bits of the filter of wanted terms: a fixed 1 MB for any number of queries.
FILTER_BITS = 1 << 23
BUCKET_BITS = 1 << 15

INDEX = ("shard long, term long, n long, total long, docs binary, counts binary, firsts binary, "
         "peak_starts binary, peak_counts binary, peak_sizes binary")


def query_terms(queries: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item, term, times): how often each term stands in each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), lower=True, breaks=BREAKS)
                yield pa.RecordBatch.from_arrays([part.column("item").take(pa.array(words.rows())), pa.array(words.hashes.view(np.int64))],
                                                 names=["item", "term"])

    named = queries.select(F.col(item_id).cast("long").alias("item"), F.col(text).alias("text"))
    return named.mapInArrow(run, "item long, term long").groupBy("item", "term").agg(F.count("*").alias("times"))


def term_filter(terms: DataFrame) -> np.ndarray:
    """One bit for each hash cell that a term of the column ``term`` falls into."""
    cell = F.pmod("term", F.lit(FILTER_BITS)) + 1
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    packed = terms.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    for row in packed.collect():
        at = (row["bucket"] - 1) * BUCKET_BITS // 8
        bits[at:at + BUCKET_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in the narrowest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=f"u{len(packed) // n}")


def _shard(ids: np.ndarray, texts: pa.Array, wanted: np.ndarray | None) -> list[tuple]:
    """Index rows of one shard: its documents first, with a null term, then a row for each term."""
    words = split_words(texts, lower=True, breaks=BREAKS)
    sizes = np.diff(words.offsets)
    hashes, rows = words.hashes, words.rows()
    if wanted is not None:
        cells = (hashes.view(np.int64) % FILTER_BITS).astype(np.int64)
        chosen = np.flatnonzero(wanted[cells >> 3] >> (cells & 7).astype(np.uint8) & 1)
        hashes, rows = hashes[chosen], rows[chosen]
    shard = int(ids.min())
    out = [(shard, None, int(np.count_nonzero(sizes)), int(sizes.sum()), ids.tobytes(), sizes.astype(np.int64).tobytes(), None, None, None, None)]
    if not len(hashes):
        return out
    order = np.argsort(hashes, kind="stable")
    hashes, rows = hashes[order], rows[order]
    new = np.flatnonzero((np.diff(hashes, prepend=~hashes[:1]) != 0) | (np.diff(rows, prepend=-1) != 0))
    counts = np.diff(new, append=len(hashes))
    hashes, docs = hashes[new], rows[new]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    lengths = np.diff(starts, append=len(hashes))
    place = np.arange(len(hashes)) - np.repeat(starts, lengths)
    heads = np.flatnonzero(place % BLOCK == 0)
    block = np.cumsum(place % BLOCK == 0) - 1
    # In order of length, a posting can be a block's best only with a higher count than all shorter documents.
    by_size = np.lexsort((-counts, sizes[docs], block))
    top = np.maximum.accumulate(block[by_size] * (1 << 40) + counts[by_size])
    peaks = by_size[np.diff(top, prepend=-1) > 0]
    first_peak = np.searchsorted(block[peaks], np.arange(len(heads)))
    first_block = np.searchsorted(heads, np.append(starts, len(hashes)))
    offsets = docs - docs[heads][block]
    ends = np.append(first_peak, len(peaks))
    for i, (low, n) in enumerate(zip(starts.tolist(), lengths.tolist(), strict=True)):
        b, e = first_block[i], first_block[i + 1]
        p, q = ends[b], ends[e]
        out.append((shard, int(hashes[low].view(np.int64)), n, int(counts[low:low + n].sum()), _pack(offsets[low:low + n]), _pack(counts[low:low + n]),
                    docs[heads[b:e]].tobytes(), (first_peak[b:e] - p).tobytes(), counts[peaks[p:q]].tobytes(), sizes[docs[peaks[p:q]]].tobytes()))
    return out


def build_index(docs: DataFrame, wanted: np.ndarray | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Posting lists of all documents by shard and term, as stored in a new folder.

    ``wanted`` (see ``term_filter``) leaves out most terms that no query has;
    document lengths always count every term.  ``doc_id`` must be unique.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "index")
    shared = spark.sparkContext.broadcast(wanted)
    names = [field.split()[0] for field in INDEX.split(", ")]
    types = [pa.int64()] * 4 + [pa.binary()] * 6

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SHARD_BYTES):
                rows = _shard(part.column("id").to_numpy(), part.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, INDEX).write.parquet(folder)
    return spark.read.parquet(folder)


class Postings:
    """One term's list in a shard, unpacked block by block; ``impact`` scores counts and document lengths."""

    def __init__(self, row: dict, sizes: np.ndarray, impact) -> None:
        self.n, self.sizes, self.impact = row["n"], sizes, impact
        self.offsets, self.counts = _unpack(row["docs"], self.n), _unpack(row["counts"], self.n)
        self.firsts, starts, counts, lengths = (np.frombuffer(row[c], np.int64) for c in ("firsts", "peak_starts", "peak_counts", "peak_sizes"))
        self.block_peaks = np.maximum.reduceat(impact(counts, lengths), starts)
        self.peak = int(self.block_peaks.max())

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks and what the term gives them."""
        at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        at = at[at < self.n]
        docs = self.firsts[at // BLOCK] + self.offsets[at]
        return docs, self.impact(self.counts[at].astype(np.int64), self.sizes[docs])

    @cached_property
    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        return self.unpack(np.arange(len(self.firsts)))


def best_documents(lists: list[tuple[int, Postings]], n_docs: int, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that can be among the ``k`` best with at least ``least`` points, and their scores.

    ``lists`` has the weight and the postings of every term of a query.
    """
    lists = sorted(lists, key=lambda x: -x[0] * x[1].peak)
    bounds = np.array([weight * postings.peak for weight, postings in lists], dtype=np.int64)
    rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)
    score = np.zeros(n_docs, dtype=np.int64)
    essential = 0
    while essential < len(lists) and rest[essential] >= least:
        weight, postings = lists[essential]
        docs, impacts = postings.whole
        score[docs] += weight * impacts
        if n_docs >= k:
            least = max(least, int(np.partition(score, -k)[-k]))
        essential += 1
    found = np.flatnonzero(score + rest[essential] >= least)
    for i in range(essential, len(lists)):
        weight, postings = lists[i]
        block = np.searchsorted(postings.firsts, found, side="right") - 1
        peak = np.where(block >= 0, postings.block_peaks[block], 0)
        live = score[found] + weight * peak + rest[i + 1] >= least
        found, block = found[live], block[live]
        docs, impacts = postings.unpack(np.unique(block[block >= 0]))
        if len(docs):
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            score[found] += np.where(docs[at] == found, weight * impacts[at], 0)
        if len(found) >= k:
            least = max(least, int(np.partition(score[found], -k)[-k]))
    found = found[score[found] >= least]
    return found, score[found]


def search(index: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """(item, rank, id, score): the ``k`` best documents of every query, equal scores by smaller id.

    ``terms`` comes from ``query_terms``.  Scores are whole numbers: a term's
    weight, from the share of documents that hold it, times its saturated count,
    which documents longer than the mean need more of (BM25 with k1 = 2, b = 0.75).
    Documents that share no term with a query are not returned for it.
    """
    shards = index.filter("term is null").agg(F.count("*").alias("shards"), F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    n_docs, n_terms = shards["n"] or 0, shards["total"] or 0
    groups = shards["shards"] // TASK_SHARDS + 1
    blocks = terms.agg(F.count_distinct("item")).first()[0] // TASK_QUERIES + 1

    def impact(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * counts // (1000 * counts + 8 * (25 + 75 * sizes * n_docs // n_terms))

    def run(lists: pa.Table, asked: pa.Table) -> pa.Table:
        if not (len(lists) and len(asked)):
            return pa.table({c: pa.array([], pa.int64()) for c in ("item", "id", "score")})
        asked = asked.sort_by("item")
        items, hashes, weights = (asked.column(c).to_numpy() for c in ("item", "term", "weight"))
        starts = np.flatnonzero(np.diff(items, prepend=items[:1] - 1))
        queries = list(zip(items[starts].tolist(), np.split(hashes, starts[1:]), np.split(weights, starts[1:]), strict=True))
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _, _ in queries}
        lists = lists.sort_by([("shard", "ascending"), ("term", "ascending")])
        numbers = lists.column("shard").to_numpy()
        for shard in np.unique(numbers).tolist():
            rows = lists.slice(int(np.searchsorted(numbers, shard)), int(np.count_nonzero(numbers == shard))).to_pylist()
            ids, sizes = (np.frombuffer(rows[-1][c], np.int64) for c in ("docs", "counts"))
            postings = {row["term"]: Postings(row, sizes, impact) for row in rows[:-1]}
            for item, own, weight in queries:
                known = [(w, postings[t]) for t, w in zip(own.tolist(), weight.tolist(), strict=True) if t in postings]
                # The worst of k results so far is a bound for the next shard.
                old = best[item]
                docs, score = best_documents(known, len(ids), k, int(old[1][-1]) if len(old[1]) == k else 1)
                docs, score = np.append(old[0], ids[docs]), np.append(old[1], score)
                order = np.lexsort((docs, -score))[:k]
                best[item] = docs[order], score[order]
        found = [(np.full(len(docs), item), docs, score) for item, (docs, score) in best.items()]
        return pa.table(dict(zip(("item", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    known = index.filter("term is not null").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))) * F.col("times")
    weighted = terms.join(known, "term").select("item", "term", weight.alias("weight")).filter("weight > 0")
    left = index.select(F.pmod(F.xxhash64("shard"), F.lit(groups)).alias("group"), each(blocks).alias("block"), "*")
    right = weighted.select(each(groups).alias("group"), F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"), "*")
    found = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(run, "item long, id long, score long")
    return top_n_per_group(found, ["item"], [F.col("score").desc(), F.col("id")], k).select("item", "rank", "id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", query: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): index all documents for the terms of some queries, then search.

    Rows of ``queries`` with one id are one query.  Null and empty texts have no terms.
    """
    terms = query_terms(queries, item_id, query)
    folder = run_folder(docs.sparkSession, "query-terms")
    terms.write.parquet(folder)
    terms = docs.sparkSession.read.parquet(folder)
    found = search(build_index(docs, term_filter(terms), doc_id, text), terms, k)
    return found.select(F.col("item").alias(item_id), "rank", F.col("id").alias(doc_id), "score")
