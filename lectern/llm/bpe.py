"""Byte-level BPE encoding and decoding with a rank queue over merge ranks.

Pending merges wait in buckets, one per merge rank, that hold positions of a
linked list of symbols.  A two-level bitmap marks the ranks with a bucket, so
the next merge is found by two find-first-set steps; entries whose pair has
changed since are skipped.  A pre-token of n bytes takes about n log n steps,
however long it is.

Token ids travel as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lectern.llm.words import slices

# Contractions, letters, digits, other signs, white space: the pattern that the rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHORT_PIECE = 64
KEPT_PIECES = 250_000
BATCH_BYTES = 4_000_000
STOP = -1 << 20
WORD_SHIFT = 8
WORD_MASK = (1 << WORD_SHIFT) - 1


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Codec(dict):
    """Encoder and decoder for one set of ranks.

    The dict numbers the short pre-tokens seen so far; ``flat`` and ``offsets``
    hold their ids.  New ones are merged together, many at a time.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {(ranks[token[:i]] << 32) + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pair_keys = np.array([*sorted(pairs), np.iinfo(np.int64).max], dtype=np.int64)
        self.pair_ranks = np.array([*(pairs[key] for key in sorted(pairs)), -1], dtype=np.int32)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self.flat = np.zeros(0, dtype="<u4")
        self.offsets = np.zeros(1, dtype=np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.fresh.append(piece)
        return number

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two tokens form together; -1 where there is none."""
        keys = (left.astype(np.int64) << 32) + right
        found = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], np.int32(-1))

    def learn(self) -> None:
        """Merge all new pre-tokens at once.

        Their bytes form one linked list with a stop between pre-tokens.  Each
        step takes the lowest pending rank and merges its leftmost position in
        every pre-token, so each of them sees the order it would see alone.
        """
        if not self.fresh:
            return
        pieces = [piece.encode("utf-8", "surrogatepass") for piece in self.fresh]
        self.fresh = []
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", dtype=np.uint8)
        stops = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        owner = np.repeat(np.arange(len(stops), dtype=np.int32), np.diff(stops, append=len(data)))
        tokens = self.byte_ids[data]
        tokens[stops] = STOP
        following = np.arange(1, len(data) + 1, dtype=np.int32)
        before = following - 2
        pending = np.append(self.pair_rank(tokens[:-1], tokens[1:]), np.int32(-1))
        # A pre-token that is a token itself needs no merging.
        whole = np.array([self.ranks.get(piece, -1) for piece in pieces], dtype=np.int64)
        done = np.flatnonzero(whole >= 0)
        pending[np.isin(owner, done)] = -1
        tokens[stops[done] + 1] = whole[done]
        following[stops[done] + 1] = stops[done + 1]

        order = np.flatnonzero(pending >= 0).astype(np.int32)
        order = order[np.argsort(pending[order], kind="stable")]
        heads, firsts = np.unique(pending[order], return_index=True)
        waiting = dict(zip(heads.tolist(), np.split(order, firsts[1:]), strict=True)) if len(heads) else {}
        arrived: dict[int, list[int]] = {}
        words: dict[int, int] = {}
        summary = 0
        for rank in waiting:
            words[rank >> WORD_SHIFT] = words.get(rank >> WORD_SHIFT, 0) | 1 << (rank & WORD_MASK)
            summary |= 1 << (rank >> WORD_SHIFT)
        while summary:
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            rank = (word << WORD_SHIFT) + (bits & -bits).bit_length() - 1
            at = waiting.pop(rank, None)
            if rank in arrived:
                late = np.array(arrived.pop(rank), dtype=np.int32)
                at = np.unique(late if at is None else np.concatenate([at, late]))
            at = at[pending[at] == rank]
            if len(at) > 1:
                first = np.diff(owner[at], prepend=-1) != 0
                if not first.all():
                    waiting[rank] = at[~first]
                    at = at[first]
            if rank not in waiting:
                words[word] = bits = bits & bits - 1
                if not bits:
                    summary &= summary - 1
            if not len(at):
                continue
            gone = following[at]
            after = following[gone]
            following[at] = after
            before[after] = at
            tokens[at] = rank
            pending[gone] = -1
            left = before[at]
            ranks = self.pair_rank(np.concatenate([tokens[left], tokens[at]]),
                                   np.concatenate([tokens[at], tokens[after]]))
            changed = np.concatenate([left, at])
            pending[changed] = ranks
            live = np.flatnonzero(ranks >= 0)
            for new, position in zip(ranks[live].tolist(), changed[live].tolist(), strict=True):
                if new in arrived:
                    arrived[new].append(position)
                else:
                    arrived[new] = [position]
                    word = new >> WORD_SHIFT
                    words[word] = words.get(word, 0) | 1 << (new & WORD_MASK)
                    summary |= 1 << word

        # What the list still reaches are the ids.
        alive = np.zeros(len(data) + 1, dtype=bool)
        position = stops[:-1] + 1
        while len(position := position[tokens[position] != STOP]):
            alive[position] = True
            position = following[position]
        kept = np.flatnonzero(alive)
        counts = np.bincount(owner[kept], minlength=len(pieces))[:len(pieces)]
        self.flat = np.concatenate([self.flat, tokens[kept].astype("<u4")])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(counts)])

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; null gives none."""
        if len(self) > KEPT_PIECES:
            self.forget()
        found, long = [], {}
        for row, text in enumerate(texts):
            pieces = self.split(text) if text else []
            if pieces and len(max(pieces, key=len)) > SHORT_PIECE:
                long[row] = {k: self.encode_piece(piece.encode("utf-8", "surrogatepass"))
                             for k, piece in enumerate(pieces) if len(piece) > SHORT_PIECE}
                pieces = ["" if k in long[row] else piece for k, piece in enumerate(pieces)]
            found.append(np.fromiter(map(self.__getitem__, pieces), np.int32, len(pieces)))
        self.learn()
        out = []
        for row, numbers in enumerate(found):
            starts = self.offsets[numbers]
            counts = self.offsets[numbers + 1] - starts
            ends = np.cumsum(counts)
            ids = self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)]
            if row in long:
                ids = np.insert(ids, np.repeat(ends[list(long[row])], [len(x) for x in long[row].values()]),
                                [i for x in long[row].values() for i in x])
            out.append(ids.tobytes())
        return out

    def decode_all(self, packed: list[bytes | None]) -> list[bytes]:
        """Bytes that each row's packed ids stand for; null gives none."""
        return [b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))
                for ids in packed]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: always merge the pair of lowest rank, leftmost first."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        following = list(range(1, n + 2))
        before = list(range(-1, n + 1))
        pending = [ranks.get(piece[i:i + 2]) for i in range(n - 1)] + [None, None]
        buckets: dict[int, list[int]] = {}
        words: dict[int, int] = {}
        summary = 0
        arrived = [(rank, i) for i, rank in enumerate(pending) if rank is not None]
        while True:
            for rank, i in arrived:
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    word = rank >> WORD_SHIFT
                    words[word] = words.get(word, 0) | 1 << (rank & WORD_MASK)
                    summary |= 1 << word
            if not summary:
                break
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            rank = (word << WORD_SHIFT) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[word] = bits = bits & bits - 1
                if not bits:
                    summary &= summary - 1
            arrived = []
            if pending[i] != rank:
                continue
            gone = following[i]
            after = following[i] = following[gone]
            before[after] = i
            pending[gone] = pending[i] = None
            if after < n:
                rank = pending[i] = ranks.get(piece[i:following[after]])
                if rank is not None:
                    arrived.append((rank, i))
            left = before[i]
            if left >= 0:
                rank = pending[left] = ranks.get(piece[left:after])
                if rank is not None:
                    arrived.append((rank, left))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:following[i]]])
            i = following[i]
        return out


@lru_cache(maxsize=2)
def codec_of(content: bytes, pattern: str) -> Codec:
    """One codec for each rank file in a Python worker, so that its cache outlives a task."""
    return Codec(parse_ranks(content), pattern)


def _add_column(df: DataFrame, out: str, source: str, method: str, ranks: bytes, pattern: str) -> DataFrame:
    if out in df.columns:
        raise ValueError(f"column {out} exists already")
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(codec_of(shared.value, pattern), method)
        for batch in batches:
            for part in slices(batch, source, BATCH_BYTES):
                values = pa.array(apply(part.column(source).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, out])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, T.BinaryType())]))


def read_ranks(path: str) -> bytes:
    """Content of a rank file on the machine that plans the job; it holds one line a token."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", out: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the packed token ids of each whole text; a null or empty text gets no ids.

    Every row and every other column stays.  ``out`` must be a new name.
    """
    return _add_column(docs, out, text, "encode_all", ranks, pattern)


def decode_tokens(tokens: DataFrame, ranks: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null gives none."""
    return _add_column(tokens, out, ids, "decode_all", ranks, SPLIT_PATTERN)
