"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the vocabulary's pattern. A piece that is itself a
vocabulary entry is found by a minimal perfect hash over all entries; any
other piece starts as single bytes, and a heap yields the adjacent pair of
lowest rank to merge next, over parts linked by their positions. Long pieces
thus cost O(n log n). Pieces are encoded once per task and remembered in a
cache of bounded size.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.texts import CACHED_WORDS, extended, offsets_of, ragged, slices, text_values
from ledgerlens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file: words, contractions,
#: numbers, other signs and white space. Words, the most frequent, come first.
SPLIT_PATTERN = r""" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
_MASK = (1 << 64) - 1


def _slot(digest: int, displacement: int, size: int) -> int:
    return (((digest ^ displacement * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 & _MASK) >> 20) % size


class PerfectHash:
    """Minimal perfect hash of byte strings to their ranks: every key has a
    slot of its own among exactly ``len(ranks)`` slots. Keys are dealt to
    buckets, and each bucket stores the displacement that places its keys."""

    def __init__(self, ranks: dict[bytes, int]):
        size = len(ranks)
        self.keys: list[bytes | None] = [None] * size
        self.ranks = array("i", [-1]) * size
        self.displacements = array("q", [0]) * max(1, size // 2)
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in self.displacements]
        for key in ranks:
            digest = xxhash.xxh3_64_intdigest(key)
            buckets[digest % len(buckets)].append((digest, key))
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            bucket = buckets[b]
            if len(bucket) < 2:
                break
            displacement = 1
            while True:
                slots = {_slot(digest, displacement, size) for digest, _ in bucket}
                if len(slots) == len(bucket) and all(self.keys[s] is None for s in slots):
                    break
                displacement += 1
            self.displacements[b] = displacement
            for digest, key in bucket:
                self._put(_slot(digest, displacement, size), key, ranks[key])
        free = (s for s in range(size) if self.keys[s] is None)
        for b, bucket in enumerate(buckets):
            if len(bucket) == 1:  # its only key gets a free slot, kept as a negative number
                slot = next(free)
                self.displacements[b] = -slot - 1
                self._put(slot, bucket[0][1], ranks[bucket[0][1]])

    def _put(self, slot: int, key: bytes, rank: int) -> None:
        self.keys[slot] = key
        self.ranks[slot] = rank

    def get(self, key: bytes) -> int:
        """The key's rank, or -1."""
        if not self.keys:
            return -1
        digest = xxhash.xxh3_64_intdigest(key)
        displacement = self.displacements[digest % len(self.displacements)]
        slot = -displacement - 1 if displacement < 0 else _slot(digest, displacement, len(self.keys))
        return self.ranks[slot] if self.keys[slot] == key else -1


class Vocabulary:
    """A rank table with its perfect hash. Every single byte must have a rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.encoder: Encoder | None = None
        self.whole = PerfectHash(ranks)
        self.pairs: list[int | None] = [None] * 65536  # ranks of two bytes
        for key, rank in ranks.items():
            if len(key) == 2:
                self.pairs[key[0] << 8 | key[1]] = rank

    def encode_piece(self, piece: bytes) -> list[int]:
        rank = self.whole.get(piece)
        return [rank] if rank >= 0 else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merge adjacent parts, lowest rank first, then leftmost."""
        size, rank_of, pairs = len(piece), self.ranks.get, self.pairs
        end = list(range(1, size + 1))  # of the part that starts here; 0 once it is merged
        before = list(range(-1, size))  # start of the part before the one that starts here
        heap = []
        for i, (a, b) in enumerate(zip(piece, piece[1:])):
            rank = pairs[a << 8 | b]
            if rank is not None:
                heap.append((rank, i, i + 2))
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = end[start]
            if not middle or middle >= size or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[start], end[middle] = stop, 0
            if stop < size:
                before[stop] = start
                rank = rank_of(piece[start : end[stop]])
                if rank is not None:
                    heappush(heap, (rank, start, end[stop]))
            left = before[start]
            if left >= 0:
                rank = rank_of(piece[left:stop])
                if rank is not None:
                    heappush(heap, (rank, left, stop))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[piece[start : end[start]]])
            start = end[start]
        return ids


class _Pieces(dict):
    """Numbers of the pieces seen by a task; their ids lie one after the other."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.ids, self.lengths = vocabulary, array("i"), array("i")

    def __missing__(self, piece: str) -> int:
        ids = self.vocabulary.encode_piece(piece.encode())
        self.ids.extend(ids)
        self.lengths.append(len(ids))
        number = self[piece] = len(self.lengths) - 1
        return number


class Encoder:
    """Encodes lists of texts. A worker process keeps its encoder, so that
    later tasks find the pieces that earlier ones have met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.pieces = vocabulary, _Pieces(vocabulary)
        self.split = regex.compile(vocabulary.pattern).findall

    @staticmethod
    def of(vocabulary: Vocabulary) -> Encoder:
        if vocabulary.encoder is None:
            vocabulary.encoder = Encoder(vocabulary)
        return vocabulary.encoder

    def encode(self, texts: list[str], with_ids: bool = True) -> tuple[np.ndarray | None, np.ndarray]:
        """The ids of all texts in order, and each text's number of ids."""
        if len(self.pieces) > CACHED_WORDS:
            self.pieces = _Pieces(self.vocabulary)
        numbers = []
        for text in texts:
            found = self.split(text)
            numbers.append(np.fromiter(map(self.pieces.__getitem__, found), np.int32, len(found)))
        lengths = np.array(self.pieces.lengths, np.int64)
        counts = np.array([lengths[n].sum() for n in numbers], np.int64)
        if not with_ids:
            return None, counts
        every = np.concatenate(numbers) if numbers else np.empty(0, np.int32)
        starts = offsets_of(lengths)
        return np.array(self.pieces.ids, np.int32)[ragged(starts[every], lengths[every])], counts


@functools.lru_cache(maxsize=4)
def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file: per line a base64 byte string and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(key): int(rank) for key, rank in map(bytes.split, lines)}
    return Vocabulary(ranks, pattern)


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    return load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of each whole text, without special tokens.

    Returns the columns ``keep`` and ``ids array<int>``, one row per row of
    ``docs``. A null or empty text has no ids; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(shared.value)
        for batch in batches:
            texts = text_values(batch.column(len(keep)))
            for start, stop in slices(texts):
                ids, counts = encoder.encode(texts[start:stop])
                lists = pa.ListArray.from_arrays(pa.array(offsets_of(counts).astype(np.int32)), pa.array(ids))
                kept = [batch.column(i).slice(start, stop - start) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, lists], names=[*keep, "ids"])

    source = docs.select(*keep, "text")
    schema = extended(source.select(*keep), ids=T.ArrayType(T.IntegerType()))
    return source.mapInArrow(run, schema)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """As ``encode``, with only the number of ids, ``n_tokens long``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(shared.value)
        for batch in batches:
            texts = text_values(batch.column(len(keep)))
            counts = [encoder.encode(texts[a:b], with_ids=False)[1] for a, b in slices(texts)]
            total = pa.array(np.concatenate(counts) if counts else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], total], names=[*keep, "n_tokens"])

    source = docs.select(*keep, "text")
    return source.mapInArrow(run, extended(source.select(*keep), n_tokens=T.LongType()))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` by the bytes they stand for, ``decoded binary``; ids
    stay too. A null list decodes to no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    names = [c for c in encoded.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value.ranks
        entries: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for key, rank in ranks.items():
            entries[rank] = key
        for batch in batches:
            lists = batch.column(len(names)).to_numpy(zero_copy_only=False)
            decoded = [b"" if ids is None else b"".join(map(entries.__getitem__, ids.tolist())) for ids in lists]
            columns = [*batch.columns, pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "ids", "decoded"])

    source = encoded.select(*names, "ids")
    return source.mapInArrow(run, extended(source, decoded=T.BinaryType()))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the text
    that they decode to."""
    vocabulary = default_vocabulary()
    docs = read_table(spark, tables_dir, "documents")
    decoded = decode(encode(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
