"""Shared helpers of the text operators: batches of Arrow rows, hashed words
and tables kept in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.session import ensure_checkpoint_dir

#: Characters that a Python task works on at once, whatever the batch it got.
SLICE_CHARS = 4_000_000
#: Entries after which a task's word cache starts anew.
CACHED_WORDS = 300_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so
    that later steps neither recompute it nor depend on a single executor."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def extended(df: DataFrame, **types: T.DataType) -> T.StructType:
    """The schema of ``df`` with further columns."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in types.items())])


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``limit`` characters; a longer
    text gets a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def text_values(column: pa.Array) -> list[str]:
    """The column as strings, null as empty."""
    return [text or "" for text in column.to_pylist()]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the runs start, start + 1, ... of the given lengths, one
    run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


class WordHashes(dict):
    """64-bit hashes of words, computed once per distinct word and task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all texts in order, and each text's number
        of words. Words are runs without ASCII white space; A-Z count as a-z."""
        parts = []
        for text in texts:
            words = text.encode().lower().split()
            parts.append(np.fromiter(map(self.__getitem__, words), np.uint64, len(words)))
        counts = np.array([len(p) for p in parts], np.int64)
        return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), counts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the windows of ``n`` consecutive word hashes."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    size = len(words) - n + 1
    out = np.full(size, n, np.uint64)
    for i in range(n):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + size])
    return out
