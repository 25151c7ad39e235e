"""Drawing documents that resemble a target text collection.

Single words and pairs of neighbouring words are hashed into buckets. A bucket
gains what its share among the target's features exceeds its share in the
corpus, in logarithms, and a document weighs the mean gain of its features.
Added noise of a fixed law turns the highest scores into a weighted sample
without replacement.

Two passes over the texts count the corpus's buckets and look every feature up
in the array of gains, which has one entry per bucket whatever the corpus. The
lowest drawn score is found by bisection: exact counts over the written scores
narrow it down, then likewise the document id among equal scores. Only the drawn
rows are put in order, over range partitions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored
from ledgerlens.operators.ranking import ordinal_rank
from ledgerlens.sources.tables import read_table

#: Buckets of hashed features.
BUCKETS = 10_000
#: Words that a document needs to be drawn, and the share of such documents drawn.
LEAST_WORDS, PERCENT = 20, 25
#: Bytes of a text whose words a task holds at once.
PIECE = 1 << 22
#: Parts into which each count cuts the range that holds the cut-off.
CUTS = 16

#: Letters, digits and all bytes beyond ASCII make words; A-Z count as a-z.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Buckets of all words and pairs of neighbouring words, piece by piece."""
    words_only, start, before = text.translate(WORD_BYTES), 0, []
    while start < len(words_only):
        stop = words_only.find(b" ", start + PIECE)
        stop = len(words_only) if stop < 0 else stop
        words = words_only[start:stop].split()
        linked = before + words
        pairs = map(b"%b %b".__mod__, zip(linked, linked[1:]))
        size = len(words) + max(0, len(linked) - 1)
        yield np.fromiter(map(crc32, chain(words, pairs)), np.int64, size) % buckets
        start, before = stop, linked[-1:]


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column text fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch, 0):
                for found in feature_buckets(text, buckets):
                    np.add.at(counts, found, 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(counts[at])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over
    its share in the corpus, each bucket counted once more, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((target + 1.0) * all_corpus) / ((corpus + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def noise(doc_id: int, seed: int) -> int:
    """Thousandths of a Gumbel variate fixed by seed and id, rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scores(docs: DataFrame, gains: np.ndarray, seed: int = 7) -> DataFrame:
    """doc_id, n_features, weight (mean gain of the features, rounded down; 0
    without features), score (weight plus noise, null without doc_id) and
    n_words of every document."""
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for doc_id, text in zip(ids, _texts(batch, 1)):
                size = total = 0
                for found in feature_buckets(text, buckets):
                    size += len(found)
                    total += int(gains[found].sum())
                weight = total // size if size else 0
                rows.append((doc_id, size, weight, None if doc_id is None else weight + noise(doc_id, seed), (size + 1) // 2))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names=names)

    names = ["doc_id", "n_features", "weight", "score", "n_words"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def cut_off(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The greatest v such that at least ``wanted`` rows have ``value`` >= v,
    and how many rows have more than v.

    Each job counts the rows beyond several thresholds at once, as many as a
    few steps of halving would try."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0  # rows beyond ``high``
    while low < high:
        step = -(-(high - low + 1) // CUTS)
        points = list(range(low + step, high + 1, step))
        beyond = rows.agg(*[F.count_if(value >= point) for point in points]).first()
        enough = [i for i, count in enumerate(beyond) if count >= wanted]
        place = enough[-1] + 1 if enough else 0
        if place < len(points):
            high, above = points[place] - 1, beyond[place]
        low = points[place - 1] if place else low
    return low, above


def draw(scored: DataFrame, count: int) -> DataFrame:
    """``scored`` with rank, 1 for the highest score, for the ``count`` highest;
    null for the others. Equal scores are drawn by ascending doc_id.

    ``scored`` has been written and has n_words, score, doc_id and copy, a number
    that tells repeated rows apart; only rows with ``eligible`` take part."""
    rows = scored.where("eligible")
    taken = F.lit(False)
    if count:
        tied, left = rows, count
        keys = [F.col("score"), -F.col("doc_id"), -F.col("copy")]
        equal = F.lit(True)
        for key in keys:
            edge, above = cut_off(tied, key, left)
            taken = taken | (equal & (key > edge))
            equal = equal & (key == edge)
            tied, left = tied.where(key == edge), left - above
            if tied.count() == left:  # all rows on the edge are drawn
                break
        taken = taken | equal
    taken = F.col("eligible") & F.coalesce(taken, F.lit(False))
    ranked = ordinal_rank(scored.where(taken), [], [F.desc("score"), F.asc("doc_id"), F.asc("copy")])
    return ranked.unionByName(scored.where(~taken).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words,
    rounded down, preferring those that resemble the texts of ``target``.

    Returns every document's doc_id, n_features, weight, score and rank (from 1
    by descending score, null if not drawn). Null and empty texts have no
    features and weight 0. Rows without doc_id have no score and are not drawn;
    repeated rows are drawn one by one. Other columns are ignored."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    eligible = F.col("n_words") >= least_words
    eligible = (eligible & F.col("doc_id").isNotNull()).alias("eligible")
    scored = stored(scores(docs, gains, seed).select("*", eligible, F.monotonically_increasing_id().alias("copy")), "scores")
    count = percent * scored.where("eligible").count() // 100
    return draw(scored, count).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
