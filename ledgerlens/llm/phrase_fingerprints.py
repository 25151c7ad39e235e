"""Text fingerprints by locally consistent parsing.

A text's bytes are cut into short blocks by deterministic coin tossing: each
symbol's label comes from the lowest bit in which it differs from the symbol
before it, twice over, and a block starts where the labels peak. Cuts thus
depend only on a few symbols around them. Each block gets a name from its
content, the names are cut into blocks again, and so on. Equal passages get
the same names inside, wherever they stand. A fingerprint keeps the least
names of the phrases of a few words and more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import mixed, slices
from ledgerlens.sources.tables import read_table

#: Levels of names; phrases count from the second level on, of about ten bytes.
LEVELS, FIRST_LEVEL = 5, 2
#: Names that a fingerprint keeps, as eight hexadecimal digits each.
KEPT = 64
#: Ranges of doc_id per shuffle partition.
RANGES = 4


def _labels(symbols: np.ndarray) -> np.ndarray:
    """Small labels that differ between unequal neighbours: twice the lowest
    bit in which a symbol differs from the one before it, plus its own bit."""
    differ = symbols[1:] ^ symbols[:-1]
    low = differ & (~differ + symbols.dtype.type(1))
    place = np.bitwise_count(low - symbols.dtype.type(1))  # all bits where neighbours are equal
    own = (symbols[1:] & low) != 0
    return np.concatenate([[0], (place << 1) + own]).astype(np.uint8)


def cuts(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where blocks start. ``first`` marks the first symbol of each text.

    A block starts at a peak of the labels. In runs of equal symbols, which
    have no peaks, only the run's ends are cut. A text's first label is 0 and
    its last symbol counts as an end, so that texts before and after it have
    no effect."""
    labels = symbols
    for _ in range(2):
        labels = _labels(labels)
        labels[first] = 0
    rising = np.concatenate([[True], labels[1:] > labels[:-1]]) | first
    falling = np.concatenate([(labels[1:] <= labels[:-1]) | first[1:], [True]])
    start = rising & falling
    start[1:] &= ~start[:-1]
    return start | first


def phrase_names(data: bytes, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Names of all phrases of several texts, and the text each belongs to."""
    symbols = np.frombuffer(data, np.uint8)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    names, owners = [], []
    for level in range(1, LEVELS + 1):
        if not len(symbols):
            break
        first = np.concatenate([[True], owner[1:] != owner[:-1]])
        starts = np.flatnonzero(cuts(symbols, first))
        sizes = np.diff(np.append(starts, len(symbols)))
        place = np.arange(len(symbols)) - np.repeat(starts, sizes)
        values = mixed(symbols.astype(np.uint64) + (place.astype(np.uint64) + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15))
        symbols, owner = mixed(np.add.reduceat(values, starts)), owner[starts]
        if level >= FIRST_LEVEL:
            names.append(symbols)
            owners.append(owner)
    if not names:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(names), np.concatenate(owners)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The least ``KEPT`` 32-bit names of each text, ascending; none if empty."""
    found: list[np.ndarray] = []
    for start, stop in slices(texts, 1_000_000):
        data = [text.encode() for text in texts[start:stop]]
        names, owner = phrase_names(b"".join(data), [len(d) for d in data])
        keys = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (names >> np.uint64(32)))
        ends = np.searchsorted(keys, np.arange(len(data) + 1, dtype=np.uint64) << np.uint64(32))
        found += [keys[a : min(b, a + KEPT)].astype(np.uint32) for a, b in zip(ends, ends[1:])]
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; 1 for two empty texts."""
    least = np.union1d(a, b)[:KEPT]
    common = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(common, least).sum() / len(least)) if len(least) else 1.0


def _hex(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hexadecimal names) of every whole text; a null
    or empty text has the empty fingerprint. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            prints = pa.array(list(map(_hex, fingerprints(texts))), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def _in_order(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` in ranges of descending doc_id, sorted within
    partitions by range and order. A range ends with a copy of the row after
    it (``extra``), the first row following the last one.

    The driver holds a few cut points and greatest ids per shuffle partition."""
    spark = docs.sparkSession
    ordered = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place")
    docs = docs.select(ordered, F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    points = docs.agg(F.percentile_approx("place", shares, 20 * ranges)).first()[0] or []
    points = np.unique(np.array(points, np.int64))
    place = F.col("place")

    def number(places: np.ndarray) -> np.ndarray:
        return len(points) - np.searchsorted(points, places, side="right")

    def heads_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        greatest = np.full(len(points) + 1, -(2**63), np.int64)
        found = np.zeros(len(points) + 1, bool)
        for batch in batches:
            places = batch.column(0).to_numpy()
            np.maximum.at(greatest, number(places), places)
            found[number(places)] = True
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(greatest[at])], names=["range", "place"])

    rows = docs.select(place).mapInArrow(heads_of, "range long, place long").groupBy("range").agg(F.max("place")).collect()
    heads = dict(sorted(tuple(row) for row in rows))
    filled = list(heads)
    before = {r: filled[i - 1] for i, r in enumerate(filled)}  # the last range comes before the first

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy()
            own = number(places)
            first = np.array([heads[r] == p for r, p in zip(own.tolist(), places.tolist())], bool)
            for rows, at in ((batch, own), (batch.filter(pa.array(first)), [before[r] for r in own[first].tolist()])):
                columns = [pa.array(at, pa.int64()), pa.array([rows is not batch] * len(rows), pa.bool_()), *rows.columns]
                yield pa.RecordBatch.from_arrays(columns, names=["range", "extra", "place", "doc_id", "text"])

    dealt = docs.mapInArrow(deal, "range long, extra boolean, place long, doc_id long, text string")
    return dealt.repartition("range").sortWithinPartitions("range", "extra", F.desc("place"), "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and their likeness.

    The edited text has its last third (rounded down) replaced by as many
    first code points of the next document in descending doc_id; the first
    follows the last. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited and
    to the next text, 0 to 1). Null texts count as empty, rows without doc_id
    come last, repeated ids are ordered by text; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bool, int | None, str]] = []  # the last row, while its next is unknown
        for batch in batches:
            every = held + list(zip(*(batch.column(i).to_pylist() for i in (1, 3, 4))))
            for start, stop in slices([text for _, _, text in every], 1_000_000):
                rows = every[start : stop + 1]  # with the first row of the next slice
                texts = [text for _, _, text in rows]
                own = [i for i in range(len(rows) - 1) if not rows[i][0]]
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3] for i in own]
                prints, changed = fingerprints(texts), fingerprints(edited)
                columns = [
                    pa.array([rows[i][1] for i in own], pa.int64()),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                    pa.array([_hex(prints[i]) for i in own], pa.string()),
                    pa.array([_hex(p) for p in changed], pa.string()),
                    pa.array([likeness(prints[i], p) for i, p in zip(own, changed)], pa.float64()),
                    pa.array([likeness(prints[i], prints[i + 1]) for i in own], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)
            held = every[-1:]

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return _in_order(docs).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``compare_with_edits`` of all documents."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
