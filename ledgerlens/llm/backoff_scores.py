"""Stupid-backoff language-model scores of documents against the corpus.

Documents are dealt to blocks. A block lists its distinct n-grams of all
orders with their counts; the lists are partitioned by n-gram hash, added up
to the corpus's count tables, and each block gets back the totals of its own
n-grams. The blocks then join these totals to their n-grams' occurrences and
sum the scores of each document. Texts and n-grams are shuffled once each, in
compressed pieces; n-grams travel as sorted hash lists, which take a few bytes
per entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import WordHashes, ngram_hashes, offsets_of, text_values
from ledgerlens.sources.tables import read_table

#: Longest n-grams, and the factor for each step down to a shorter one.
ORDER, BACKOFF = 3, 0.4
#: Characters per block, on average. A larger block lists fewer n-grams per text
#: and takes more memory.
BLOCK_CHARS = 9_000_000
#: Documents of a block that are scored at a time.
SCORED_DOCS = 200


def _packed(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, so that leading zeros compress away."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as out:
        out.write(planes)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as source:
        planes = np.frombuffer(source.read(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block in a batch as one compressed piece."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by("block")
        blocks, starts = np.unique(table["block"].to_numpy(), return_index=True)
        pieces = []
        for start, end in zip(starts, [*starts[1:], len(table)]):
            sink = pa.BufferOutputStream()
            with pa.CompressedOutputStream(sink, "zstd") as out, pa.ipc.new_stream(out, table.schema) as writer:
                writer.write_table(table.slice(start, end - start))
            pieces.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(pieces, pa.binary())], names=["block", "rows"])


def _unpacked_rows(pieces: pa.ChunkedArray) -> pa.Table:
    tables = []
    for piece in pieces:
        with pa.CompressedInputStream(pa.BufferReader(piece.as_buffer()), "zstd") as source:
            tables.append(pa.ipc.open_stream(source).read_all())
    return pa.concat_tables(tables)


def occurrences(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, one row per order, 0 where
    a text has too few words before; and each text's number of words."""
    words, counts = WordHashes().of(texts)
    place = np.arange(len(words)) - np.repeat(offsets_of(counts)[:-1], counts)
    grams = np.zeros((order, len(words)), np.uint64)
    for n in range(1, order + 1):
        grams[n - 1, n - 1 :] = ngram_hashes(words, n)
        grams[n - 1, place < n - 1] = 0
    return grams, counts


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct n-grams, their counts, and each occurrence's place.
    Entry 0 stands for any word and counts all of them."""
    values, inverse, counts = np.unique(np.append(grams.reshape(-1), np.uint64(0)), return_inverse=True, return_counts=True)
    counts[0] = grams.shape[1]
    return values, counts, inverse[:-1].reshape(grams.shape)


def document_scores(grams: np.ndarray, inverse: np.ndarray, totals: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sum of log scores per document, by the counts of all other documents.

    A word scores count(n-gram) / count(its first n-1 words) for the longest
    n-gram that other documents have, times ``BACKOFF`` per step down. A word
    that no other document has counts as met once."""
    owner = np.repeat(np.arange(len(words)), words)
    width = len(totals) + 1
    _, own_of, own = np.unique(owner * width + inverse, return_inverse=True, return_counts=True)
    others = totals[inverse] - own[own_of.reshape(inverse.shape)]  # counts in other documents
    every = np.maximum(totals[0] - words[owner], 1)
    score = np.log(np.maximum(others[0], 1) / every) + (len(grams) - 1) * np.log(BACKOFF)
    for n in range(1, len(grams)):
        context = np.concatenate([[0], others[n - 1][:-1]])  # the n-gram without its last word
        found = (grams[n] != 0) & (others[n] > 0)
        better = np.log(np.maximum(others[n], 1) / np.maximum(context, 1)) + (len(grams) - 1 - n) * np.log(BACKOFF)
        score = np.where(found, better, score)
    return np.bincount(owner, score, minlength=len(words))


def block_scores(grams: np.ndarray, inverse: np.ndarray, totals: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``document_scores`` of a whole block, some documents after the other."""
    ends, parts = offsets_of(words), []
    for first in range(0, len(words), SCORED_DOCS):
        some = words[first : first + SCORED_DOCS]
        own = slice(ends[first], ends[first + len(some)])
        parts.append(document_scores(grams[:, own], inverse[:, own], totals, some))
    return np.concatenate(parts)


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Per row: doc_id, n_words, log_score (sum over words) and mean_log_score.

    Words are runs without ASCII white space, A-Z as a-z. Null and empty texts
    have no words, log_score 0 and a null mean. Copies of a document count as
    other documents. Other columns are ignored."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, chars // BLOCK_CHARS)
    bits = max(0, (blocks - 1).bit_length())
    block = F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(blocks)).cast("int")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", block.alias("block"))
    dealt = rows.mapInArrow(_packed_rows, "block int, rows binary").repartition("block")

    def listed(table: pa.Table) -> pa.Table:
        grams, _ = occurrences(text_values(_unpacked_rows(table["rows"])["text"]), order)
        values, counts, _ = _distinct(grams)
        parts = np.searchsorted(values, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
        hashes = [_packed(np.diff(v, prepend=np.uint64(0))) for v in np.split(values, parts)]
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(hashes), pa.int32()),
            "part": pa.array(range(len(hashes)), pa.int32()),
            "grams": pa.array(hashes, pa.binary()),
            "counts": pa.array([_packed(c) for c in np.split(counts.astype(np.uint32), parts)], pa.binary()),
        })

    def added(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(_unpacked(g, np.uint64), dtype=np.uint64) for g in table["grams"].to_pylist()]
        counts = np.concatenate([_unpacked(c, np.uint32) for c in table["counts"].to_pylist()])
        _, inverse = np.unique(np.concatenate(lists), return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)[inverse] if len(inverse) else np.empty(0, np.int64)
        split = np.split(totals, np.cumsum([len(v) for v in lists])[:-1])
        return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array([_packed(t) for t in split], pa.binary())})

    def joined(pieces: pa.Table, answers: pa.Table) -> pa.Table:
        table = _unpacked_rows(pieces["rows"])
        grams, words = occurrences(text_values(table["text"]), order)
        _, _, inverse = _distinct(grams)
        answers = answers.sort_by("part")
        totals = np.concatenate([_unpacked(t, np.int64) for t in answers["totals"].to_pylist()])
        scores = block_scores(grams, inverse, totals, words)
        means = pa.array(scores / np.maximum(words, 1), pa.float64(), mask=words == 0)
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(words), "log_score": pa.array(scores), "mean_log_score": means})

    lists = dealt.groupBy("block").applyInArrow(listed, "block int, part int, grams binary, counts binary")
    totals = lists.groupBy("part").applyInArrow(added, "block int, part int, totals binary")
    schema = "doc_id long, n_words long, log_score double, mean_log_score double"
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(joined, schema)


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``backoff_scores`` of all documents."""
    return backoff_scores(read_table(spark, tables_dir, "documents"))
