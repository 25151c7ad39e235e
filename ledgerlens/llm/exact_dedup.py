"""Exact de-duplication of texts with a cuckoo-filter index.

Texts are equal when they agree after all ASCII white space is deleted. Each
task keeps an index of the digests it has met: a cuckoo filter of short tags
says whether a digest may be known, and the stored digest of that slot decides
it. Tasks first merge the copies they read themselves; the merged groups are
then dealt out by digest and merged again, so that a text with any number of
copies reaches its final task as one row per earlier task.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.texts import extended, stored, text_values
from ledgerlens.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Digests that a reading task holds before it hands on what it has merged.
HELD_DIGESTS = 500_000


class CuckooIndex:
    """An exact set of digests behind a cuckoo filter.

    Every digest has a tag and two possible buckets of four slots. A slot
    holds the tag and the number of the digest's entry; a lookup compares tags
    and then the stored digest, so it never errs. When an insertion finds no
    room after ``MOVES`` moves, the filter is rebuilt twice as large from the
    stored digests. Digests must be at least 16 bytes long."""

    SLOTS = 4
    MOVES = 128

    def __init__(self, buckets: int = 256):
        self.digests: list[bytes | None] = []
        self.free: list[int] = []
        self._empty(buckets)

    def _empty(self, buckets: int) -> None:
        self.mask = buckets - 1  # a power of two
        self.tags = array("H", [0]) * (buckets * self.SLOTS)
        self.entries = array("q", [-1]) * (buckets * self.SLOTS)

    def _place(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2], "little") or 1, int.from_bytes(digest[8:16], "little") & self.mask

    def _other(self, tag: int, bucket: int) -> int:
        return (bucket ^ tag * 0x5BD1E995) & self.mask

    def _slot(self, digest: bytes) -> int:
        tag, bucket = self._place(digest)
        for b in (bucket, self._other(tag, bucket)):
            for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                if self.tags[slot] == tag and self.digests[self.entries[slot]] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> int:
        """The digest's entry number, or -1."""
        slot = self._slot(digest)
        return self.entries[slot] if slot >= 0 else -1

    def insert(self, digest: bytes) -> int:
        """Add a digest that is not in the index; returns its entry number,
        which it keeps until it is deleted."""
        if self.free:
            entry = self.free.pop()
            self.digests[entry] = digest
        else:
            entry = len(self.digests)
            self.digests.append(digest)
        if not self._store(entry):
            self._resize()
        return entry

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; False if it was not there."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        entry = self.entries[slot]
        self.tags[slot], self.entries[slot], self.digests[entry] = 0, -1, None
        self.free.append(entry)
        return True

    def _store(self, entry: int) -> bool:
        tag, bucket = self._place(self.digests[entry])
        for move in range(self.MOVES):
            for b in (bucket, self._other(tag, bucket)):
                for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.entries[slot] = tag, entry
                        return True
            slot = bucket * self.SLOTS + move % self.SLOTS  # its tag moves to its other bucket
            tag, self.tags[slot] = self.tags[slot], tag
            entry, self.entries[slot] = self.entries[slot], entry
            bucket = self._other(tag, bucket)
        return False

    def _resize(self) -> None:
        buckets = 2 * (self.mask + 1)
        while True:
            self._empty(buckets)
            if all(self._store(i) for i, digest in enumerate(self.digests) if digest is not None):
                return
            buckets *= 2

    def __len__(self) -> int:
        return len(self.digests) - len(self.free)


def with_digests(docs: DataFrame, digest: str = "digest", chars: str = "chars") -> DataFrame:
    """Add the SHA-256 digest of each text without white space, and the
    text's number of code points; null counts as empty."""
    at, names = docs.columns.index("text"), [*docs.columns, digest, chars]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_values(batch.column(at))
            digests = [hashlib.sha256(t.encode().translate(None, WHITE_SPACE)).digest() for t in texts]
            columns = [*batch.columns, pa.array(digests, pa.binary()), pa.array(list(map(len, texts)), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, extended(docs, **{digest: T.BinaryType(), chars: T.LongType()}))


def merge_groups(groups: DataFrame, flush: int | None = None) -> DataFrame:
    """Merge rows of equal digest within each partition.

    Columns: digest, keep_id and keep_chars of the row that stays (most code
    points, then least doc_id, null last), keep_rows (rows equal to it in
    both) and group_size. With ``flush``, a partition hands on its groups
    whenever it holds that many."""

    names = groups.columns

    def better(chars: int, doc: int | None, kept: list) -> bool:
        return (chars, doc is not None, -(doc or 0)) > (kept[1], kept[0] is not None, -(kept[0] or 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, kept = CuckooIndex(), []

        def done() -> pa.RecordBatch:
            columns = [pa.array(index.digests, pa.binary())]
            columns += [pa.array([row[i] for row in kept], pa.int64()) for i in range(4)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for digest, doc, chars, rows, size in zip(*(column.to_pylist() for column in batch.columns)):
                entry = index.find(digest)
                if entry < 0:
                    index.insert(digest)
                    kept.append([doc, chars, rows, size])
                    continue
                row = kept[entry]
                row[3] += size
                if (doc, chars) == (row[0], row[1]):
                    row[2] += rows
                elif better(chars, doc, row):
                    row[:3] = doc, chars, rows
            if flush and len(index) >= flush:
                yield done()
                index, kept = CuckooIndex(), []
        yield done()

    return groups.mapInArrow(run, groups.schema)


def copy_groups(rows: DataFrame) -> DataFrame:
    """Groups of equal texts from rows of doc_id, digest and chars; see
    ``merge_groups`` for the columns."""
    one = F.lit(1).cast("long")
    single = rows.select(
        "digest", F.col("doc_id").cast("long").alias("keep_id"), F.col("chars").alias("keep_chars"),
        one.alias("keep_rows"), one.alias("group_size"),
    )
    return merge_groups(merge_groups(single, HELD_DIGESTS).repartition("digest"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """For every row: which document of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256; dropped rows too.
    Null texts count as empty. Of rows that repeat the same doc_id and length
    as the row that stays, exactly one is kept. Other columns are ignored."""
    rows = stored(with_digests(docs.select("doc_id", "text")).drop("text"), "digests")
    several = stored(copy_groups(rows).where("group_size > 1"), "copies")
    joined = rows.join(several, "digest", "left")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    columns = [
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
    ]
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    repeated = stays & (F.col("keep_rows") > 1)
    plain = joined.where(~F.coalesce(repeated, F.lit(False)))
    result = plain.select(*columns, (F.col("group_size").isNull() | stays).alias("kept"), sha)
    if several.where("keep_rows > 1").isEmpty():
        return result
    first = F.row_number().over(Window.partitionBy("digest").orderBy("chars")) == 1
    return result.union(joined.where(repeated).select(*columns, first.alias("kept"), sha))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in
    ``mark_copies``, and all its columns."""
    digest, chars = "digest", "chars"
    while {digest, chars} & set(docs.columns):
        digest, chars = f"_{digest}", f"_{chars}"
    keyed = with_digests(docs, digest, chars)
    rows = stored(keyed.select("doc_id", F.col(digest).alias("digest"), F.col(chars).alias("chars")), "digests")
    several = stored(copy_groups(rows).where("group_size > 1"), "copies")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    losers = rows.join(several, "digest").where(~stays).select("digest", "doc_id", "chars").distinct()
    same = (
        (keyed[digest] == losers["digest"])
        & keyed["doc_id"].cast("long").eqNullSafe(losers["doc_id"])
        & (keyed[chars] == losers["chars"])
    )
    left = keyed.join(losers, same, "left_anti")
    repeated = several.where("keep_rows > 1").select("digest")
    if not repeated.isEmpty():
        again = left[digest] == repeated["digest"]
        once = left.join(repeated, again, "left_semi").dropDuplicates([digest])
        left = left.join(repeated, again, "left_anti").union(once)
    return left.select(*docs.columns)


def live_digests(changes: DataFrame) -> DataFrame:
    """Digests that are live after a log of changes.

    ``changes`` has digest, seq and live (True inserts, False deletes). Every
    digest's changes apply in order of seq; inserting a live digest or
    deleting an absent one changes nothing. Returns column digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for digest, live in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if not live:
                    index.delete(digest)
                elif index.find(digest) < 0:
                    index.insert(digest)
        found = [d for d in index.digests if d is not None]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["digest"])

    ordered = changes.select("digest", "seq", "live").where("digest IS NOT NULL").repartition("digest").sortWithinPartitions("seq")
    return ordered.mapInArrow(run, T.StructType([T.StructField("digest", T.BinaryType())]))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mark_copies`` of all documents."""
    return mark_copies(read_table(spark, tables_dir, "documents"))
