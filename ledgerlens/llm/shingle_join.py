"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The join is exact. Texts with equal shingle sets are represented by one of
them. Each set is dealt to so many parts that two linked sets must agree in a
whole one, and large ones in many. Texts that share as many parts as a link
implies form clusters, by the parts they share. Within a cluster, a search over
inverted lists finds texts with the required overlap: the short lists of a
text are merged with a heap, which gives candidates, and its long lists are
probed by binary search. Texts that are already connected need no search for
each other, so groups of many copies never turn into all their pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.texts import WordHashes, mixed, ngram_hashes, offsets_of, slices, stored, text_values
from ledgerlens.sources.tables import read_table

#: Texts of a cluster that one task searches at once.
BLOCK = 1000
#: Texts with a part in common up to which each is compared with each by profile.
COMPARED = 400
#: Counters of a profile; one for each value of a hash's highest bits.
PROFILE = 64
#: Bits of the table that tells which texts a cluster may hold, for any corpus.
MEMBER_BITS = 1 << 25


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text's word hashes; a text of fewer
    words is one shingle, an empty one has none."""
    if len(words) == 0:
        return np.empty(0, np.uint64)
    return np.unique(ngram_hashes(words, min(size, len(words))))


def _sets(batch: pa.RecordBatch, column: int, size: int, hashes: WordHashes) -> Iterator[np.ndarray]:
    texts = text_values(batch.column(column))
    for start, stop in slices(texts):
        words, counts = hashes.of(texts[start:stop])
        ends = offsets_of(counts)
        for a, b in zip(ends, ends[1:]):
            yield shingles(words[a:b], size)


def part_keys(values: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of a set, and how many of them every similar set shares at least.

    Similar sets of a known size differ in at most d values. Dealt to more
    than d parts by their hashes, they agree in a whole part. Sizes fall into
    classes such that similar sets are in the same or in neighbouring ones; a
    set has keys for its own class and the next. Empty parts give no key: a
    set that fills only d parts or fewer also gets keys for another deal,
    until one fills more. As each differing value spoils one part at most, a
    set that fills f parts in its first deal shares f - d of them."""
    if not len(values):
        return np.empty(0, np.int64), 0
    ratio = 1.01 * 100 / percent
    own, keys, least = int(np.log(len(values)) / np.log(ratio)), [], []
    for group in (own, own + 1):
        differ = 2 * (int(ratio ** (group + 1)) + 1) * (100 - percent) // (100 + percent)
        parts = differ + 1 + differ // 8
        for deal in range(1000):
            hashed = mixed(values + np.uint64(deal * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            part = (hashed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            order = np.argsort(part)
            part = part[order]
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            label = part[starts] + np.uint64((group * 1000 + deal) << 32)
            keys.append(mixed(mixed(np.add.reduceat(hashed[order], starts)) + label))
            if len(starts) > differ:
                least.append(len(starts) - differ if deal == 0 else 1)
                break
    return np.concatenate(keys).view(np.int64), min(least, default=1)


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (equal for equal sets, null for
    empty ones), profile (its shingles counted by hash), parts, and least, the
    number of parts that it shares with any linked set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, keys, profiles, parts, least = [], [], [], [], []
            for one in _sets(batch, 1, size, hashes):
                counts.append(len(one))
                keys.append(xxhash.xxh3_128_digest(one.tobytes()) if len(one) else None)
                profile = np.bincount((one >> np.uint64(58)).astype(np.int64), minlength=PROFILE)
                profiles.append(np.minimum(profile, 65535).astype(np.uint16).tobytes())
                for column, value in zip((parts, least), part_keys(one, percent)):
                    column.append(value)
            lists = pa.ListArray.from_arrays(
                pa.array(offsets_of(np.array([len(k) for k in parts], np.int64)).astype(np.int32)),
                pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64)),
            )
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(profiles, pa.binary()), lists]
            columns.append(pa.array(least, pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "profile", "parts", "least"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, profile binary, parts array<long>, least long"
    )


def _groups_of_parts(rows: DataFrame) -> DataFrame:
    """Rows (part, doc_id) of parts that several texts have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before, and whether it was handed on
        for batch in batches:
            part, doc = (column.to_numpy() for column in batch.columns)
            if not len(part):
                continue
            same = part[1:] == part[:-1]
            shared = np.concatenate([same, [False]]) | np.concatenate([[last is not None and last[0] == part[0]], same])
            found = [part[shared], doc[shared]]
            if last is not None and last[0] == part[0] and not last[2]:
                found = [np.concatenate([[value], column]) for value, column in zip(last, found)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["part", "doc_id"])
            last = part[-1], doc[-1], bool(shared[-1])

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, "part long, doc_id long")


def _often_shared(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows (part, doc_id, profile) of texts that share as many parts as links
    imply. ``shared`` has the parts that several texts have, ``texts`` doc_id,
    profile and least."""
    counts = shared.groupBy("doc_id").agg(F.count(F.lit(1)).alias("parts"))
    kept = texts.join(counts, "doc_id").where("parts >= least").select("doc_id", "profile")
    return shared.join(kept, "doc_id")


def _alike(shared: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all texts which share a part and whose
    profiles differ by no more than similar sets can. Rows: part, doc_id,
    profile. Beyond ``COMPARED`` texts, all are connected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(docs: list[int], profiles: list[bytes]) -> pa.RecordBatch:
            forest, found = Forest(len(docs)), []
            counts = np.frombuffer(b"".join(profiles), np.uint16).reshape(-1, PROFILE).astype(np.int64)
            full = (counts == 65535).any()  # such a counter may hide a larger size
            sizes = counts.sum(axis=1)
            for i in range(1, len(docs)):
                apart = np.abs(counts[:i] - counts[i]).sum(axis=1)
                near = (100 + percent) * apart <= (100 - percent) * (sizes[:i] + sizes[i])
                for j in np.flatnonzero(near | full):
                    if forest.root(i) != forest.root(j):
                        forest.join(i, j)
                        found.append((docs[i], docs[j]))
            return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        current, docs, profiles, size = None, [], [], 0
        met: set[bytes] = set()  # digests of groups; similar texts share many parts

        def new(group: list[int]) -> bool:
            if len(met) > COMPARED * BLOCK:
                met.clear()
            before = len(met)
            met.add(xxhash.xxh3_128_digest(np.array(group, np.int64).tobytes()))
            return len(met) > before

        for batch in batches:
            for part, doc, profile in zip(*(column.to_pylist() for column in batch.columns)):
                if part != current:
                    if len(docs) > 1 and new(docs):
                        yield edges(docs, profiles)
                    current, docs, profiles, size = part, [], [], 0
                size += 1
                if size <= COMPARED:
                    docs.append(doc)
                    profiles.append(profile)
                    continue
                rest = [*docs[1:], doc] if size == COMPARED + 1 else [doc]
                pairs = [pa.array(rest, pa.int64()), pa.array([docs[0]] * len(rest), pa.int64())]
                yield pa.RecordBatch.from_arrays(pairs, names=["a", "b"])
                docs = docs[:1]
        if len(docs) > 1:
            yield edges(docs, profiles)

    dealt = shared.select("part", "doc_id", "profile").repartition("part").sortWithinPartitions("part", "doc_id")
    return dealt.mapInArrow(run, "a long, b long")


class Forest:
    """Union-find over numbers from 0."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        self.parent[self.root(j)] = self.root(i)


def linked(sets: list[np.ndarray], percent: int, known: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect.

    ``sets`` are sorted arrays of distinct values; two are similar when
    100 * intersection >= percent * union. ``known`` gives equal numbers to
    sets that are already connected. Similar sets that are connected by other
    links are not compared."""
    forest, first = Forest(len(sets)), {}
    for i, group in enumerate(known or []):
        forest.join(first.setdefault(group, i), i)
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = [len(sets[i]) for i in order]
    held, counts = _repeated(sets)
    # The lists of places lie one after the other, as a Python object for each
    # would take most of a task's memory. Each fills up in ascending order.
    starts = offsets_of(counts)
    filled = starts[:-1].copy()
    stored_places = np.empty(starts[-1], np.int32)
    places = memoryview(stored_places)
    links = []
    for place, i in enumerate(order):
        size, own = len(sets[i]), held[i]
        needed = (percent * size + 99) // 100  # of this set, in any similar one
        first_place = bisect_left(sizes, needed)  # smaller sets are not similar
        begin, end = starts[own], filled[own]
        ranked = np.argsort(end - begin, kind="stable")
        ranked = ranked[np.searchsorted((end - begin)[ranked], 1) :]
        spans = list(zip(begin[ranked].tolist(), end[ranked].tolist()))
        split = max(0, len(spans) - (needed - 1))  # a similar set is in at least one of the short lists
        short = (places[bisect_left(places, first_place, lo, hi) : hi] for lo, hi in spans[:split])
        for other, hits in groupby(merge(*short)):
            j = order[other]
            if forest.root(i) == forest.root(j):
                continue
            common, left = sum(1 for _ in hits), len(spans) - split
            overlap = -(-percent * (size + len(sets[j])) // (100 + percent))
            for lo, hi in spans[split:]:
                if common >= overlap or common + left < overlap:
                    break
                at = bisect_left(places, other, lo, hi)
                common += at < hi and places[at] == other
                left -= 1
            if common >= overlap:
                forest.join(i, j)
                links.append((int(i), int(j)))
        stored_places[end] = place
        filled[own] += 1
    return links


def _repeated(sets: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Only values of several sets need a list: their numbers in each set, and
    how many sets have each."""
    pooled = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    pooled.sort()
    values = np.unique(pooled[1:][pooled[1:] == pooled[:-1]])
    del pooled
    held, counts = [], np.zeros(len(values), np.int64)
    for one in sets:
        at = np.searchsorted(values, one)
        found = at < len(values)
        found[found] = values[at[found]] == one[found]
        held.append(at[found].astype(np.int32))
        counts[held[-1]] += 1
    return held, counts


def _search(rows: DataFrame, percent: int) -> DataFrame:
    """Links within each group of rows: columns a and b. ``rows`` has the
    group's keys root and tile, doc_id, known (equal for texts that are
    already connected) and shingles. A group is one task's work at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group: dict) -> pa.RecordBatch:
            docs = [doc for doc, _ in group]
            sets = [np.frombuffer(value, np.uint64) for _, value in group]
            found = linked(sets, percent, list(group.values()))
            pairs = [[docs[pair[end]] for pair in found] for end in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(p, pa.int64()) for p in pairs], names=["a", "b"])

        current, group = None, {}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):  # not the sets of a whole batch at once
                for root, tile, doc, known, value in zip(*(column.to_pylist() for column in batch.slice(start, BLOCK).columns)):
                    if (root, tile) != current:
                        if len(group) > 1:
                            yield links(group)
                        current, group = (root, tile), {}
                    group[doc, value] = known
        if len(group) > 1:
            yield links(group)

    dealt = rows.select("root", "tile", "doc_id", "known", "shingles").repartition("root", "tile")
    return dealt.sortWithinPartitions("root", "tile").mapInArrow(run, "a long, b long")


def _member_bits(members: DataFrame) -> np.ndarray:
    """A table of ``MEMBER_BITS`` bits in which each member's bit is set."""
    bit = F.pmod(F.col("doc_id"), F.lit(MEMBER_BITS)) + 1
    rows = members.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    bits = np.zeros((MEMBER_BITS // 32768 + 1, 4096), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _cluster_rows(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """The shingle sets of cluster members, with the members' columns. Only
    texts whose bit is set leave their task, and a join keeps the members."""
    shared = docs.sparkSession.sparkContext.broadcast(_member_bits(members))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bits = WordHashes(), shared.value
        for batch in batches:
            bit = batch.column(0).to_numpy() % MEMBER_BITS
            held = batch.filter(pa.array((bits[bit // 8] >> (bit % 8).astype(np.uint8) & 1).astype(bool)))
            values = [one.tobytes() for one in _sets(held, 1, size, hashes)]
            yield pa.RecordBatch.from_arrays([held.column(0), pa.array(values, pa.binary())], names=["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return texts.mapInArrow(run, "doc_id long, shingles binary").join(members, "doc_id")


def cluster_links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar texts of each cluster.

    ``clusters`` has node and root. A large cluster is searched in blocks that
    all hold its root text. Texts that this leaves apart from the root are
    then searched against all texts of their cluster that are of like size."""
    members = clusters.select(F.col("node").alias("doc_id"), "root").union(
        clusters.select(F.col("root").alias("doc_id"), "root").distinct()
    )
    blocks = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = stored(members.join(blocks, "root").select("doc_id", "root", "blocks"), "clusters")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    sets = stored(_cluster_rows(docs, members, size), "shingles")
    tiles = F.explode(F.when(F.col("doc_id") == F.col("root"), every).otherwise(own)).alias("tile")
    links = stored(_search(sets.select("*", tiles, F.col("doc_id").alias("known")), percent), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    joined = components(links)
    state = large.join(joined.withColumnsRenamed({"node": "doc_id", "root": "known"}), "doc_id", "left").select(
        "doc_id", "root", "blocks", F.coalesce("known", "doc_id").alias("known")
    )
    main = state.where("doc_id = root").select("root", F.col("known").alias("main"))
    state = stored(state.join(main, "root").withColumn("apart", F.col("known") != F.col("main")), "apart")
    if state.where("apart").isEmpty():
        return links
    # Similar sets are in the same or in neighbouring classes of size. Each set
    # joins the group of its class and the next, and that of the class before.
    step = F.floor(F.log(F.length("shingles") / 8) / float(np.log(1.01 * 100 / percent)))
    placed = state.join(sets.select("doc_id", "root", step.alias("step")), ["doc_id", "root"])
    placed = placed.select("doc_id", "root", "known", "apart", F.explode(F.array("step", F.col("step") - 1)).alias("step"))
    counts = [F.ceil(F.count(c) / BLOCK).cast("int").alias(name) for c, name in ((F.lit(1), "blocks"), (F.when(F.col("apart"), 1), "rests"))]
    placed = placed.join(placed.groupBy("root", "step").agg(*counts).where("rests > 0"), ["root", "step"])
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    rest = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rests"))
    as_block = F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda r: r * F.col("blocks") + block)
    as_rest = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: rest * F.col("blocks") + b)
    alone = F.array(F.lit(0).cast("long"))  # one block holds the whole group
    within = F.when(F.col("blocks") == 1, alone).when(F.col("apart"), F.array_union(as_block, as_rest)).otherwise(as_block)
    tiles = placed.select("doc_id", "root", "known", F.explode(within).alias("tile"), "step")
    tiles = tiles.groupBy("doc_id", "root", "known").agg(F.collect_list(F.col("step") * (1 << 40) + F.col("tile")).alias("tiles"))
    rows = sets.select("doc_id", "root", "shingles").join(tiles, ["doc_id", "root"]).withColumn("tile", F.explode("tiles"))
    return links.union(stored(_search(rows, percent), "links"))


def near_duplicate_classes(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Class of each text under links of similar shingle sets.

    Two texts link when 100 * intersection >= ``percent`` * union of their
    sets of ``size``-word shingles. Words are runs without ASCII white space,
    A-Z as a-z; a text of fewer words is one shingle. Returns doc_id,
    n_shingles and component_id, the least doc_id that links reach. Empty and
    null texts, and rows without doc_id, link with nothing. Each row of a
    repeated doc_id counts as a text. Other columns are ignored."""
    rows = stored(signatures(docs, size, percent), "signatures")
    sets = (
        rows.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    sets = stored(sets, "sets")
    first = rows.join(sets.select("set_key", F.col("first_id").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    shared = stored(_groups_of_parts(first.select(F.explode("parts").alias("part"), "doc_id")), "parts")
    clusters = components(_alike(_often_shared(shared, rows.select("doc_id", "profile", "least")), percent))
    found = components(cluster_links(docs, clusters, size, percent))
    named = sets.join(found, F.col("first_id") == F.col("node"), "left").where("copies > 1 OR root IS NOT NULL")
    classes = named.select("set_key", F.coalesce("root", "first_id").alias("component_id"))
    return (
        rows.select("doc_id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the row of least doc_id of every class, and all its
    columns; rows without doc_id stay."""
    classes = near_duplicate_classes(docs, size, percent)
    others = classes.where("doc_id <> component_id").select(F.col("doc_id").alias("other")).distinct()
    return docs.join(others, docs["doc_id"] == others["other"], "left_anti")


def shingle_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of all documents under 90% similarity of three-word shingles."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"), size=3, percent=90)
