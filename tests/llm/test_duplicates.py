"""Exact and near copies against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from ledgerlens.llm import shingle_join
from ledgerlens.llm.components import components
from ledgerlens.llm.exact_dedup import CuckooIndex, drop_copies, live_digests, mark_copies
from ledgerlens.llm.phrase_fingerprints import compare_with_edits, fingerprints, likeness
from ledgerlens.llm.shingle_join import drop_near_duplicates, near_duplicate_classes
from tests.llm.tables import ODD, documents, words


def test_cuckoo_index_inserts_deletes_and_grows():
    index, live = CuckooIndex(buckets=4), {}
    rng = random.Random(1)
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for _ in range(12000):
        digest = rng.choice(digests)
        assert (index.find(digest) >= 0) == (digest in live)
        if digest in live:
            assert index.find(digest) == live.pop(digest)
            assert index.delete(digest)
        else:
            live[digest] = index.insert(digest)
    assert len(index) == len(live)
    assert not index.delete(b"0" * 32)


def test_live_digests_follow_the_log(spark):
    a, b = b"a" * 32, b"b" * 32
    log = [(a, 1, True), (a, 2, False), (b, 3, True), (b, 4, True), (a, 5, False), (None, 6, True)]
    assert [bytes(r[0]) for r in live_digests(spark.createDataFrame(log, "digest binary, seq long, live boolean")).collect()] == [b]


def test_exact_copies_equal_brute_force(spark):
    rows = ODD + [(20, "one two"), (21, "one  two"), (22, "onetwo"), (23, "one two"), (24, "on etwo ")]
    got = mark_copies(documents(spark, rows, extra=True)).collect()
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc or 0, doc))
    assert len(got) == len(rows)
    want = {hashlib.sha256(k.encode()).hexdigest(): (min(g)[3], len(g)) for k, g in groups.items()}
    assert {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in got} == want
    assert sorted(r["text_sha256"] for r in got if r["kept"]) == sorted(want)
    left = drop_copies(documents(spark, rows, extra=True))
    assert left.count() == len(want)
    assert left.columns == documents(spark, rows, extra=True).columns
    assert mark_copies(documents(spark, [])).count() == 0


def brute_classes(rows, size, percent):
    sets = {}
    for doc, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(found))
        sets[doc] = {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if n else set()
    least = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {doc: (len(s), least[doc]) for doc, s in sets.items()}


def near_copies() -> dict[int, str]:
    """Families of texts with few changed words, some sharing a passage."""
    rng, rows = random.Random(5), {}
    passage = words(rng, 60)
    for family in range(12):
        base = words(rng, rng.choice((2, 9, 40, 150, 300))) + (passage if family % 3 == 0 else [])
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 60))):
                text[rng.randrange(len(text))] = rng.choice("xyz") * 3
            rows[len(rows) * 7 % 1009] = " ".join(text)
    return rows


def test_near_copies_equal_brute_force(spark, monkeypatch):
    rows = near_copies() | {2000: None, 2001: "", 2002: " ", 2003: "Xa", 2004: "xA"}
    for size, percent, block in ((3, 90, 1000), (5, 80, 1000), (3, 80, 4)):
        monkeypatch.setattr(shingle_join, "BLOCK", block)  # small blocks split every family
        got = near_duplicate_classes(documents(spark, rows), size, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_classes(rows.items(), size, percent)


def test_near_copies_of_odd_rows(spark):
    left = drop_near_duplicates(documents(spark, ODD, extra=True))
    ids = sorted((r["doc_id"] for r in left.collect()), key=lambda i: (i is None, i))
    assert ids == [1, 2, 3, 4, 4, 6, 7, None]
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(2)
    for _ in range(400):
        size, percent = int(rng.integers(1, 400)), int(rng.choice([80, 90]))
        base = rng.integers(0, 2**63, size).astype(np.uint64)
        drop = int(size * (100 - percent) / 100)
        other = np.unique(base)[drop:]
        if len(other):
            (keys, least), (others, _) = (shingle_join.part_keys(np.unique(one), percent) for one in (base, other))
            assert np.isin(keys, others).sum() >= least > 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_fingerprints_find_common_passages_at_any_offset():
    rng = random.Random(9)
    a, b = " ".join(words(rng, 400)), " ".join(words(rng, 400))
    same, moved, other, empty, one = fingerprints([a, "zz " + a, b, "", "q"])
    assert likeness(same, fingerprints([a])[0]) == 1
    assert likeness(same, moved) > 0.9 and likeness(same, other) < 0.05
    assert likeness(empty, empty) == 1 and likeness(empty, same) == 0 and len(one)


def test_edited_texts_follow_the_order_of_ids(spark):
    rows = {1: "abcdefghi", 2: "123456", 5: "é" * 7, 9: "", 11: None, 30: "xyz" * 50}
    got = {r["doc_id"]: r for r in compare_with_edits(documents(spark, rows, extra=True)).collect()}
    order = sorted(rows, reverse=True)
    for doc, after in zip(order, order[1:] + order[:1]):
        text, following = rows[doc] or "", rows[after] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert got[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc]["n_chars"] == len(text)
    assert compare_with_edits(documents(spark, ODD)).count() == len(ODD)
    assert compare_with_edits(documents(spark, [])).count() == 0
