"""Fingerprints depend on nothing but their text."""

from __future__ import annotations

import random

from ledgerlens.llm.phrase_fingerprints import fingerprint_texts, fingerprints, likeness
from tests.llm.tables import documents, words


def test_neighbours_have_no_effect():
    rng = random.Random(2)
    texts = ["", "a", "ab", "aaaa", " ".join(words(rng, 4)), " ".join(words(rng, 300)), "é" * 50 + " ende", "x y" * 40]
    alone = {text: fingerprints([text])[0].tolist() for text in texts}
    for _ in range(200):
        mixed_up = rng.choices(texts, k=6) + [" ".join(words(rng, rng.randint(1, 5)))]
        rng.shuffle(mixed_up)
        for text, found in zip(mixed_up, fingerprints(mixed_up)):
            assert found.tolist() == alone.get(text, found.tolist())


def test_copies_agree_in_any_partition(spark):
    rng = random.Random(4)
    texts = [" ".join(words(rng, rng.randint(1, 80))) for _ in range(30)]
    docs = documents(spark, [(i, texts[i % 30]) for i in range(300)])
    for parts in (1, 7):
        found = {}
        for row in fingerprint_texts(docs.repartition(parts)).collect():
            found.setdefault(row["doc_id"] % 30, set()).add(row["fingerprint"])
        assert all(len(prints) == 1 for prints in found.values())


def test_shifted_passage_keeps_its_names():
    rng = random.Random(6)
    passage = " ".join(words(rng, 200))
    a, b = fingerprints([passage, "zz top " + passage])
    assert likeness(a, b) > 0.8
    assert likeness(a, fingerprints([" ".join(words(rng, 200))])[0]) < 0.2


def test_repeated_documents_agree(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    found = {}
    for row in fingerprint_texts(docs).collect():
        found.setdefault(texts[row["doc_id"]], set()).add(row["fingerprint"])
    assert len(found) < len(texts) and all(len(prints) == 1 for prints in found.values())
