"""Importance resampling against a plain computation over all rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ledgerlens.llm import importance_resampling
from ledgerlens.llm.importance_resampling import cut_off, draw, resample
from tests.llm.tables import ODD, documents, words


def buckets(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(f.encode()) % 10000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]


def plainly(rows: list[tuple], target: list[str | None]) -> list[tuple]:
    s, t = Counter(b for _, text in rows for b in buckets(text)), Counter(b for text in target for b in buckets(text))
    size, aim = sum(s.values()) + 10000, sum(t.values()) + 10000
    out = []
    for doc_id, text in rows:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * aim))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None])
    able = sorted((r for r in out if r[0] is not None and r[1] >= 39), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("piece", [1 << 22, 50])
def test_resample_equals_plain_computation(spark, monkeypatch, piece):
    monkeypatch.setattr(importance_resampling, "PIECE", piece)
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, rng.randint(15, 60))) + rng.choice([".", " Été-42!", "\n"])) for i in range(150)]
    rows += ODD + [(7, "à b c " * 30)] * 5 + [(None, "a b " * 30)]  # repeated rows and rows without id
    target = [" ".join(words(rng, 50)), None, ""]
    bench = spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string")
    found = resample(documents(spark, rows, extra=True), bench).collect()
    assert sorted(map(tuple, found), key=repr) == plainly(rows, target)


def test_cut_off_and_ties(spark):
    rng = random.Random(1)
    for size in (1, 40):
        values = [rng.randint(-20, 20) for _ in range(size)]
        table = spark.createDataFrame([(v,) for v in values], "v long")
        for wanted in {1, size // 2 or 1, size}:
            edge = sorted(values, reverse=True)[wanted - 1]
            assert cut_off(table, table["v"], wanted) == (edge, sum(v > edge for v in values))
    tied = spark.createDataFrame([(i % 4, 5, True, i) for i in range(40)], "doc_id long, score long, eligible boolean, copy long")
    for count in (0, 1, 10, 13, 40):
        drawn = [r for r in draw(tied, count).collect() if r["rank"]]
        order = sorted((r["rank"], r["doc_id"]) for r in drawn)
        assert order == [(i + 1, i // 10) for i in range(count)]


def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert resample(nothing, nothing.select("text")).collect() == []
    short = resample(documents(spark, [(1, "a b")]), nothing.select("text")).collect()
    assert [(r["doc_id"], r["n_features"], r["rank"]) for r in short] == [(1, 3, None)]
