"""Encoding against the published encoder, decoding as an exact round trip,
and token counts against direct sums."""

from __future__ import annotations

import random

import pytest
import tiktoken

from ledgerlens.llm.byte_bpe import Encoder, PerfectHash, count_tokens, decode, default_vocabulary, encode
from ledgerlens.llm.token_counts import length_histogram, length_quantile, limits_table, truncated_total
from tests.llm.tables import ODD, documents

PUBLISHED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def published(vocabulary):
    return tiktoken.Encoding("own", pat_str=PUBLISHED, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_ids_equal_the_published_encoder(vocabulary, published):
    rng = random.Random(3)
    signs = "abcdeABC '\n\t.,!1239 éüß中文🙂  'sre<|endoftext|>\x00\x1c"
    texts = ["", "it's we'll I'M", "a" * 5000, "<|endoftext|>"] + ["".join(rng.choice(signs) for _ in range(200)) for _ in range(300)]
    ids, counts = Encoder(vocabulary).encode(texts)
    want = [published.encode_ordinary(t) for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_perfect_hash_has_one_slot_per_key():
    ranks = {bytes([a, b]): a * 256 + b for a in range(40) for b in range(40)}
    table = PerfectHash(ranks)
    assert sorted(table.keys) == sorted(ranks)
    assert all(table.get(k) == r for k, r in ranks.items())
    assert table.get(b"absent") == -1
    assert PerfectHash({}).get(b"a") == -1


def test_odd_texts_make_the_round_trip(spark, vocabulary):
    encoded = encode(documents(spark, ODD, extra=True), vocabulary)
    rows = decode(encoded, vocabulary).collect()
    key = lambda pair: (pair[0] is None, pair[0] or 0, pair[1])
    got = sorted(((r["doc_id"], bytes(r["decoded"]).decode()) for r in rows), key=key)
    assert got == sorted(((i, t or "") for i, t in ODD), key=key)
    assert encode(documents(spark, []), vocabulary).count() == 0


def test_limits_equal_direct_sums(spark, vocabulary, published):
    lengths = [len(published.encode_ordinary(t or "")) for _, t in ODD]
    histogram = length_histogram(count_tokens(documents(spark, ODD), vocabulary))
    limits = limits_table(histogram)
    rows = {r["n_tokens"]: r for r in limits.collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        assert row["truncated_total"] == sum(min(n, limit) for n in lengths)
        assert row["docs_over"] == sum(n > limit for n in lengths)
        assert row["tokens_up_to"] == sum(n for n in lengths if n <= limit)
    assert truncated_total(histogram, 2).first()[0] == sum(min(n, 2) for n in lengths)
    assert length_quantile(limits, 0.5).first()[0] == sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    assert limits_table(length_histogram(count_tokens(documents(spark, []), vocabulary))).count() == 0
