"""Mixing rates, language-model scores, quality scores, licence notices and
page texts against direct computations, held-out accuracy and known spans."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import backoff_scores as scoring
from ledgerlens.llm.backoff_scores import BACKOFF, backoff_scores
from ledgerlens.llm.dom import Page, decode as decode_tree
from ledgerlens.llm.html_extraction import _LabelledPage, extract, main_text, train as train_trees
from ledgerlens.llm.license_scan import TEMPLATES, scan
from ledgerlens.llm.page_layouts import labelled_page
from ledgerlens.llm.quality_classifier import keep_accepted, score, train
from ledgerlens.llm.source_mixing import mixing_rates, repeat_to_weights
from tests.llm.tables import ODD, documents, words


def direct_scores(texts: list[str], order: int) -> list[float]:
    found = []
    for own, text in enumerate(texts):
        grams = Counter()
        for i, other in enumerate(texts):
            if i != own:
                w = other.split()
                grams.update(tuple(w[j : j + n]) for n in range(1, order + 1) for j in range(len(w) - n + 1))
                grams[()] += len(w)
        w, total = text.split(), 0.0
        for i in range(len(w)):
            n = next((n for n in range(min(order, i + 1), 1, -1) if grams[tuple(w[i + 1 - n : i + 1])]), 1)
            gram = tuple(w[i + 1 - n : i + 1])
            total += math.log(BACKOFF ** (order - n) * max(grams[gram], 1) / max(grams[gram[:-1]], 1))
        found.append(total)
    return found


def test_backoff_scores_equal_direct_counts(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("a b c d e f g h".split()) for _ in range(rng.randint(1, 30))) for _ in range(40)]
    docs = documents(spark, dict(enumerate(texts)))
    for scored, order in ((backoff_scores(docs), 3), (backoff_scores(docs, 2), 2), (backoff_scores(docs, 4), 4)):
        got = {r["doc_id"]: r["log_score"] for r in scored.collect()}
        assert [got[i] for i in range(40)] == pytest.approx(direct_scores(texts, order))
    odd = backoff_scores(documents(spark, ODD, extra=True)).collect()
    assert len(odd) == len(ODD)
    assert all(r["mean_log_score"] is None for r in odd if r["doc_id"] in (1, 2, 3))
    assert backoff_scores(documents(spark, [])).count() == 0


def test_backoff_scores_over_several_blocks(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("a b c d e f g h".split()) for _ in range(rng.randint(1, 30))) for _ in range(40)]
    monkeypatch.setattr(scoring, "BLOCK_CHARS", 200)
    monkeypatch.setattr(scoring, "SCORED_DOCS", 3)
    got = {r["doc_id"]: r["log_score"] for r in backoff_scores(documents(spark, dict(enumerate(texts)))).collect()}
    assert [got[i] for i in range(40)] == pytest.approx(direct_scores(texts, 3))


def test_ngram_lists_travel_compressed():
    counts = np.random.default_rng(1).geometric(0.9, 100_000).astype(np.uint32)
    sent = scoring._packed(counts)
    assert len(sent) < counts.nbytes / 20
    assert (scoring._unpacked(sent, np.uint32) == counts).all()


def test_rates_meet_their_targets(spark):
    rng = random.Random(6)
    kinds = {"x": ["la", "le", "lu"], "y": ["ka", "ke", "ku"]}
    rows = [(i, " ".join(rng.choices(kinds["x" if i % 4 else "y"], k=20))) for i in range(200)]
    docs = documents(spark, rows + ODD, extra=True)
    labelled = spark.createDataFrame([(t, "x" if i % 4 else "y") for i, t in rows[:80]] + [(None, "x"), ("la", None)], "text string, domain string")
    got = mixing_rates(docs, labelled, {"x": 0.5, "y": 0.5}).collect()
    assert len(got) == len(rows) + len(ODD)
    totals = {d: sum(r["rate"] * r["n_tokens"] * r["domains"][d] for r in got) for d in "xy"}
    assert totals["x"] == pytest.approx(totals["y"], rel=1e-3)
    assert all(r["rate"] >= 0 for r in got)
    repeated = repeat_to_weights(docs, labelled, {"x": 0.5, "y": 0.5})
    counts = Counter(r["doc_id"] for r in repeated.collect())
    assert set(counts) == {i for i, _ in rows + ODD} and repeated.columns == docs.columns
    assert mixing_rates(docs, labelled.limit(0)).where("rate <> 1").count() == 0
    assert mixing_rates(documents(spark, []), labelled).count() == 0


def test_quality_on_held_out_documents(spark):
    rng = random.Random(8)
    good = lambda: " ".join(words(rng, 60)).capitalize() + "."
    bad = lambda: "".join(w.upper() + "!! " for w in words(rng, 60))
    rows = [(i, good() if i % 3 else bad()) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    docs = documents(spark, rows)
    model = train(docs, labels)
    got = {r["doc_id"]: r["accepted"] for r in score(docs, model).collect()}
    assert np.mean([got[i] == (i % 3 > 0) for i in range(300, 600)]) > 0.98
    odd = documents(spark, ODD, extra=True)
    assert score(odd, model).count() == len(ODD)
    assert keep_accepted(odd, None).count() == len(ODD)
    assert train(documents(spark, []), labels) is None
    assert train(docs, labels.limit(0)) is None


def test_license_notices_and_their_spans(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    rows = {1: f"é ü {notice}. More", 2: "Licensed under water, version two", 3: "released  under\nthe MIT license", 4: None, 5: "", 6: "the " * 50_000}
    got = sorted((r["doc_id"], r["license"], rows[r["doc_id"]][r["begin_char"] : r["end_char"]]) for r in scan(documents(spark, rows, extra=True)).collect())
    assert got == [(1, "Apache-2.0", notice[:-1] + "0"), (3, "MIT", "released  under\nthe MIT license")]
    changed = scan(documents(spark, {1: notice.replace("the ", "")})).collect()
    assert changed[0]["coverage"] == pytest.approx(7 / 8)
    assert scan(documents(spark, [])).count() == 0


def test_like_notices_get_their_own_licence(spark):
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by"
    cases = {
        "Licensed under CC BY 4.0": "CC-BY short",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND short",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA short",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA",
        free.format("Affero"): "AGPL header",
        free.format("Lesser"): "LGPL header",
        "Licensed under the Apache License, Version 1.1": None,
    } | {text: name for name, text in TEMPLATES.items()}
    texts = list(cases)
    got = {i: [] for i in range(len(texts))}
    for r in scan(documents(spark, {i: f"Some words before. {t}. And some after." for i, t in enumerate(texts)})).collect():
        got[r["doc_id"]].append(r["license"])
    assert {texts[i]: names for i, names in got.items()} == {text: [name] if name else [] for text, name in cases.items()}


def test_decoded_trees_have_no_kept_node_below_a_dropped_one():
    rng = np.random.default_rng(1)
    for _ in range(50):
        parent = [-1] + [int(rng.integers(0, i)) for i in range(1, 12)]
        kept = decode_tree(parent, rng.random(12))
        assert kept[0] and all(kept[parent[i]] or not kept[i] for i in range(1, 12))


@pytest.mark.parametrize("start", ["</head><body>", "<body>", "", "<noscript><img src=x></noscript><body>"])
def test_text_after_a_head_without_end_tag(start):
    page = Page(f"<!doctype html><html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{start}<p>First.<p>Second.")
    assert page.text(np.ones(len(page.parent), bool)) == "First.\nSecond."


def test_text_right_after_the_title():
    page = Page("<head><title>Name</title>Words <b>and</b> more")
    assert page.text(np.ones(len(page.parent), bool)) == "Words and more"


def test_formulas_stay_in_their_line():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>x=2</annotation></semantics></math>"
    page = Page(f"<p>Let {formula} hold.</p>")
    assert page.text(np.ones(len(page.parent), bool)) == "Let x=2 hold."


def test_page_texts(spark):
    trees = train_trees(spark, 1500)
    right = total = 0
    for number in range(10_000, 10_150):  # layouts that training has not seen
        page = _LabelledPage(labelled_page(number))
        kept = decode_tree(page.parent, trees.probability(page.features()))
        right += int((kept == ~np.array(page.dropped)).sum())
        total += len(kept)
    assert right / total > 0.93
    # Invented pages whose article has no telling tag or name, or a misleading one.
    prose = "The harbour was rebuilt after the storm, and ships returned within a year. Traders came from both coasts to sell their goods."
    menu, article = "<ul><li><a href='/'>Home</a><li><a href='/a'>News</a></ul>", f"<h1>Harbour</h1><p>{prose}</p>"
    for html in (
        f"<body><div><div>{menu}</div><div>{article}</div></div></body>",
        f"<div>{menu}</div><div>{article}<p>{prose}</p></div><div>(c) 2020</div>",
        f"<div class='kopf'>{menu}</div><div class='inhalt'>{article}</div><div class='kommentare'><div><b>Jo</b><p>Well said.</p></div></div>",
        f"<nav>{menu}</nav><article class='advertising-report'>{article}</article><footer>2020</footer>",
        f"<table><tr><td>{menu}</td><td>{article}</td></tr></table>",
    ):
        text = main_text(html, trees)
        assert prose in text and not any(word in text for word in ("News", "said", "2020"))
    assert main_text(f"<nav>{menu}</nav><div class='cookie-notice'><p>We use cookies. You can refuse.</p></div>", trees) == ""
    many = main_text("<article>" + f"<p>{prose}</p>" * 20_000 + "</article>", trees)
    assert many == "\n".join([prose] * 20_000)

    # An invented page with the parts that surround an article.
    html = (
        "<html><body><header class='site-header'><a href='/'>Home</a></header><nav><ul><li><a href='/a'>A</a><li><a href='/b'>B</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1><p>First   line,\n with <b>bold</b> words and more of them."
        "<p>Second line of the article, long enough to read.</p><div class='ad'>Buy now</div></article><section class='comments'><p>Nice post, thanks"
        " for writing it.</p></section><footer>&copy; 2020</footer><script>var t='</p>'</script></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (None, "v", ""), (4, "w", "<<a <p")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract(pages, trees).collect()}
    assert got[1] == "A & B\nFirst line, with bold words and more of them.\nSecond line of the article, long enough to read."
    assert got[2] == got[None] == ""
    assert extract(pages.limit(0), trees).count() == 0
