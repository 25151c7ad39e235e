"""Rates meet their targets, from far off too, or say that they can't."""

from __future__ import annotations

import random
import warnings

import numpy as np
import pytest

from ledgerlens.llm.source_mixing import DomainModel, fit_rates, with_posteriors
from tests.llm.tables import documents


def members(spark, count: int = 400, mixed: bool = True):
    """Documents of three domains, most of them partly of several."""
    rng = random.Random(9)
    rows = []
    for i in range(count):
        p = np.full(3, 0.02 if mixed else 0.0)
        p[i % 3] = 1
        p += [rng.random() * 0.3 * mixed for _ in range(3)]
        rows.append((rng.randint(1, 900), (p / p.sum()).tolist()))
    return spark.createDataFrame(rows, "n_tokens long, posterior array<double>"), rows


@pytest.mark.parametrize("least", [0.0, 1.0])
@pytest.mark.parametrize("weights", [[90, 5, 5], [1, 1, 1], [5, 80, 15], None])
def test_targets_are_met(spark, weights, least):
    table, rows = members(spark)
    if weights == [90, 5, 5]:
        table, rows = members(spark, mixed=False)
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        rates = fit_rates(table, weights, least)
    tokens = np.zeros(3)
    for row in table.select("*", rates.column().alias("rate")).collect():
        assert row["rate"] >= least
        tokens += row["rate"] * row["n_tokens"] * np.array(row["posterior"])
    present = sum(n * np.array(p) for n, p in rows)
    shares = np.array(weights, float) if weights else present**0.7
    assert tokens / tokens.sum() == pytest.approx(shares / shares.sum(), abs=1e-5)
    assert rates.reached == pytest.approx(tokens / tokens.sum())
    if not least:
        assert tokens.sum() == pytest.approx(present.sum(), rel=1e-5)


def test_targets_out_of_reach_are_reported(spark):
    table = spark.createDataFrame([(10, [0.6, 0.4]), (30, [0.5, 0.5])], "n_tokens long, posterior array<double>")
    with pytest.warns(UserWarning, match="no rates reach"):
        rates = fit_rates(table, [9, 1])
    assert rates.reached[0] <= 0.6 + 1e-6


def test_white_space_around_texts_adds_no_tokens(spark):
    docs = documents(spark, {1: "\n\ta b", 2: "a b\r\n", 3: " \n", 4: None, 5: "a"})
    assert {r["row"]["doc_id"]: r["n_tokens"] for r in with_posteriors(docs, DomainModel(["x"], None)).collect()} == {1: 2, 2: 2, 3: 0, 4: 0, 5: 1}
