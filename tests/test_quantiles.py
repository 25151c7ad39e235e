"""Exact quantiles against numpy on odd columns."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlens.operators import quantiles
from ledgerlens.operators.quantiles import column_quantiles, group_quantiles

SHARES = [0, 0.001, 0.25, 0.5, 0.75, 0.999, 1]


@pytest.mark.parametrize("ranges, listed", [(128, 500), (3, 2), (2, 0)])
def test_columns_equal_numpy(spark, monkeypatch, ranges, listed):
    monkeypatch.setattr(quantiles, "RANGES", ranges)
    monkeypatch.setattr(quantiles, "LISTED", listed)
    rng = np.random.default_rng(1)
    size = 700
    table = np.stack([
        rng.normal(size=size), np.exp(rng.normal(size=size) * 8), rng.integers(0, 3, size).astype(float), np.full(size, 7.5),
        np.where(rng.random(size) < 0.9, np.nan, rng.normal(size=size)), np.full(size, np.nan), -np.abs(rng.normal(size=size)) * 1e300,
    ], axis=1)
    table[0, 0], table[1, 0] = math.inf, -math.inf
    names = [f"c{i}" for i in range(table.shape[1])]
    df = spark.createDataFrame([tuple(map(float, row)) for row in table], ", ".join(f"{n} double" for n in names))
    found = column_quantiles(df, names, SHARES)
    for name, column in zip(names, table.T):
        known = column[np.isfinite(column)]
        assert found[name] == (pytest.approx(np.quantile(known, SHARES).tolist(), rel=1e-12) if len(known) else [None] * len(SHARES))


def test_groups(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 8.0), ("a", 16.0), ("a", 100.0), (None, 3.0), ("b", None)]
    found = group_quantiles(spark.createDataFrame(rows, "k string, x double"), "k", "x", [0.25, 0.5, 0.75])
    assert found == {"a": [2.5, 6.0, 14.0], None: [3.0] * 3, "b": [None] * 3}
    assert column_quantiles(spark.createDataFrame([], "x double"), ["x"], [0.5]) == {"x": [None]}
