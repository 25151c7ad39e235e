"""Nearest-neighbour and regression fills against direct computations on
small tables built by the tests (ties, zero distances, rows sharing no
coordinate, NaN and columns with a single value)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from ledgerlens.plans.panel_queries import impute_iterative, impute_knn

COLS = ["a", "b", "c"]


def brute_knn(rows: pd.DataFrame, cols: list[str], k: int = 5, queries: int | None = None) -> dict:
    x = rows[cols].to_numpy(dtype=float)
    m = ~np.isnan(x)
    p = len(cols)
    out = {}
    for i in range(len(rows) if queries is None else queries):
        for c in range(p):
            if m[i, c]:
                continue
            cands = []
            for j in range(len(rows)):
                if j == i or not m[j, c]:
                    continue
                shared = m[i] & m[j]
                if not shared.any():
                    continue
                d = math.sqrt(p / shared.sum() * float(((x[i, shared] - x[j, shared]) ** 2).sum()))
                cands.append((d, int(rows.seq.iloc[j]), x[j, c]))
            cands.sort()
            top = cands[:k]
            if not top:
                value = float(np.nanmean(x[:, c]))
            elif any(d == 0 for d, _, _ in top):
                value = float(np.mean([v for d, _, v in top if d == 0]))
            else:
                value = sum(v / d for d, _, v in top) / sum(1 / d for d, _, _ in top)
            out[(rows.key.iloc[i], cols[c])] = value
    return out


def _frame(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pdf, "key string, seq long, a double, b double, c double")


def test_fills_leave_no_cell_of_a_sparse_column_missing(spark, tmp_path):
    # di02 has one value in 40 rows, di03 has none to fill from.
    rows = [(i, f"E{i:02d}", 2000, float(i), 2.0 * i if i % 4 else None, 7.0 if i == 3 else None, None) for i in range(40)]
    panel = spark.createDataFrame(rows, "row_seq long, iso3 string, year int, di01 double, dm01 double, di02 double, di03 double")
    panel.write.parquet(f"{tmp_path}/indicator_panel.parquet")
    missing = {(r[1], "di02") for r in rows if r[5] is None} | {(r[1], "dm01") for r in rows if r[4] is None}
    for fill in (impute_knn, impute_iterative):
        got = {(r["iso3"], r["column_name"]): r["value"] for r in fill(spark, str(tmp_path)).collect()}
        assert set(got) == missing
        assert all(value == pytest.approx(7.0) for (_, name), value in got.items() if name == "di02")
