"""Per-entity window operators against pandas computations on small panels
built by the tests, with unordered input, gaps and a short entity."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import cleaning

SCHEMA = "e string, year int, x double"


def _panel():
    rows = [
        ("A", 2003, 4.0), ("A", 2000, 1.0), ("A", 2001, None), ("A", 2002, None), ("A", 2004, None),
        ("A", 2005, 10.0), ("A", 2006, None),
        ("B", 2001, None), ("B", 2002, 2.0), ("B", 2003, 3.0), ("B", 2004, 5.0), ("B", 2005, 8.0),
        ("C", 2010, 1.0), ("C", 2011, None),
    ]
    return rows


def _by_key(pdf: pd.DataFrame, col: str) -> dict:
    return {(r.e, int(r.year)): (None if pd.isna(getattr(r, col)) else float(getattr(r, col)))
            for r in pdf.itertuples()}


def _pandas_series():
    pdf = pd.DataFrame(_panel(), columns=["e", "year", "x"]).sort_values(["e", "year"]).reset_index(drop=True)
    return pdf


def test_first_row_per_key_keeps_smallest_sequence(spark):
    rows = [("A", 2000, 3, 1.0), ("A", 2000, 1, 2.0), ("A", 2000, 2, 3.0), ("B", 2000, 5, None), ("B", 2001, 4, 4.0)]
    df = spark.createDataFrame(rows, "iso3 string, year int, row_seq int, x double")
    got = {(r.iso3, r.year): (r.row_seq, r.x) for r in cleaning.dedupe_keys(df).collect()}
    assert got == {("A", 2000): (1, 2.0), ("B", 2000): (5, None), ("B", 2001): (4, 4.0)}
