"""Every job with a ``<NAME>_SQL`` statement beside it returns the same rows
as that statement run on DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.oracle import assert_same_rows, duck

MODULES = ["ledgerlens.plans.facts_queries", "ledgerlens.plans.panel_queries", "ledgerlens.plans.risk_queries",
           "ledgerlens.plans.validation_queries"]


def _cases():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ImportError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if fn is not None:
                    out.append(pytest.param(mod, attr, fn, id=attr[: -len("_SQL")].lower()))
    return out


@pytest.mark.parametrize("mod,attr,fn", _cases())
def test_job_matches_statement(spark, sf001, mod, attr, fn):
    expected = duck(sf001, getattr(mod, attr))
    assert_same_rows(fn(spark, sf001), expected)


@pytest.mark.parametrize("mod,attr,fn", _cases())
def test_job_matches_statement_on_odd_rows(spark, data_root, mod, attr, fn):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the test data")
    expected = duck(odd, getattr(mod, attr))
    assert_same_rows(fn(spark, odd), expected)
