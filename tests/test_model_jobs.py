"""Model jobs use all cores whatever the layout of the table file, and keep only
the columns that they need."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerlens.sources.tables import spread_rows


def test_rows_of_one_part_are_dealt_to_all_cores(spark):
    rows = spark.range(0, 1000, numPartitions=1)
    spread = spread_rows(rows, "id", least=100)
    assert spread.rdd.getNumPartitions() == min(10, spark.sparkContext.defaultParallelism)
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
    assert spread.collect() == spread.collect()
    assert spread_rows(rows, "id", least=600) is rows
