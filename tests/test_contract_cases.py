"""Rankings, exports, merges and risk measures on small tables whose expected
results are written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import ordinal_rank
from ledgerlens.plans import facts_queries, validation_queries
from ledgerlens.risk.market import value_at_risk
from ledgerlens.sources.tables import FACTS_SCHEMA


def test_ranks_of_many_wide_rows_from_several_files(spark, tmp_path):
    rows = 400_000
    value = F.pmod(F.col("id") * 7919, F.lit(rows))
    spark.range(0, rows, 1, 7).select("id", value.alias("value"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("label")).write.parquet(str(tmp_path / "rows"))
    ranked = ordinal_rank(spark.read.parquet(str(tmp_path / "rows")), [], ["value"], size_col="size")
    assert ranked.count() == rows
    assert ranked.where((F.col("rank") != F.col("value") + 1) | (F.col("size") != rows)).count() == 0


def test_latest_year_without_values_gives_no_ranking(spark, tmp_path):
    empty = dict.fromkeys(FACTS_SCHEMA.fieldNames())
    index = "overall_financial_development_index"
    facts = [(1, "AAA", 2015, 0.4), (2, "BBB", 2015, 0.6), (3, "CCC", 2015, None), (4, "AAA", 2016, None)]
    rows = [empty | {"id": i, "country_code": c, "country_name": c, "year": y, index: v} for i, c, y, v in facts]
    spark.createDataFrame(rows, FACTS_SCHEMA).write.parquet(str(tmp_path / "development_facts.parquet"))
    got = [(r["list"], r["rank"], r["country_code"]) for r in facts_queries.top_bottom_k(spark, str(tmp_path)).collect()]
    assert sorted(got) == [("top15_2015", 1, "BBB"), ("top15_2015", 2, "AAA")]


def test_value_at_risk_keeps_instruments_without_returns(spark):
    tick = lambda i, name, day, price: (str(i), name, price, dt.datetime(2021, 1, day, 12))
    ticks = [tick(1, "ONE", 4, 10.0), tick(2, "TWO", 4, 100.0), tick(3, "TWO", 5, 90.0), tick(4, "TWO", 6, 90.0), tick(4, "TWO", 6, 90.0)]
    df = spark.createDataFrame(ticks, "data_id string, instrument_id string, price double, data_timestamp timestamp")
    got = {(r["instrument_id"], r["method"], r["confidence"], r["horizon_days"]): r["var"] for r in value_at_risk(df).collect()}
    assert {v for k, v in got.items() if k[0] == "ONE"} == {None}
    # Losses 0.1 and 0: their 99% quantile is 0.099.
    assert got["TWO", "historical", 0.99, 1] == pytest.approx(0.099)


def test_fold_summary_has_no_counts(spark, sf0001):
    rows = {r["fold"]: r for r in validation_queries.cross_validate(spark, sf0001).collect()}
    assert rows[0]["train_rows"] is None and rows[0]["test_rows"] is None
    assert rows[0]["mse"] == pytest.approx(sum(rows[k]["mse"] for k in rows if k) / (len(rows) - 1))
