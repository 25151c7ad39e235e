"""Marked positions, portfolio risk, price bars, the risk report and panel
revisions on small tables whose expected results are written out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators.revisions import cell_changes
from ledgerlens.risk.positions import mark_positions, portfolio_value_at_risk
from ledgerlens.risk.report import risk_report
from ledgerlens.session import new_run_dir
from ledgerlens.streaming.daily_bars import update_bars

TICKS = (
    "data_id string, instrument_id string, price decimal(15,6), volume bigint, bid_price decimal(15,6), "
    "ask_price decimal(15,6), data_timestamp timestamp_ntz"
)
POSITIONS = (
    "position_id string, instrument_id string, position_size decimal(15,2), market_value decimal(15,2), "
    "portfolio_id string, position_date date"
)


def tick(data_id, instrument, price, day, hour=12, volume=None, bid=None, ask=None):
    money = [None if v is None else Decimal(str(v)) for v in (price, bid, ask)]
    return data_id, instrument, money[0], volume, money[1], money[2], dt.datetime(2021, 1, day, hour)


def position(name, instrument, size, value, portfolio="P", day=10):
    return name, instrument, Decimal(size), Decimal(value), portfolio, dt.date(2021, 1, day)


def test_positions_take_the_last_price_known_on_their_date(spark):
    ticks = [
        tick("a", "ONE", 10, 4), tick("b", "ONE", 11, 8, 9), tick("c", "ONE", 12, 8, 9), tick("c", "ONE", 12, 8, 9),
        tick("d", "ONE", 0, 9), tick("e", "ONE", 99, 11), tick("f", "TWO", 5, 11),
    ]
    held = [position("p1", "ONE", "-2", "-20"), position("p2", "ONE", "3", "30", day=8), position("p3", "TWO", "1", "1"), position("p4", "one", "1", "1")]
    got = mark_positions(spark.createDataFrame(held, POSITIONS), spark.createDataFrame(ticks, TICKS))
    assert got.schema["marked_value"].dataType.simpleString() == "decimal(31,8)"
    assert got.schema["difference"].dataType.simpleString() == "decimal(32,8)"
    rows = {r["position_id"]: tuple(r)[1:] for r in got.collect()}
    at = dt.datetime(2021, 1, 8, 9)
    assert rows["p1"] == (12, at, 2, -24, -4)
    assert rows["p2"] == (12, at, 0, 36, 6)
    assert rows["p3"] == rows["p4"] == (None,) * 5


def test_portfolio_loss_nets_long_and_short_positions(spark):
    ticks = [tick("a", "ONE", 10, 4), tick("b", "ONE", 9, 5), tick("c", "ONE", 9, 6), tick("d", "TWO", 10, 4), tick("e", "TWO", 8, 5)]
    held = [
        position("p1", "ONE", "1", "100"), position("p2", "TWO", "-1", "-100"), position("p3", "TWO", "1", "50", "Q"),
        position("p4", "NONE", "1", "70", "R"), position("old", "ONE", "1", "900", "P", 9),
    ]
    got = portfolio_value_at_risk(spark.createDataFrame(held, POSITIONS), spark.createDataFrame(ticks, TICKS))
    rows = {r["portfolio_id"]: r.asDict() for r in got.collect()}
    # P loses 10 on ONE and gains 20 on TWO on the 5th, and nothing on the 6th.
    assert (rows["P"]["gross"], rows["P"]["days"]) == (200, 2)
    assert rows["P"]["daily_var_95"] == pytest.approx(-0.5)
    assert rows["P"]["stress_var"] is None
    assert (rows["Q"]["days"], rows["Q"]["daily_var_99"]) == (1, None)
    assert (rows["R"]["gross"], rows["R"]["days"], rows["R"]["daily_var_95"]) == (70, 0, None)


def test_bars_survive_replays_late_ticks_and_a_restart(spark):
    run = new_run_dir(spark, "bars-test")
    first = [tick("b", "ONE", 11, 4, 10, 5, 10, 12), tick("c", "ONE", 9, 4, 15, None, 13, 12), tick("b", "ONE", 11, 4, 10, 5, 10, 12)]
    later = [tick("b", "ONE", 11, 4, 10, 5, 10, 12), tick("a", "ONE", 10, 4, 8, 7, 9, 10), tick("z", "ONE", 0, 4, 20), tick("d", "TWO", 3, 5)]

    def arrive_and_read(ticks):
        spark.createDataFrame(ticks, TICKS).coalesce(1).write.mode("append").parquet(f"{run}/ticks")
        return {(r[0], r[1].day): tuple(r)[2:] for r in update_bars(spark, f"{run}/ticks", f"{run}/bars", f"{run}/checkpoint", 1).collect()}

    assert arrive_and_read(first) == {("ONE", 4): (2, 11, 11, 9, 9, 5, 2.0)}
    expected = {("ONE", 4): (3, 10, 11, 9, 9, 12, 1.5), ("TWO", 5): (1, 3, 3, 3, 3, None, None)}
    assert arrive_and_read(later) == expected
    assert arrive_and_read(first + later) == expected


def test_report_keeps_rows_without_figures(spark):
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    credit = table("segment string, expected_loss double, pd double", (None, 50.0, 0.1), ("retail", 20.0, 0.9))
    capital = table(
        "position_date date, portfolio_value decimal(25,2), rwa double, capital_ratio double",
        (dt.date(2021, 1, 1), Decimal(1), 1.0, 0.5), (dt.date(2021, 2, 1), Decimal(7), 9.0, 0.11),
    )
    indicators = table("status string", ("Red",), ("Green",), ("Red",))
    got = risk_report(credit, table("max_segment_share double", (0.3,)), capital, table("lcr double"), indicators)
    assert [tuple(r) for r in got.collect()] == [
        ("credit", "expected_loss", 50.0, None), ("credit", "default_rate", 0.1, "Yellow"),
        ("credit", "largest_segment_share", 0.3, "Red"), ("market", "portfolio_value", 7.0, None),
        ("market", "risk_weighted_assets", 9.0, None), ("market", "capital_ratio", 0.11, "Yellow"),
        ("liquidity", "coverage_ratio", None, None), ("operational", "red_indicators", 2.0, None),
    ]


def test_each_revision_names_the_value_before_it(spark):
    nan = float("nan")
    panel = spark.createDataFrame([("AAA", 2020, 1.0, nan, 1), ("AAA", 2020, 9.0, 9.0, 2)], "iso3 string, year int, di01 double, di02 double, row_seq bigint")
    day = [dt.datetime(2022, 1, d) for d in range(1, 4)]
    arrivals = spark.createDataFrame(
        [
            ("f", 1, day[0], "AAA", 2020, 5.0, 5.0), ("f", 2, day[0], "AAA", 2020, 1.0, 2.0), ("f", 2, day[0], "AAA", 2020, 1.0, 2.0),
            ("g", 1, day[1], "AAA", 2020, None, 2.0), ("g", 1, day[2], "AAA", 2020, nan, 2.0), ("g", 2, day[1], "BBB", 2022, 3.0, None),
        ],
        "source_file string, file_line bigint, arrived_at timestamp_ntz, iso3 string, year int, di01 double, di02 double",
    )
    got = sorted(tuple(r) for r in cell_changes(panel, arrivals, ["di01", "di02"]).collect())
    assert got == [
        ("AAA", 2020, "di01", day[1], "g", 1.0, None),
        ("AAA", 2020, "di02", day[0], "f", None, 2.0),
        ("BBB", 2022, "di01", day[1], "g", None, 3.0),
    ]
