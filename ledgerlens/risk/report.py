"""Headline figures of all risk dimensions in one short table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import attach_one_row

# Upper limits of a default rate's green and yellow zones.
DEFAULT_RATE_ZONES = (0.05, 0.15)
# Share of the largest customer segment above which it is red.
SEGMENT_LIMIT = 0.25
# Lower limits of the green and yellow zones of ratios that should be high.
CAPITAL_ZONES = (0.12, 0.10)
COVERAGE_ZONES = (1.2, 1.1)


def _at_least(value: Column, zones: tuple[float, float]) -> Column:
    return F.when(value >= zones[0], "Green").when(value >= zones[1], "Yellow").when(value.isNotNull(), "Red")


def _default_rate_status(value: Column) -> Column:
    green, yellow = DEFAULT_RATE_ZONES
    return F.when(value < green, "Green").when(value < yellow, "Yellow").when(value.isNotNull(), "Red")


def risk_report(credit: DataFrame, concentration: DataFrame, capital: DataFrame, liquidity: DataFrame,
                indicators: DataFrame) -> DataFrame:
    """Eight rows: dimension, metric, value and traffic-light status.

    Takes the results of the credit portfolio, its concentration, capital
    compliance, liquidity ratios and the status of key risk indicators.  A
    figure without data keeps its row with a NULL value."""
    latest = F.max_by(F.struct("portfolio_value", "rwa", "capital_ratio"), "position_date")
    # Aggregates without keys give one row each, also for an empty table.
    figures = [
        credit.where("segment IS NULL").agg(F.max("expected_loss").alias("expected_loss"), F.max("pd").alias("default_rate")),
        concentration.agg(F.max("max_segment_share").alias("largest_segment_share")),
        capital.agg(latest.alias("latest")).select("latest.*"),
        liquidity.agg(F.min("lcr").alias("coverage_ratio")),
        indicators.agg(F.count_if(F.col("status") == "Red").alias("red_indicators")),
    ]
    share = F.col("largest_segment_share")
    rows = [
        ("credit", "expected_loss", F.col("expected_loss"), None),
        ("credit", "default_rate", F.col("default_rate"), _default_rate_status(F.col("default_rate"))),
        ("credit", "largest_segment_share", share, F.when(share > SEGMENT_LIMIT, "Red").when(share.isNotNull(), "Green")),
        ("market", "portfolio_value", F.col("portfolio_value"), None),
        ("market", "risk_weighted_assets", F.col("rwa"), None),
        ("market", "capital_ratio", F.col("capital_ratio"), _at_least(F.col("capital_ratio"), CAPITAL_ZONES)),
        ("liquidity", "coverage_ratio", F.col("coverage_ratio"), _at_least(F.col("coverage_ratio"), COVERAGE_ZONES)),
        ("operational", "red_indicators", F.col("red_indicators"), None),
    ]
    structs = [
        F.struct(
            F.lit(dimension).alias("dimension"),
            F.lit(metric).alias("metric"),
            value.cast("double").alias("value"),
            (F.lit(None).cast("string") if status is None else status).alias("status"),
        )
        for dimension, metric, value, status in rows
    ]
    return reduce(attach_one_row, figures).select(F.inline(F.array(*structs)))
