"""Positions against market prices: marking to the last known price, and the
value-at-risk of whole portfolios.

Ticks are first reduced to one row per instrument and day, which combines on
the map side.  What follows works on daily series, whose length is bounded by
the calendar and not by the number of ticks or positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import latest_period_rows
from ledgerlens.risk.market import STRESS_WINDOW, VAR_CONFIDENCES, daily_losses

STRESS_CONFIDENCE = 0.99


def last_prices(ticks: DataFrame, dates: DataFrame) -> DataFrame:
    """The last valid price known at the end of each of ``dates``.

    ``dates`` has distinct rows (instrument_id, day).  Returns them with price
    and price_time, both NULL where no tick came before."""
    closes = (
        ticks.where(F.col("price") > 0)
        .groupBy("instrument_id", F.to_date("data_timestamp").alias("day"))
        .agg(F.max(F.struct("data_timestamp", "data_id", "price")).alias("tick"))
    )
    asked = dates.select("instrument_id", "day", F.lit(True).alias("asked"))
    series = closes.join(asked, ["instrument_id", "day"], "full_outer")
    until = Window.partitionBy("instrument_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = series.withColumn("tick", F.last("tick", ignorenulls=True).over(until)).where("asked")
    return known.select("instrument_id", "day", "tick.price", F.col("tick.data_timestamp").alias("price_time"))


def mark_positions(positions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each position valued at the last price known on its date, with the
    price's age and the difference to the booked value."""
    rows = positions.select("position_id", "instrument_id", "position_size", "market_value", F.col("position_date").alias("day"))
    dates = rows.select("instrument_id", "day").where("instrument_id IS NOT NULL AND day IS NOT NULL").distinct()
    marked = F.col("position_size") * F.col("price")
    return rows.join(last_prices(ticks, dates), ["instrument_id", "day"], "left").select(
        "position_id",
        "price",
        F.col("price_time").cast("timestamp_ntz").alias("price_time"),
        F.datediff("day", F.to_date("price_time")).alias("age_days"),
        marked.alias("marked_value"),
        (marked - F.col("market_value")).alias("difference"),
    )


def portfolio_value_at_risk(positions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Quantiles of each portfolio's daily loss, had it held its latest
    positions throughout the price history."""
    latest = latest_period_rows(positions, "position_date").select("portfolio_id", "instrument_id", "market_value")
    gross = latest.groupBy("portfolio_id").agg(F.sum(F.abs("market_value")).cast("decimal(25,2)").alias("gross"))
    held = latest.groupBy("portfolio_id", "instrument_id").agg(F.sum("market_value").cast("double").alias("value"))
    losses = (
        held.join(daily_losses(ticks).select("instrument_id", "day", "loss"), "instrument_id")
        .groupBy("portfolio_id", "day")
        .agg(F.sum(F.col("value") * F.col("loss")).alias("loss"))
    )
    stressed = F.col("day").between(*[F.lit(d).cast("date") for d in STRESS_WINDOW])
    # One value per calendar day and portfolio, so exact quantiles stay small.
    risk = losses.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile("loss", F.array(*[F.lit(c) for c in VAR_CONFIDENCES])).alias("daily"),
        F.count_if(stressed).alias("stress_days"),
        F.percentile(F.when(stressed, F.col("loss")), F.lit(STRESS_CONFIDENCE)).alias("stress"),
    )
    names = ("daily_var_95", "daily_var_99", "daily_var_999")
    return gross.join(risk, gross["portfolio_id"].eqNullSafe(risk["portfolio_id"]), "left").select(
        gross["portfolio_id"],
        "gross",
        F.coalesce("days", F.lit(0)).cast("int").alias("days"),
        *[F.when(F.col("days") >= 2, F.col("daily")[i]).alias(name) for i, name in enumerate(names)],
        F.when(F.col("stress_days") >= 2, F.col("stress")).alias("stress_var"),
    )
