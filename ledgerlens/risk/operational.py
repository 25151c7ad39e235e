"""Operational-risk measures: key-risk-indicator status, loss aggregates and
monthly loss trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import attach_one_row

AMOUNT_TYPE = "decimal(25,2)"

# Loss severity band edges: low from 10,000, medium from 100,000, high from 1,000,000.
SEVERITY_EDGES = (10_000, 100_000, 1_000_000)


def threshold_status(kris: DataFrame) -> DataFrame:
    """Green / Amber / Red of each series' latest value (latest date, ties by
    greatest kri_id); the direction follows the thresholds."""
    cols = kris.columns
    latest = kris.groupBy("kri_name", "business_line").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c not in ("kri_name", "business_line")]),
                 F.struct("measurement_date", "kri_id")).alias("r")
    ).select("kri_name", "business_line", "r.*")
    v, g, a, r = F.col("kri_value"), F.col("threshold_green"), F.col("threshold_amber"), F.col("threshold_red")
    higher = (
        F.when(v >= r, "Red").when(a.isNotNull() & (v >= a), "Amber").otherwise("Green")
    )
    lower = (
        F.when(v <= r, "Red").when(a.isNotNull() & (v <= a), "Amber").otherwise("Green")
    )
    status = (
        F.when(g.isNull() | r.isNull() | (g == r), "Unknown").when(r > g, higher).otherwise(lower)
    )
    return latest.select(
        "kri_name", "business_line", "measurement_date", "kri_value", status.alias("status"),
        status.isin("Amber", "Red").alias("alert"),
    )


def net_loss(recovery_default: float = 0.0):
    return F.col("loss_amount") - F.coalesce(F.col("recovery_amount"), F.lit(recovery_default).cast("decimal(15,2)"))


def operational_losses(events: DataFrame) -> DataFrame:
    """Gross, recovered and net losses with severity band counts per
    (business line, event type, month, currency); exact decimals."""
    low, mid, high = SEVERITY_EDGES
    amt = F.col("loss_amount")
    rec = F.coalesce(F.col("recovery_amount"), F.lit(0).cast("decimal(15,2)"))
    grouped = events.groupBy("business_line", "event_type", F.trunc("event_date", "month").alias("month"), "currency")
    return grouped.agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(amt).cast(AMOUNT_TYPE).alias("gross"),
        F.sum(rec).cast(AMOUNT_TYPE).alias("recovered"),
        F.sum(amt - rec).cast(AMOUNT_TYPE).alias("net"),
        F.count_if((amt >= low) & (amt < mid)).alias("events_low"),
        F.count_if((amt >= mid) & (amt < high)).alias("events_medium"),
        F.count_if(amt >= high).alias("events_high"),
    )


def monthly_net_series(events: DataFrame) -> DataFrame:
    """(business_line, month, t, net): every month from the first to the last
    event month of the table, 0 where a line had no events."""
    monthly = events.groupBy("business_line", F.trunc("event_date", "month").alias("month")).agg(
        F.sum(net_loss()).cast("double").alias("net")
    )
    bounds = events.agg(
        F.min(F.trunc("event_date", "month")).alias("__first"), F.max(F.trunc("event_date", "month")).alias("__last")
    )
    lines = attach_one_row(events.select("business_line").distinct(), bounds)
    grid = lines.select(
        "business_line", "__first",
        F.explode(F.sequence("__first", "__last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    grid = grid.withColumn("t", F.months_between("month", "__first").cast("int")).drop("__first")
    return grid.join(monthly, on=["business_line", "month"], how="left").withColumn(
        "net", F.coalesce(F.col("net"), F.lit(0.0))
    )


def risk_trend(events: DataFrame) -> DataFrame:
    """Least-squares trend of monthly net loss per business line, its
    direction, the last month-on-month change and a next-month projection."""
    s = monthly_net_series(events)
    per = s.groupBy("business_line").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.regr_slope("net", "t").alias("slope"),
        F.regr_intercept("net", "t").alias("intercept"),
        F.max("t").alias("__last_t"),
        F.max_by("net", "t").alias("__last"),
    )
    prev = s.join(per.select("business_line", "__last_t"), on="business_line").where(
        F.col("t") == F.col("__last_t") - 1
    ).select("business_line", F.col("net").alias("__prev"))
    out = per.join(prev, on="business_line", how="left")
    direction = F.when(F.col("slope") > 0, "increasing").when(F.col("slope") < 0, "decreasing").otherwise("stable")
    return out.select(
        "business_line", "months", "slope", direction.alias("direction"),
        (F.col("__last") - F.col("__prev")).alias("last_change"),
        (F.col("intercept") + F.col("slope") * (F.col("__last_t") + 1)).alias("projection"),
    )
