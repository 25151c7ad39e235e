"""Liquidity, capital, risk-appetite and scenario measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import attach_one_row, latest_period_rows

AMOUNT_TYPE = "decimal(25,2)"

# Regulatory minima: tier-1 capital ratio and leverage ratio.
MIN_CAPITAL_RATIO = 0.08
MIN_LEVERAGE_RATIO = 0.03
# Share of outflows that inflows may offset in the coverage ratio.
INFLOW_CAP = 0.75
LIQUID_TYPES = ("bond", "currency")
GAP_HORIZONS = (30, 90, 365)

# Risk appetite: metric -> limit.  Utilisation from 0.70 of a limit is 'Monitor'.
APPETITE_LIMITS = {"credit_risk": 0.08, "concentration_risk": 0.25}
MONITOR_FROM = 0.70

# Named portfolio shocks: (scenario, loss driver, increase, probability).
PORTFOLIO_SCENARIOS = (
    ("recession_mild", "credit", 0.35, 0.25),
    ("interest_rate_shock", "market", 0.65, 0.15),
)


def _zero():
    return F.lit(0).cast(AMOUNT_TYPE)


def liquidity_ratios(cash_flows: DataFrame, funding: DataFrame, positions: DataFrame,
                     as_of: str = "2021-12-31") -> DataFrame:
    """Per currency at ``as_of``: liquid assets, coverage ratio, stable funding
    ratio and cumulative funding gaps."""
    asof = F.lit(dt.date.fromisoformat(as_of))
    latest = latest_period_rows(positions, "position_date")
    liquid = latest.groupBy("currency").agg(
        F.sum(F.when(F.col("instrument_type").isin(*LIQUID_TYPES) & (F.col("market_value") > 0), F.col("market_value")))
        .cast(AMOUNT_TYPE).alias("liquid_assets"),
        F.sum(F.abs(F.col("market_value")).cast("double") * F.coalesce(F.col("risk_weight").cast("double"), F.lit(1.0)))
        .alias("required"),
    )
    inflow = F.col("cash_flow_type") == "inflow"
    outflow = F.col("cash_flow_type") == "outflow"

    def within(days: int):
        return F.col("expected_date") <= F.date_add(asof, days)

    haircut = F.coalesce(F.col("stress_haircut").cast("double"), F.lit(0.0))
    flows_aggs = [
        F.sum(F.when(inflow & within(30), F.col("amount").cast("double") * (1.0 - haircut))).alias("in30"),
        F.sum(F.when(outflow & within(30), F.col("amount").cast("double"))).alias("out30"),
    ]
    for d in GAP_HORIZONS:
        signed = F.when(inflow, F.col("amount")).when(outflow, -F.col("amount"))
        flows_aggs.append(F.sum(F.when(within(d), signed)).cast(AMOUNT_TYPE).alias(f"gap_{d}"))
    flows = cash_flows.groupBy("currency").agg(*flows_aggs)
    avail = funding.groupBy("currency").agg(
        F.sum(F.col("amount").cast("double") * F.coalesce(F.col("stability_factor").cast("double"), F.lit(0.0))).alias("available")
    )
    currencies = (
        positions.select("currency").union(cash_flows.select("currency")).union(funding.select("currency")).distinct()
    )
    j = currencies.join(liquid, "currency", "left").join(flows, "currency", "left").join(avail, "currency", "left")
    liquid_d = F.coalesce(F.col("liquid_assets"), _zero())
    out30 = F.coalesce(F.col("out30"), F.lit(0.0))
    in30 = F.coalesce(F.col("in30"), F.lit(0.0))
    divisor = out30 - F.least(in30, INFLOW_CAP * out30)
    required = F.coalesce(F.col("required"), F.lit(0.0))
    return j.select(
        "currency",
        liquid_d.alias("liquid_assets"),
        F.when(divisor != 0, liquid_d.cast("double") / divisor).alias("lcr"),
        F.when(required != 0, F.coalesce(F.col("available"), F.lit(0.0)) / required).alias("nsfr"),
        *[F.coalesce(F.col(f"gap_{d}"), _zero()).alias(f"gap_{d}") for d in GAP_HORIZONS],
    )


def total_capital(funding: DataFrame) -> DataFrame:
    return funding.agg(F.sum(F.when(F.col("funding_type") == "capital", F.col("amount"))).cast("double").alias("capital"))


def capital_compliance(positions: DataFrame, funding: DataFrame) -> DataFrame:
    """Per position date: value, exposure-based ratios, buffers and status."""
    per = positions.groupBy("position_date").agg(
        F.sum("market_value").cast(AMOUNT_TYPE).alias("portfolio_value"),
        F.sum(F.abs("market_value")).cast("double").alias("__exposure"),
        F.sum(F.abs(F.col("market_value")).cast("double") * F.coalesce(F.col("risk_weight").cast("double"), F.lit(1.0))).alias("rwa"),
    )
    j = attach_one_row(per, total_capital(funding))
    cap_ratio = F.when(F.col("rwa") != 0, F.col("capital") / F.col("rwa"))
    lev_ratio = F.when(F.col("__exposure") != 0, F.col("capital") / F.col("__exposure"))
    out = j.select(
        "position_date", "portfolio_value", "rwa", cap_ratio.alias("capital_ratio"), lev_ratio.alias("leverage_ratio"),
    ).withColumns(
        {
            "capital_buffer": F.col("capital_ratio") - MIN_CAPITAL_RATIO,
            "leverage_buffer": F.col("leverage_ratio") - MIN_LEVERAGE_RATIO,
        }
    )
    ok = (F.col("capital_buffer") >= 0) & (F.col("leverage_buffer") >= 0)
    return out.withColumn("status", F.when(ok, "compliant").otherwise("breach"))


def appetite_utilization(portfolio: DataFrame, concentration: DataFrame) -> DataFrame:
    """Utilisation of the credit and concentration limits, with a status."""
    credit = portfolio.where(F.col("segment").isNull()).select(F.lit("credit_risk").alias("metric"), F.col("pd").alias("current"))
    conc = concentration.select(F.lit("concentration_risk").alias("metric"), F.col("max_segment_share").alias("current"))
    rows = credit.unionByName(conc)
    limits = rows.sparkSession.createDataFrame(list(APPETITE_LIMITS.items()), "metric string, limit double")
    j = rows.join(F.broadcast(limits), on="metric", how="inner")
    util = F.col("current") / F.col("limit")
    status = F.when(util >= 1, "Breach").when(util >= MONITOR_FROM, "Monitor").otherwise("Within Appetite")
    return j.select("metric", "current", "limit", util.alias("utilization"), status.alias("status"))


def portfolio_scenarios(portfolio: DataFrame, var: DataFrame, positions: DataFrame, funding: DataFrame) -> DataFrame:
    """Base, stressed and probability-weighted loss of each named shock, and
    its impact on capital."""
    credit = portfolio.where(F.col("segment").isNull()).select(F.col("expected_loss").alias("credit"))
    var99 = var.where((F.col("method") == "historical") & (F.col("confidence") == 0.99) & (F.col("horizon_days") == 1))
    latest = latest_period_rows(positions, "position_date")
    market = latest.join(var99.select("instrument_id", "var"), on="instrument_id", how="left").agg(
        F.coalesce(F.sum(F.abs(F.col("market_value")).cast("double") * F.coalesce(F.col("var"), F.lit(0.0))), F.lit(0.0)).alias("market")
    )
    bases = attach_one_row(attach_one_row(credit, market), total_capital(funding))
    spark = portfolio.sparkSession
    scen = spark.createDataFrame(list(PORTFOLIO_SCENARIOS), "scenario string, driver string, increase double, probability double")
    j = attach_one_row(scen, bases)
    base = F.when(F.col("driver") == "credit", F.col("credit")).otherwise(F.col("market"))
    stressed = base * (1 + F.col("increase"))
    impact = stressed - base
    return j.select(
        "scenario", base.alias("base"), stressed.alias("stressed"), impact.alias("impact"),
        F.try_divide(-impact, F.col("capital")).alias("capital_impact"),
        (impact * F.col("probability")).alias("weighted_impact"),
    )
