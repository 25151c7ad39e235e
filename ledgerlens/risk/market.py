"""Market-risk measures over price ticks: tick validation and quarantine,
daily closes and losses, value-at-risk and its backtest.

Ticks are reduced per (instrument, day) by a grouped ``max_by`` before any
per-instrument window, so a benchmark instrument holding a large share of the
ticks is combined map-side; the per-instrument series then has one row per
calendar day, bounded by the length of the history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Confidence levels and their standard-normal quantiles for parametric VaR.
VAR_CONFIDENCES = (0.95, 0.99, 0.999)
NORMAL_QUANTILES = {0.95: 1.644854, 0.99: 2.326348, 0.999: 3.090232}
VAR_HORIZONS = (1, 10, 250)

# Stressed window of the history (spring 2020).
STRESS_WINDOW = ("2020-02-15", "2020-05-15")

# Basel traffic-light zones for 250 days at 99%: up to 4 green, up to 9 amber.
ZONE_LIMITS = (4, 9)


def tick_flags(ticks: DataFrame) -> DataFrame:
    """One row per data_id with its copy count and rule flags.  Copies of a
    data_id are exact, so the first copy's values stand for all of them."""
    per_id = ticks.groupBy("data_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.struct(*[F.col(c) for c in ticks.columns if c != "data_id"])).alias("t"),
    )
    t = per_id.select("data_id", "copies", "t.*")
    return t.withColumns(
        {
            "bad_price": F.col("price") <= 0,
            "crossed": F.coalesce(F.col("bid_price") > F.col("ask_price"), F.lit(False)),
            "missing_volume": F.col("volume").isNull(),
        }
    )


def validate_ticks(ticks: DataFrame) -> DataFrame:
    """Violations per rule, the rows breaking any of replayed, bad_price or
    crossed, and the clean row count."""
    flags = tick_flags(ticks)
    bad = F.col("bad_price") | F.col("crossed")
    agg = flags.agg(
        F.sum(F.col("copies") - 1).alias("replayed"),
        F.sum(F.when(F.col("bad_price"), F.col("copies")).otherwise(0)).alias("bad_price"),
        F.sum(F.when(F.col("crossed"), F.col("copies")).otherwise(0)).alias("crossed"),
        F.sum(F.when(F.col("missing_volume"), F.col("copies")).otherwise(0)).alias("missing_volume"),
        F.sum(F.when(bad, F.col("copies")).otherwise(F.col("copies") - 1)).alias("all"),
        F.sum("copies").alias("__rows"),
    )
    long = agg.selectExpr(
        "__rows",
        "stack(5, 'replayed', replayed, 'bad_price', bad_price, 'crossed', crossed, "
        "'missing_volume', missing_volume, 'all', `all`) AS (rule, violations)",
    )
    all_v = agg.select(F.col("all").alias("__all"), F.col("__rows").alias("__r"))
    return long.join(F.broadcast(all_v), how="inner", on=F.lit(True)).select(
        "rule", F.col("violations").cast("bigint"), (F.col("__r") - F.col("__all")).cast("bigint").alias("clean_rows")
    )


def split_ticks(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): clean holds the first copy of each data_id that
    breaks no rule; quarantine holds every offending row with its rule."""
    flags = tick_flags(ticks)
    cols = ticks.columns
    good = ~(F.col("bad_price") | F.col("crossed"))
    clean = flags.where(good).select(*cols)
    rule = F.when(F.col("bad_price"), "bad_price").when(F.col("crossed"), "crossed")
    offending = flags.where(~good).select(*cols, F.col("copies"), rule.alias("rule"))
    offending = offending.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    offending = offending.select(*cols, F.when(F.col("copy") > 1, "replayed").otherwise(F.col("rule")).alias("rule"))
    replays = flags.where(good & (F.col("copies") > 1)).withColumn(
        "copy", F.explode(F.sequence(F.lit(2), F.col("copies")))
    ).select(*cols, F.lit("replayed").alias("rule"))
    return clean, offending.unionByName(replays)


def daily_losses(ticks: DataFrame) -> DataFrame:
    """(instrument_id, day, close, ret, loss) from valid ticks; the day's close is its latest tick (ties by larger data_id)."""
    valid = ticks.where(F.col("price") > 0)
    closes = valid.groupBy("instrument_id", F.to_date("data_timestamp").alias("day")).agg(
        F.max_by(F.col("price").cast("double"), F.struct("data_timestamp", "data_id")).alias("close")
    )
    w = Window.partitionBy("instrument_id").orderBy("day")
    ret = F.try_divide(F.col("close"), F.lag("close").over(w)) - 1.0
    out = closes.withColumn("ret", ret).where(F.col("ret").isNotNull())
    return out.withColumn("loss", -F.col("ret"))


def value_at_risk(ticks: DataFrame) -> DataFrame:
    """Historical, parametric and stressed VaR per instrument at each
    confidence and horizon (square-root-of-time scaling).  Instruments with
    too few returns stay, with NULLs."""
    losses = daily_losses(ticks)
    lo, hi = STRESS_WINDOW
    in_stress = F.col("day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    confs = list(VAR_CONFIDENCES)
    per = losses.groupBy("instrument_id").agg(
        F.count("loss").alias("n"),
        F.percentile("loss", F.array(*[F.lit(c) for c in confs])).alias("hist"),
        F.avg("ret").alias("m"),
        F.stddev_samp("ret").alias("s"),
        F.count_if(in_stress).alias("n_stress"),
        F.percentile(F.when(in_stress, F.col("loss")), F.array(*[F.lit(c) for c in confs])).alias("stress"),
    )
    per = ticks.select("instrument_id").distinct().join(per, on="instrument_id", how="left")
    rows = []
    for i, c in enumerate(confs):
        for h in VAR_HORIZONS:
            root = math.sqrt(h)
            hist = F.when(F.col("n") >= 2, F.col("hist")[i] * root)
            para = F.when(F.col("n") >= 2, (NORMAL_QUANTILES[c] * F.col("s") - F.col("m")) * root)
            stress = F.when(F.col("n_stress") >= 2, F.col("stress")[i] * root)
            for method, value in (("historical", hist), ("parametric", para), ("stressed", stress)):
                rows.append(
                    F.struct(
                        F.lit(method).alias("method"), F.lit(c).alias("confidence"),
                        F.lit(h).alias("horizon_days"), value.alias("var"),
                    )
                )
    return per.select("instrument_id", F.explode(F.array(*rows)).alias("r")).select("instrument_id", "r.*")


def var_backtest(ticks: DataFrame, window: int = 250, confidence: float = 0.99) -> DataFrame:
    """Exceptions of the trailing-window VaR over each instrument's last
    ``window`` testable days, with the traffic-light zone."""
    losses = daily_losses(ticks)
    w = Window.partitionBy("instrument_id").orderBy("day")
    trailing = w.rowsBetween(-window, -1)
    tested = losses.withColumns(
        {
            "__prior": F.count("loss").over(trailing),
            "__var": F.percentile("loss", F.lit(confidence)).over(trailing),
        }
    ).where(F.col("__prior") >= window)
    tested = tested.withColumn("__rev", F.row_number().over(Window.partitionBy("instrument_id").orderBy(F.col("day").desc())))
    last = tested.where(F.col("__rev") <= window)
    green, amber = ZONE_LIMITS
    agg = last.groupBy("instrument_id").agg(
        F.count(F.lit(1)).cast("int").alias("test_days"),
        F.count_if(F.col("loss") > F.col("__var")).cast("int").alias("exceptions"),
    )
    zone = F.when(F.col("exceptions") <= green, "Green").when(F.col("exceptions") <= amber, "Amber").otherwise("Red")
    return agg.withColumn("zone", zone)
