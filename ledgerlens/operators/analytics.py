"""Exploration and dashboard aggregates over a facts table.

Rankings use ``row_number`` per indicator followed by a filter on the rank,
which Spark turns into a per-partition group limit before the shuffle; a
global top-k is ``orderBy(...).limit(k)`` (a partial top-k per task).
Per-group statistics are aggregates joined back after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import pearson
from ledgerlens.operators.cleaning import attach_one_row
from ledgerlens.operators.quantiles import quantile_table


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "indicator",
            value: str = "value") -> DataFrame:
    """Long form (ids..., name, value) of the given double columns."""
    return df.unpivot(list(ids), [F.col(c).cast("double").alias(c) for c in columns], name, value)


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_a, col_b, n, r) for every ordered pair, on pairwise-complete rows,
    from one aggregate over the table."""
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for k, (a, b) in enumerate(pairs):
        aggs.append(F.struct(F.regr_count(F.col(b), F.col(a)).alias("n"), pearson(a, b).alias("r")).alias(f"p{k}"))
    wide = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"p{k}.n").alias("n"), F.col(f"p{k}.r").alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"p{k}.n").alias("n"), F.col(f"p{k}.r").alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.col_a", "p.col_b", F.col("p.n").cast("bigint").alias("n"), "p.r")


def yearly_trend(df: DataFrame, columns: Sequence[str], period: str = "year") -> DataFrame:
    """Per column: first/last yearly mean, their years, std of yearly means,
    number of years and the compound annual growth rate (percent)."""
    long = unpivot(df, [period], columns)
    yearly = (
        long.groupBy("indicator", period).agg(F.avg("value").alias("m")).where(F.col("m").isNotNull())
    )
    per = yearly.groupBy("indicator").agg(
        F.min(period).cast("int").alias("first_year"),
        F.max(period).cast("int").alias("last_year"),
        F.min_by("m", period).alias("first_value"),
        F.max_by("m", period).alias("last_value"),
        F.stddev_samp("m").alias("std"),
        F.count(F.lit(1)).alias("years"),
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "indicator string")
    out = names.join(per, on="indicator", how="left")
    ratio = F.try_divide(F.col("last_value"), F.col("first_value"))
    span = (F.col("last_year") - F.col("first_year")).cast("double")
    cagr = (
        F.when(F.col("first_value").isNull() | F.col("last_value").isNull(), F.lit(None).cast("double"))
        .when((F.col("first_value") == 0) | (F.col("last_value") == 0), F.lit(None).cast("double"))
        .when(span == 0, F.lit(0.0))
        .when(ratio < 0, F.lit(None).cast("double"))
        .otherwise(100.0 * (F.pow(ratio, 1.0 / span) - 1.0))
    )
    return out.select(
        "indicator", "first_year", "last_year", "first_value", "last_value",
        F.when(F.col("years") >= 2, F.col("std")).alias("std"),
        F.coalesce(F.col("years"), F.lit(0)).cast("bigint").alias("years"),
        cagr.alias("cagr"),
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal bins over [min, max]; the maximum falls in the
    last bin; every bin appears.  Bin edges are compared exactly."""
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    j = attach_one_row(vals, bounds)
    raw = F.floor((F.col("v") - F.col("lo")) / w).cast("int") + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    j = j.withColumn("b", b)

    def edge(k: Column) -> Column:
        return F.col("lo") + (k - 1) * w

    fixed = (
        F.when((F.col("b") > 1) & (F.col("v") < edge(F.col("b"))), F.col("b") - 1)
        .when((F.col("b") < bins) & (F.col("v") >= edge(F.col("b") + 1)), F.col("b") + 1)
        .otherwise(F.col("b"))
    )
    j = j.withColumn("b", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(fixed))
    counts = j.groupBy("b").agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    grid = attach_one_row(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), bounds)
    grid = grid.withColumns(
        {
            "lower": F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins,
            "upper": F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins,
        }
    )
    return grid.join(F.broadcast(counts), grid["bin"] == counts["b"], "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per non-NULL group: n, quartiles, whiskers and the count of values
    outside the 1.5 IQR fences."""
    vals = df.select(group, F.col(value).alias("v")).where(F.col(group).isNotNull() & F.col("v").isNotNull())
    stats = quantile_table(vals, group, "v", [0.25, 0.5, 0.75])
    stats = stats.select(
        group, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    j = vals.join(stats, on=group, how="inner")
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    return j.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"),
    )


def ranked_lists(long: DataFrame, part: str, k: int, value: str, ties: Sequence[Column]) -> DataFrame:
    """Per ``part``: rows ranked ``top`` (highest first) and ``bottom`` (lowest
    k, listed highest first); ties by ``ties``."""
    top_w = Window.partitionBy(part).orderBy(F.col(value).desc(), *ties)
    low_w = Window.partitionBy(part).orderBy(F.col(value).asc(), *ties)
    top = long.withColumn("rank", F.row_number().over(top_w)).where(F.col("rank") <= k).withColumn("list", F.lit("top"))
    low = long.withColumn("__lr", F.row_number().over(low_w)).where(F.col("__lr") <= k).drop("__lr")
    low = low.withColumn("rank", F.row_number().over(top_w)).withColumn("list", F.lit("bottom"))
    return top.unionByName(low)
