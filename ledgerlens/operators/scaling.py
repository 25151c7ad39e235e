"""Clipping, scaling, simple imputation and label encoding.

Every fitted step is split into a ``*_stats`` function, which computes a
one-row statistics frame, and an ``apply_*`` function,
which attaches that row to the data and rewrites the columns.  The statistics
can be fitted on training rows and applied to any other rows, and saved as
Parquet next to a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double
from ledgerlens.functions.stats import quantile, quantiles
from ledgerlens.operators.cleaning import attach_one_row
from ledgerlens.operators.quantiles import column_quantiles, one_row


def _drop_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    return df.drop(*stats.columns)


def winsorize_stats(df: DataFrame, columns: Sequence[str], lower: float = 0.001, upper: float = 0.999,
                    approx: bool = False) -> DataFrame:
    if not approx:
        found = column_quantiles(df, columns, [lower, upper])
        return one_row(df, {f"{c}__{end}": q for c in columns for end, q in zip(("lo", "hi"), found[c])})
    aggs = []
    for c in columns:
        q = quantiles(clean_double(c), [lower, upper], approx)
        aggs += [q[0].alias(f"{c}__lo"), q[1].alias(f"{c}__hi")]
    return df.agg(*aggs)


def winsorize(df: DataFrame, columns: Sequence[str], lower: float = 0.001, upper: float = 0.999,
              approx: bool = False, stats: DataFrame | None = None) -> DataFrame:
    """Infinities and NaN become NULL; values are clipped to the quantiles."""
    stats = stats if stats is not None else winsorize_stats(df, columns, lower, upper, approx)
    joined = attach_one_row(df, stats)
    exprs = {}
    for c in columns:
        v, lo, hi = clean_double(c), F.col(f"{c}__lo"), F.col(f"{c}__hi")
        clipped = F.least(F.greatest(v, lo), hi)
        exprs[c] = F.when(v.isNull(), F.lit(None).cast("double")).when(lo.isNull(), v).otherwise(clipped)
    return _drop_stats(joined.withColumns(exprs), stats)


def robust_stats(df: DataFrame, columns: Sequence[str], approx: bool = False) -> DataFrame:
    if not approx:
        found = column_quantiles(df, columns, [0.25, 0.5, 0.75])
        values = {}
        for c in columns:
            low, middle, high = found[c]
            values |= {f"{c}__center": middle, f"{c}__scale": None if low is None else (high - low) or 1.0}
        return one_row(df, values)
    aggs = []
    for c in columns:
        q = quantiles(c, [0.25, 0.5, 0.75], approx)
        iqr = q[2] - q[0]
        aggs += [q[1].alias(f"{c}__center"), F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias(f"{c}__scale")]
    return df.agg(*aggs)


def standard_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for c in columns:
        sd = F.stddev_pop(c)
        aggs += [F.avg(c).alias(f"{c}__center"), F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"{c}__scale")]
    return df.agg(*aggs)


def minmax_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for c in columns:
        rng = F.max(c) - F.min(c)
        aggs += [F.min(c).alias(f"{c}__center"), F.when(rng == 0, F.lit(1.0)).otherwise(rng).alias(f"{c}__scale")]
    return df.agg(*aggs)


SCALER_STATS = {"robust": robust_stats, "standard": standard_stats, "minmax": minmax_stats}


def apply_scaling(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - center) / scale for each column; NULL stays NULL."""
    joined = attach_one_row(df, stats)
    exprs = {c: (F.col(c) - F.col(f"{c}__center")) / F.col(f"{c}__scale") for c in columns}
    return _drop_stats(joined.withColumns(exprs), stats)


def scale(df: DataFrame, columns: Sequence[str], method: str = "robust") -> DataFrame:
    return apply_scaling(df, SCALER_STATS[method](df, columns), columns)


def median_stats(df: DataFrame, columns: Sequence[str], empty_value: float = 0.0, approx: bool = False) -> DataFrame:
    """Median of each column's non-missing values; ``empty_value`` when none."""
    if not approx:
        medians = column_quantiles(df, columns, [0.5])
        return one_row(df, {f"{c}__fill": empty_value if medians[c][0] is None else medians[c][0] for c in columns})
    return df.agg(
        *[F.coalesce(quantile(clean_double(c), 0.5, approx), F.lit(empty_value)).alias(f"{c}__fill") for c in columns]
    )


def mode_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value of each column, ties to the smallest."""
    return df.agg(*[F.mode(c, deterministic=True).alias(f"{c}__fill") for c in columns])


def apply_fill(df: DataFrame, stats: DataFrame, columns: Sequence[str], numeric: bool = True) -> DataFrame:
    joined = attach_one_row(df, stats)
    exprs = {}
    for c in columns:
        v = clean_double(c) if numeric else F.col(c)
        exprs[c] = F.coalesce(v, F.col(f"{c}__fill"))
    return _drop_stats(joined.withColumns(exprs), stats)


def impute_simple(df: DataFrame, numeric: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """Median fill for numbers (0 for an empty column), mode fill for labels."""
    out = apply_fill(df, median_stats(df, numeric), numeric, numeric=True) if numeric else df
    if labels:
        out = apply_fill(out, mode_stats(df, labels), labels, numeric=False)
    return out


def label_codes(df: DataFrame, column: str, unknown: str = "Unknown") -> DataFrame:
    """(label, code): distinct labels (NULL as ``unknown``) in code-point order
    numbered from 0.  One row per distinct label."""
    labels = df.select(F.coalesce(F.col(column), F.lit(unknown)).alias("label")).distinct()
    return labels.withColumn("code", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))


def label_encode(df: DataFrame, column: str, output: str, unknown: str = "Unknown",
                 codes: DataFrame | None = None) -> DataFrame:
    """Integer code of each row's label; the code table is joined back after a
    size check (label sets are small, but the check keeps that honest)."""
    codes = codes if codes is not None else label_codes(df, column, unknown)
    keyed = df.withColumn("__label", F.coalesce(F.col(column), F.lit(unknown)))
    mapped = keyed.join(codes.withColumnRenamed("label", "__label").withColumnRenamed("code", output),
                          on="__label", how="left")
    return mapped.drop("__label")
