"""Profiling and data-quality operators of a raw panel.

Each profile is one aggregate over the table (never one job per column);
wide per-column statistics are computed in long form so that the columns are
spread over tasks.  NULL and NaN both count as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import clean_double, missing
from ledgerlens.functions.stats import pandas_kurtosis, pandas_skewness, quantiles
from ledgerlens.operators.cleaning import attach_one_row, dedupe_keys, keep_covered_entities, missing_shares
from ledgerlens.operators.quantiles import column_quantiles, one_row
from ledgerlens.taxonomy import DECLARED_PER_DIMENSION, DIMENSIONS, SECTORS, indicator_columns

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _floating(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}


def _not_missing_count(df: DataFrame, columns: Sequence[str]):
    """Row expression: number of non-missing cells among ``columns``."""
    floating = _floating(df)
    total = F.lit(0)
    for c in columns:
        total = total + (~missing(c) if c in floating else F.col(c).isNotNull()).cast("int")
    return total


def _missing_count(df: DataFrame, columns: Sequence[str]):
    return F.lit(len(columns)) - _not_missing_count(df, columns)


def table_profile(df: DataFrame, entity: str = "iso3", period: str = "year") -> DataFrame:
    fields = df.schema.fields
    numeric = sum(isinstance(f.dataType, NUMERIC_TYPES) for f in fields)
    strings = sum(isinstance(f.dataType, T.StringType) for f in fields)
    datetimes = sum(isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)) for f in fields)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(fields)).alias("column_count"),
        F.lit(numeric).alias("numeric_columns"),
        F.lit(strings).alias("string_columns"),
        F.lit(datetimes).alias("datetime_columns"),
        F.count_distinct(entity).alias("entity_count"),
        F.min(period).cast("int").alias("first_year"),
        F.max(period).cast("int").alias("last_year"),
    )


def missing_profile(df: DataFrame, threshold: float = 0.95) -> DataFrame:
    shares = missing_shares(df)
    ncols = len(df.columns)
    overall = shares.agg(
        F.lit("__all__").alias("column_name"),
        F.sum("missing").cast("bigint").alias("missing"),
        (F.max("rows") * ncols).alias("cells"),
    )
    per_col = shares.select("column_name", "missing", F.col("rows").alias("cells"))
    top = Window.orderBy(F.col("missing").desc(), F.col("column_name").asc())
    ranked = per_col.withColumn("__r", F.row_number().over(top))
    ranked = ranked.withColumn("top10_rank", F.when(F.col("__r") <= 10, F.col("__r").cast("int"))).drop("__r")
    allrow = overall.withColumn("top10_rank", F.lit(None).cast("int"))
    both = ranked.unionByName(allrow)
    pct = 100.0 * F.try_divide(F.col("missing").cast("double"), F.col("cells").cast("double"))
    return both.select(
        "column_name",
        "missing",
        pct.alias("missing_pct"),
        (pct / 100.0 > threshold).alias("over_threshold"),
        "top10_rank",
    )


def column_quality_grades(df: DataFrame) -> DataFrame:
    shares = missing_shares(df)
    pct = 100.0 * F.try_divide(F.col("missing").cast("double"), F.col("rows").cast("double"))
    graded = shares.select(
        "column_name",
        pct.alias("missing_pct"),
        (F.col("rows") - F.col("missing")).cast("bigint").alias("non_null"),
    )
    grade = (
        F.when(F.col("missing_pct") < 10, "Excellent")
        .when(F.col("missing_pct") < 25, "Good")
        .when(F.col("missing_pct") < 50, "Fair")
        .otherwise("Poor")
    )
    return graded.select(
        "column_name", "missing_pct", "non_null", grade.alias("grade"), (F.col("missing_pct") >= 10).alias("impute_advised")
    )


def period_coverage(df: DataFrame, period: str = "year") -> DataFrame:
    per = df.groupBy(period).agg(F.count(F.lit(1)).alias("rows"))
    overall = per.agg(
        F.min(period).cast("int").alias("first_year"),
        F.max(period).cast("int").alias("last_year"),
        F.count(period).cast("bigint").alias("distinct_years"),
    )
    return attach_one_row(per, overall).select(
        F.col(period).cast("int").alias("year"), "rows", "first_year", "last_year", "distinct_years"
    )


def group_coverage(df: DataFrame, entity: str = "iso3", groups: Sequence[tuple[str, str]] = (("region", "region"), ("income", "income"))) -> DataFrame:
    parts = [df.agg(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("group_value"), F.count_distinct(entity).alias("entities"))]
    for label, column in groups:
        parts.append(
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count_distinct(entity).alias("entities"))
            .select(F.lit(label).alias("grouping"), F.col(column).alias("group_value"), "entities")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _indicator_share_table(df: DataFrame) -> DataFrame:
    """(column_name, dimension, sector, missing, rows) for indicator columns."""
    codes = indicator_columns(df)
    shares = missing_shares(df, codes)
    spark = df.sparkSession
    roles = spark.createDataFrame(
        [(c, DIMENSIONS[c[0].lower()], SECTORS[c[1].lower()]) for c in codes],
        "column_name string, dimension string, sector string",
    )
    return shares.join(F.broadcast(roles), on="column_name", how="inner")


def taxonomy_completeness(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    declared = spark.createDataFrame(list(DECLARED_PER_DIMENSION.items()), "dimension string, declared int")
    shares = _indicator_share_table(df).withColumn(
        "share", F.col("missing").cast("double") / F.col("rows").cast("double")
    )
    per_dim = shares.groupBy("dimension").agg(
        F.count(F.lit(1)).cast("int").alias("present"), (100.0 * (1.0 - F.avg("share"))).alias("completeness")
    )
    return declared.join(per_dim, on="dimension", how="left").select(
        "dimension",
        F.coalesce(F.col("present"), F.lit(0)).cast("int").alias("present"),
        "declared",
        "completeness",
    )


def taxonomy_census(df: DataFrame) -> DataFrame:
    shares = _indicator_share_table(df).withColumn("populated", (F.col("missing") < F.col("rows")).cast("int"))
    shares = shares.withColumn("cell", F.concat_ws("/", "dimension", "sector"))
    parts = []
    for grouping, column in (("sector", "sector"), ("dimension", "dimension"), ("cell", "cell")):
        parts.append(
            shares.groupBy(column).agg(
                F.lit(grouping).alias("grouping"),
                F.count(F.lit(1)).cast("int").alias("columns"),
                F.sum("populated").cast("int").alias("populated"),
            ).select("grouping", F.col(column).alias("group_value"), "columns", "populated")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def entity_completeness(df: DataFrame, entity: str = "iso3", top: int = 10) -> DataFrame:
    ncols = len(df.columns)
    per = df.groupBy(entity).agg(
        (100.0 * F.sum(_not_missing_count(df, df.columns)) / (F.count(F.lit(1)) * ncols)).alias("completeness_pct")
    )
    best = per.orderBy(F.col("completeness_pct").desc(), F.col(entity).asc()).limit(top)
    best = best.select(entity, F.row_number().over(Window.orderBy(F.col("completeness_pct").desc(), F.col(entity).asc())).cast("int").alias("rank_best"))
    worst = per.orderBy(F.col("completeness_pct").asc(), F.col(entity).asc()).limit(top)
    worst = worst.select(entity, F.row_number().over(Window.orderBy(F.col("completeness_pct").asc(), F.col(entity).asc())).cast("int").alias("rank_worst"))
    mean = per.agg(F.avg("completeness_pct").alias("mean_completeness"))
    return (
        per.join(F.broadcast(best), on=entity, how="left")
        .join(F.broadcast(worst), on=entity, how="left")
        .transform(lambda d: attach_one_row(d, mean))
        .select(entity, "completeness_pct", "rank_best", "rank_worst", "mean_completeness")
    )


def period_completeness(df: DataFrame, period: str = "year", edge: int = 5) -> DataFrame:
    ncols = len(df.columns)
    per = df.groupBy(period).agg(
        (100.0 * F.sum(_not_missing_count(df, df.columns)) / (F.count(F.lit(1)) * ncols)).alias("completeness_pct")
    )
    # One row per period: small and bounded by the number of periods.
    asc = Window.orderBy(F.col(period).asc())
    desc = Window.orderBy(F.col(period).desc())
    ranked = per.withColumns({"__a": F.row_number().over(asc), "__d": F.row_number().over(desc)})
    trend = ranked.agg(
        F.avg(F.when(F.col("__d") <= edge, F.col("completeness_pct"))).alias("__late"),
        F.avg(F.when(F.col("__a") <= edge, F.col("completeness_pct"))).alias("__early"),
    ).select(F.when(F.col("__late") > F.col("__early"), "improving").otherwise("declining").alias("trend"))
    return attach_one_row(per, trend).select(
        F.col(period).cast("int").alias("year"), "completeness_pct", "trend"
    )


def iqr_fences(df: DataFrame, columns: Sequence[str], min_values: int = 10, approx: bool = False) -> DataFrame:
    """One row: for each column, ``{c}__lo`` and ``{c}__hi`` fences (NULL when
    the column has fewer than ``min_values`` values)."""
    if not approx:
        found, counts = column_quantiles(df, columns, [0.25, 0.75]), df.agg(*[F.count(clean_double(c)).alias(c) for c in columns]).first()
        values = {}
        for c in columns:
            (low, high), known = found[c], counts[c] >= max(min_values, 1)
            values |= {f"{c}__lo": low - 1.5 * (high - low) if known else None, f"{c}__hi": high + 1.5 * (high - low) if known else None}
        return one_row(df, values)
    aggs = []
    for c in columns:
        q = quantiles(c, [0.25, 0.75], approx)
        aggs.append(F.struct(q.alias("q"), F.count(c).alias("n")).alias(c))
    stats = df.agg(*aggs)
    out = []
    for c in columns:
        q1, q3, n = F.col(f"`{c}`.q")[0], F.col(f"`{c}`.q")[1], F.col(f"`{c}`.n")
        iqr = q3 - q1
        ok = n >= min_values
        out += [F.when(ok, q1 - 1.5 * iqr).alias(f"{c}__lo"), F.when(ok, q3 + 1.5 * iqr).alias(f"{c}__hi")]
    return stats.select(*out)


def iqr_outlier_flags(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    min_values: int = 10,
    fence_source: DataFrame | None = None,
    approx: bool = False,
) -> DataFrame:
    """Add ``total_outlier_flags``: cells of the row strictly outside their
    column's 1.5 IQR fences.  Fences come from ``fence_source`` (default: the
    rows themselves) as a one-row statistics join."""
    if columns is None:
        columns = [c for c in _floating(df) if c != "imfn"]
        columns = [c for c in df.columns if c in columns]
    clean = df.withColumns({c: clean_double(c) for c in columns})
    source = clean if fence_source is None else fence_source.withColumns({c: clean_double(c) for c in columns})
    fences = iqr_fences(source, columns, min_values, approx)
    joined = attach_one_row(clean, fences)
    total = F.lit(0)
    for c in columns:
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        flag = F.when((F.col(c) < lo) | (F.col(c) > hi), 1).otherwise(0)
        total = total + flag
    fence_cols = [f"{c}__{s}" for c in columns for s in ("lo", "hi")]
    return joined.withColumn("total_outlier_flags", total.cast("int")).drop(*fence_cols)


def summary_statistics(df: DataFrame, columns: Sequence[str], approx: bool = False) -> DataFrame:
    """Per column, in long form: count, mean, std, min, quartiles, max and the
    bias-corrected skewness and excess kurtosis."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, value)").select(
        "column_name", clean_double("value").alias("value")
    )
    v = F.col("value")
    agg = long.groupBy("column_name").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        pandas_skewness(v).alias("skewness"),
        pandas_kurtosis(v).alias("kurtosis"),
        *([quantiles(v, [0.25, 0.5, 0.75], approx).alias("q")] if approx else []),
    )
    if not approx:
        found = column_quantiles(df, columns, [0.25, 0.5, 0.75])
        table = df.sparkSession.createDataFrame(list(found.items()), "column_name string, q array<double>")
        agg = agg.join(F.broadcast(table), "column_name")  # one row per column
    return agg.select(
        "column_name",
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        "max",
        "skewness",
        "kurtosis",
    )


def cleaning_audit(
    df: DataFrame, threshold: float = 0.95, min_periods: int = 5, entity: str = "iso3", period: str = "year",
    order_col: str = "row_seq",
) -> DataFrame:
    from ledgerlens.operators.cleaning import drop_sparse_columns

    kept, dropped = drop_sparse_columns(df, threshold)
    covered = keep_covered_entities(kept, entity, period, min_periods)
    cleaned = dedupe_keys(covered, entity, period, order_col)
    before = df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.sum(_missing_count(df, df.columns)).cast("bigint").alias("missing_before"),
        F.count_distinct(entity).alias("__ent_before"),
    )
    mid = covered.agg(F.count(F.lit(1)).alias("__rows_covered"))
    after = cleaned.agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.sum(_missing_count(cleaned, cleaned.columns)).cast("bigint").alias("missing_after"),
        F.count_distinct(entity).alias("__ent_after"),
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(dropped,)], "dropped_columns array<string>")
    joined = attach_one_row(attach_one_row(attach_one_row(before, mid), after), names)
    return joined.select(
        "rows_before",
        F.lit(len(df.columns)).alias("columns_before"),
        "rows_after",
        F.lit(len(cleaned.columns)).alias("columns_after"),
        "dropped_columns",
        (F.col("__rows_covered") - F.col("rows_after")).alias("duplicates_removed"),
        (F.col("__ent_before") - F.col("__ent_after")).alias("entities_removed"),
        "missing_before",
        F.coalesce(F.col("missing_after"), F.lit(0)).cast("bigint").alias("missing_after"),
    )


def data_quality_score(
    df: DataFrame, min_periods: int = 5, entity: str = "iso3", period: str = "year", order_col: str = "row_seq",
    min_score: float = 0.8,
) -> DataFrame:
    """Weighted grade of a load: completeness, year coverage, retained rows and
    outlier flags of the cleaned rows."""
    cells = len(df.columns)
    raw = df.agg(
        (F.sum(_missing_count(df, df.columns)) / (F.count(F.lit(1)) * cells)).alias("raw_missing"),
        F.count_distinct(period).alias("years"),
        F.count(F.lit(1)).alias("__raw_rows"),
    )
    cleaned = dedupe_keys(keep_covered_entities(df, entity, period, min_periods), entity, period, order_col)
    flagged = iqr_outlier_flags(cleaned)
    cl = flagged.agg(F.count(F.lit(1)).alias("__clean_rows"), F.avg("total_outlier_flags").alias("mean_flags"))
    j = attach_one_row(raw, cl)
    retained = F.col("__clean_rows") / F.col("__raw_rows")
    score = F.least(
        F.lit(1.0),
        0.3 * (1 - F.col("raw_missing"))
        + 0.25 * F.least(F.col("years") / 50.0, F.lit(1.0))
        + 0.25 * F.least(retained, F.lit(1.0))
        + 0.2 * F.greatest(1 - F.coalesce(F.col("mean_flags"), F.lit(0.0)) / 10.0, F.lit(0.0)),
    )
    return j.select(
        "raw_missing",
        "years",
        retained.alias("retained"),
        "mean_flags",
        score.alias("score"),
        (score >= min_score).alias("passed"),
    )
