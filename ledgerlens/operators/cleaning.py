"""Cleaning operators: key de-duplication, coverage filter, sparse columns,
renaming by role, label standardisation and dashboard filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import income_label, missing, title_case
from ledgerlens.taxonomy import GROUP_COLUMNS, KEY_COLUMNS, STANDARD_NAMES, is_indicator


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col``.

    Written as a grouped ``min_by`` so that partial aggregation runs before
    the shuffle: a key with millions of copies never lands whole in one task
    the way a ``row_number`` window would."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def dedupe_keys(df: DataFrame, entity: str = "iso3", period: str = "year", order_col: str = "row_seq") -> DataFrame:
    """First sheet row per (entity, period); repeats and revisions are removed."""
    return first_per_key(df, [entity, period], order_col)


def covered_entities(df: DataFrame, entity: str = "iso3", period: str = "year", min_periods: int = 5) -> DataFrame:
    """Entities with at least ``min_periods`` distinct periods (one row each)."""
    return (
        df.select(entity, period)
        .where(F.col(period).isNotNull())
        .distinct()
        .groupBy(entity)
        .count()
        .where(F.col("count") >= min_periods)
        .select(entity)
    )


def keep_covered_entities(
    df: DataFrame, entity: str = "iso3", period: str = "year", min_periods: int = 5
) -> DataFrame:
    """Semi-join to entities with enough distinct periods; all their rows stay."""
    return df.join(covered_entities(df, entity, period, min_periods), on=entity, how="left_semi")


def missing_shares(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: (column_name, missing, rows).  One aggregate for all
    columns; NULL and NaN count as missing."""
    columns = list(columns) if columns is not None else df.columns
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        cond = missing(c) if c in floating else F.col(c).isNull()
        aggs.append(F.count_if(cond).alias(c))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr("__rows AS rows", f"stack({len(columns)}, {stack}) AS (column_name, missing)").select(
        "column_name", F.col("missing").cast("bigint").alias("missing"), "rows"
    )


def sparse_column_report(df: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(column_name, missing_share, dropped) for every column of ``df``."""
    shares = missing_shares(df)
    share = F.try_divide(F.col("missing").cast("double"), F.col("rows").cast("double"))
    return shares.select("column_name", share.alias("missing_share"), (share > threshold).alias("dropped"))


def drop_sparse_columns(df: DataFrame, threshold: float = 0.95) -> tuple[DataFrame, list[str]]:
    """Drop the columns whose missing share is strictly above ``threshold``.

    The decision needs one small aggregate (one value per column) before the
    cleaned plan can be built; it is collected, never the data."""
    report = sparse_column_report(df, threshold).where("dropped").select("column_name").collect()
    dropped = [r.column_name for r in report]
    dropped = [c for c in df.columns if c in set(dropped)]
    return df.drop(*dropped), dropped


def standard_names(df: DataFrame) -> DataFrame:
    """Lower-case headers and rename the sheet's key columns to fact names."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    return lowered.withColumnsRenamed({k: v for k, v in STANDARD_NAMES.items() if k in lowered.columns})


def column_roles(df: DataFrame) -> DataFrame:
    """(column_name, role) with role key, group, indicator or other."""
    spark = df.sparkSession
    rows = []
    for c in df.columns:
        if c in KEY_COLUMNS:
            role = "key"
        elif c in GROUP_COLUMNS:
            role = "group"
        elif is_indicator(c):
            role = "indicator"
        else:
            role = "other"
        rows.append((c, role))
    return spark.createDataFrame(rows, "column_name string, role string")


def standardize_labels(df: DataFrame, income: str = "income", region: str = "region") -> DataFrame:
    """Standard income labels and title-cased regions, in place."""
    return df.withColumns({income: income_label(income), region: title_case(region)})


def filter_panel(
    df: DataFrame,
    countries: Sequence[str] = (),
    regions: Sequence[str] = (),
    year_range: tuple[int, int] | None = None,
    entity: str = "country_code",
    group: str = "region",
    period: str = "year",
) -> DataFrame:
    """Dashboard selection: an empty list applies no filter on its column."""
    cond = F.lit(True)
    if countries:
        cond = cond & F.col(entity).isin(list(countries))
    if regions:
        cond = cond & F.col(group).isin(list(regions))
    if year_range is not None:
        cond = cond & F.col(period).between(year_range[0], year_range[1])
    return df.where(cond)


def drop_null_target(df: DataFrame, target: str) -> DataFrame:
    return df.where(~missing(target))


def latest_period_rows(df: DataFrame, period: str = "year") -> DataFrame:
    """Rows of the greatest period of the whole frame (not each entity's latest).

    The one-row maximum is broadcast back; its size is fixed at one row."""
    latest = df.agg(F.max(period).alias("__latest"))
    return df.join(F.broadcast(latest), F.col(period) == F.col("__latest"), "inner").drop("__latest")


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row statistics frame to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row by construction).
    Its single row is computed first and attached as literal columns, so the
    plan of ``df`` does not embed a second copy of its own lineage (a chain
    of statistics steps stays linear instead of doubling at every step)."""
    rows = one_row.collect()
    if len(rows) != 1:
        raise ValueError(f"expected a one-row statistics frame, got {len(rows)} rows")
    values = rows[0]
    return df.withColumns(
        {f.name: F.lit(values[f.name]).cast(f.dataType) for f in one_row.schema.fields}
    )
