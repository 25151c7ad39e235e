"""Named jobs over the raw indicator panel (``indicator_panel``).

Each function takes a session and a folder of tables and returns the result
DataFrame lazily; nothing is collected except small per-column statistics
that decide the shape of a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double, nan_to_null
from ledgerlens.functions.scores import add_composite_indices, add_risk_scores
from ledgerlens.functions.stats import quantiles
from ledgerlens.operators import cleaning, quality, timeseries
from ledgerlens.sources.tables import read_panel
from ledgerlens.taxonomy import ALL_INDICES, INDICATOR_PREFIXES, indicator_columns

ENTITY, PERIOD, SEQ = "iso3", "year", "row_seq"


def keyed_series(df: DataFrame) -> DataFrame:
    """NaN-free panel with one row per (entity, year), the first sheet row."""
    return cleaning.dedupe_keys(nan_to_null(df), ENTITY, PERIOD, SEQ)


def scored_panel(df: DataFrame) -> DataFrame:
    """Interpolated panel with composite indices, risk scores and category."""
    series = keyed_series(df)
    scored_codes = indicator_columns(series, INDICATOR_PREFIXES[:8])
    filled = timeseries.interpolate_linear(series, scored_codes, ENTITY, PERIOD)
    return add_risk_scores(add_composite_indices(filled))


def regional_risk_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-year count of entities per (region, risk category) and their mean
    development score, from the interpolated and scored panel."""
    scored = scored_panel(read_panel(spark, tables_dir))
    latest = cleaning.latest_period_rows(scored, PERIOD)
    return latest.groupBy("region", "risk_category").agg(
        F.count_distinct(ENTITY).alias("entities"),
        F.avg("financial_development_score").alias("mean_development_score"),
    )


def select_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw panel with standard column names (values unchanged)."""
    renamed = cleaning.standard_names(read_panel(spark, tables_dir))
    return renamed.select("row_seq", "country_code", "country_name", "income_group", "region", "year")


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of each standardised panel column: key, group, indicator or other."""
    return cleaning.column_roles(cleaning.standard_names(read_panel(spark, tables_dir)))


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing share of every panel column and whether it is dropped at 0.95."""
    return cleaning.sparse_column_report(read_panel(spark, tables_dir), 0.95)


DEDUPE_KEYS_SQL = """
SELECT row_seq, iso3, year, di01
FROM (SELECT *, row_number() OVER (PARTITION BY iso3, year ORDER BY row_seq) AS rn FROM indicator_panel)
WHERE rn = 1
"""


def dedupe_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sheet row per (iso3, year)."""
    panel = read_panel(spark, tables_dir).select("row_seq", "iso3", "year", "di01")
    return cleaning.dedupe_keys(panel, ENTITY, PERIOD, SEQ)


KEEP_COVERED_ENTITIES_SQL = """
SELECT row_seq, iso3, year FROM indicator_panel
WHERE iso3 IN (SELECT iso3 FROM indicator_panel GROUP BY iso3 HAVING count(DISTINCT year) >= 5)
"""


def keep_covered_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of entities with at least five distinct years."""
    kept = cleaning.keep_covered_entities(read_panel(spark, tables_dir), ENTITY, PERIOD, 5)
    return kept.select("row_seq", "iso3", "year")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_profile(read_panel(spark, tables_dir), ENTITY, PERIOD)


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_profile(read_panel(spark, tables_dir), 0.95)


PERIOD_COVERAGE_SQL = """
SELECT year, count(*) AS rows,
       (SELECT min(year) FROM indicator_panel) AS first_year,
       (SELECT max(year) FROM indicator_panel) AS last_year,
       (SELECT count(DISTINCT year) FROM indicator_panel) AS distinct_years
FROM indicator_panel GROUP BY year
"""


def period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.period_coverage(read_panel(spark, tables_dir), PERIOD)


GROUP_COVERAGE_SQL = """
SELECT 'all' AS grouping, CAST(NULL AS VARCHAR) AS group_value, count(DISTINCT iso3) AS entities FROM indicator_panel
UNION ALL
SELECT 'region', region, count(DISTINCT iso3) FROM indicator_panel WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'income', income, count(DISTINCT iso3) FROM indicator_panel WHERE income IS NOT NULL GROUP BY income
"""


def group_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.group_coverage(read_panel(spark, tables_dir), ENTITY)


def taxonomy_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.taxonomy_completeness(read_panel(spark, tables_dir))


def taxonomy_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.taxonomy_census(read_panel(spark, tables_dir))


def entity_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.entity_completeness(read_panel(spark, tables_dir), ENTITY)


def period_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.period_completeness(read_panel(spark, tables_dir), PERIOD)


def column_quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_quality_grades(read_panel(spark, tables_dir))


def iqr_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = quality.iqr_outlier_flags(read_panel(spark, tables_dir))
    return flagged.select("row_seq", "total_outlier_flags")


def data_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_score(read_panel(spark, tables_dir), 5, ENTITY, PERIOD, SEQ)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_audit(read_panel(spark, tables_dir), 0.95, 5, ENTITY, PERIOD, SEQ)


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = read_panel(spark, tables_dir)
    return quality.summary_statistics(panel, sorted(quality._floating(panel), key=panel.columns.index))


def approx_indicator_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles per indicator (bounded memory per column), with an
    exact count.  The sketch's relative rank error is 1/10,000."""
    panel = read_panel(spark, tables_dir)
    codes = indicator_columns(panel)
    stack = ", ".join(f"'{c}', `{c}`" for c in codes)
    long = panel.selectExpr(f"stack({len(codes)}, {stack}) AS (column_name, value)").select(
        "column_name", clean_double("value").alias("value")
    )
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("count"), quantiles("value", [0.25, 0.5, 0.75], approx=True).alias("q")
    )
    return agg.select(
        "column_name", "count", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def standardize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = read_panel(spark, tables_dir)
    std = cleaning.standardize_labels(panel.select("row_seq", "income", "region"))
    return std.select("row_seq", F.col("income").alias("income_std"), F.col("region").alias("region_std"))


def pack_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's non-missing indicators as a map (stored as JSON text)."""
    from ledgerlens.functions.indicators import pack_indicator_map

    panel = read_panel(spark, tables_dir)
    return panel.select("row_seq", pack_indicator_map(indicator_columns(panel)).alias("indicators"))


def composite_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = nan_to_null(read_panel(spark, tables_dir))
    return add_composite_indices(panel).select("row_seq", *ALL_INDICES)


def _series(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The keyed panel with only the given indicators, so that the scan reads
    no others."""
    return keyed_series(read_panel(spark, tables_dir).select(ENTITY, PERIOD, SEQ, *columns))


LAG_FEATURE_SQL = """
WITH s AS (
  SELECT iso3, year,
         CASE WHEN isnan(di01) THEN NULL ELSE di01 END AS di01,
         CASE WHEN isnan(dm01) THEN NULL ELSE dm01 END AS dm01,
         CASE WHEN isnan(si01) THEN NULL ELSE si01 END AS si01,
         CASE WHEN isnan(ai01) THEN NULL ELSE ai01 END AS ai01
  FROM (SELECT *, row_number() OVER (PARTITION BY iso3, year ORDER BY row_seq) AS rn FROM indicator_panel)
  WHERE rn = 1)
SELECT iso3, year,
       lag(di01) OVER (PARTITION BY iso3 ORDER BY year) AS di01_lag1,
       lag(dm01) OVER (PARTITION BY iso3 ORDER BY year) AS dm01_lag1
FROM s
"""


def lag_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = timeseries.lag_features(_series(spark, tables_dir, "di01", "dm01"), ["di01", "dm01"], ENTITY, PERIOD)
    return out.select("iso3", "year", "di01_lag1", "dm01_lag1")


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = timeseries.moving_average(_series(spark, tables_dir, "di01", "dm01"), ["di01", "dm01"], ENTITY, PERIOD)
    return out.select("iso3", "year", "di01_ma3", "dm01_ma3")


def growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = timeseries.growth_rate(_series(spark, tables_dir, "di01", "dm01"), ["di01", "dm01"], ENTITY, PERIOD)
    return out.select("iso3", "year", "di01_growth", "dm01_growth")


FORWARD_FILL_SQL = """
WITH s AS (
  SELECT iso3, year,
         CASE WHEN isnan(di01) THEN NULL ELSE di01 END AS di01,
         CASE WHEN isnan(dm01) THEN NULL ELSE dm01 END AS dm01,
         CASE WHEN isnan(si01) THEN NULL ELSE si01 END AS si01,
         CASE WHEN isnan(ai01) THEN NULL ELSE ai01 END AS ai01
  FROM (SELECT *, row_number() OVER (PARTITION BY iso3, year ORDER BY row_seq) AS rn FROM indicator_panel)
  WHERE rn = 1)
SELECT iso3, year,
       last_value(di01 IGNORE NULLS) OVER (PARTITION BY iso3 ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS di01,
       last_value(dm01 IGNORE NULLS) OVER (PARTITION BY iso3 ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dm01,
       last_value(si01 IGNORE NULLS) OVER (PARTITION BY iso3 ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS si01,
       last_value(ai01 IGNORE NULLS) OVER (PARTITION BY iso3 ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ai01
FROM s
"""


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["di01", "dm01", "si01", "ai01"]
    out = timeseries.forward_fill(_series(spark, tables_dir, *cols), cols, ENTITY, PERIOD)
    return out.select("iso3", "year", *cols)


def interpolate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = _series(spark, tables_dir, "di01", "dm01", "si01")
    out = timeseries.interpolate_linear(series, indicator_columns(series), ENTITY, PERIOD)
    return out.select("iso3", "year", "di01", "dm01", "si01")


def winsorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlens.operators.scaling import winsorize as clip

    panel = read_panel(spark, tables_dir)
    return clip(panel, indicator_columns(panel)).select("row_seq", "di01", "dm01", "si01")



def _dense_coordinates(series: DataFrame, threshold: float = 0.95) -> list[str]:
    """Indicator columns of the keyed series whose missing share is at most
    ``threshold`` (one small aggregate, one value per column)."""
    codes = indicator_columns(series)
    report = cleaning.sparse_column_report(series.select(*codes), threshold).where("dropped").collect()
    dropped = {r.column_name for r in report}
    return [c for c in codes if c not in dropped]


def impute_knn(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every missing indicator cell of the keyed panel filled from its five
    nearest rows (inverse-distance weighted), one row per filled cell.  Sparse
    columns are filled too, but don't count for distances; a column without
    any value has nothing to fill from."""
    from ledgerlens.operators.imputation import knn_fill

    series = keyed_series(read_panel(spark, tables_dir))
    coords = _dense_coordinates(series)
    filled = knn_fill(series, series, [ENTITY, PERIOD], SEQ, indicator_columns(series), k=k, coordinates=coords)
    filled = filled.where("value IS NOT NULL")
    return filled.select(ENTITY, F.col(PERIOD).cast("int").alias(PERIOD), "column_name", "value")


def impute_iterative(spark: SparkSession, tables_dir: str, max_rounds: int = 10) -> DataFrame:
    """Every missing indicator cell of the keyed panel filled by rounds of
    least squares on the other indicators, one row per filled cell.  Sparse
    columns are filled too, but don't predict others."""
    from ledgerlens.operators.imputation import iterative_fill

    series = keyed_series(read_panel(spark, tables_dir))
    coords = _dense_coordinates(series)
    filled = iterative_fill(series, [ENTITY, PERIOD], indicator_columns(series), max_rounds=max_rounds, predictors=coords)
    return filled.select(ENTITY, F.col(PERIOD).cast("int").alias(PERIOD), "column_name", "value", "rounds")
