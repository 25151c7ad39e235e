"""Preparation-and-model chains of the development index.

Each chain is fill -> optional scaling -> regressor, and every statistic of
a chain (medians, neighbour donors, centres and scales, label codes) is
fitted on the training rows only, then applied to training and test rows
alike.  The split keeps the last fifth of the distinct years for testing,
so no test year is ever seen while fitting.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.models import training as T
from ledgerlens.models.validation import regression_metrics
from ledgerlens.operators import scaling
from ledgerlens.operators.imputation import knn_fill
from ledgerlens.plans.facts_queries import last_period_split
from ledgerlens.sources.tables import read_facts, spread_rows
from ledgerlens.taxonomy import COMPONENT_INDICES, OVERALL_INDEX

FEATURES = [*COMPONENT_INDICES, "year", "region_code", "income_code"]

# Chain name -> (fill, scaling or None, regressor).
CHAINS = {
    "median_robust": ("median", "robust", "boosted_trees"),
    "knn_robust": ("knn", "robust", "random_forest"),
    "knn_standard": ("knn", "standard", "random_forest"),
    "median_only": ("median", None, "boosted_trees"),
}


def chain_rows(facts: DataFrame) -> DataFrame:
    """Labelled rows from 2000 with ``part`` and integer group codes whose
    code tables come from the training rows (unseen labels get -1)."""
    rows = facts.where((F.col("year") >= 2000) & F.col(OVERALL_INDEX).isNotNull())
    rows = last_period_split(rows)
    train = rows.where(F.col("part") == "train")
    for column, output in (("region", "region_code"), ("income_group", "income_code")):
        codes = scaling.label_codes(train, column)
        rows = scaling.label_encode(rows, column, output, codes=codes)
        rows = rows.withColumn(output, F.coalesce(F.col(output), F.lit(-1)))
    return rows.select(
        "id", "part", *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.col(OVERALL_INDEX).cast("double").alias("label"),
    )


def _median_filled(rows: DataFrame) -> DataFrame:
    stats = scaling.median_stats(rows.where(F.col("part") == "train"), FEATURES)
    return scaling.apply_fill(rows, stats, FEATURES)


def _knn_filled(rows: DataFrame, k: int = 5) -> DataFrame:
    """Missing features filled from the k nearest training rows."""
    train = rows.where(F.col("part") == "train")
    cells = knn_fill(rows, train, ["id"], "id", FEATURES, k=k)
    wide = cells.groupBy("id").pivot("column_name", FEATURES).agg(F.first("value"))
    wide = wide.select("id", *[F.col(c).alias(f"{c}__knn") for c in FEATURES])
    joined = rows.join(wide, on="id", how="left")
    return joined.select(
        "id", "part", *[F.coalesce(F.col(c), F.col(f"{c}__knn")).alias(c) for c in FEATURES], "label"
    )


FILLS = {"median": _median_filled, "knn": _knn_filled}


def run_chain(filled: DataFrame, scale: str | None, regressor: str) -> DataFrame:
    """(id, part, actual, prediction) of one chain fitted on the training rows
    of ``filled``."""
    if scale is not None:
        stats = scaling.SCALER_STATS[scale](filled.where(F.col("part") == "train"), FEATURES)
        filled = scaling.apply_scaling(filled, stats, FEATURES)
    data = filled.withColumn("vector", array_to_vector(F.array(*FEATURES))).cache()
    model = T._with_io(T.REGRESSORS[regressor]()).fit(data.where(F.col("part") == "train"))
    return model.transform(data).select("id", "part", F.col("label").alias("actual"), "prediction")


def model_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, RMSE and R-squared of every chain on its training and test rows."""
    rows = chain_rows(spread_rows(read_facts(spark, tables_dir), "id")).checkpoint()
    # Chains with the same fill share its rows; all fit at once, as boosting alone leaves cores idle.
    filled = {name: fill(rows).checkpoint() for name, fill in FILLS.items()}
    with ThreadPoolExecutor(max_workers=len(CHAINS)) as pool:
        fits = {name: pool.submit(run_chain, filled[fill], scale, regressor) for name, (fill, scale, regressor) in CHAINS.items()}
    scored = reduce(DataFrame.unionByName, [fit.result().withColumn("chain", F.lit(name)) for name, fit in fits.items()])
    metrics = regression_metrics(scored, group=("chain", "part"))
    return metrics.select("chain", "part", F.col("n").cast("bigint").alias("rows"), "rmse", "r2")
