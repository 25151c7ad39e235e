"""Model-setting searches scored on expanding time folds.

Every candidate setting is fitted once per fold with MLlib and scored by the
mean squared error on the fold's test years; the candidate with the lowest
mean over the folds wins its family and is refitted on all training rows.

Fits are distributed MLlib jobs.  Independent (candidate, fold) fits are
submitted from a bounded pool of driver threads, as ``CrossValidator`` does
with its ``parallelism``: Spark schedules their jobs side by side, so small
folds do not leave the cluster idle while one fit waits on job latency.
Boosting candidates that differ only in the number of rounds share one fit:
the first k trees of a boosted model do not depend on the trees after them
(each round draws its rows with seed + round), so the test error after 50,
100 and 200 rounds is read from one 200-round model with
``evaluateEachIteration``.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEED = 42
ENGINE_MAX_DEPTH = 30  # deepest tree MLlib grows; stands for "unlimited"

# Forest grid: trees x depth x minimum rows a node needs before it may split.
FOREST_GRID = {"trees": [50, 100, 200], "max_depth": [5, 10, 15, None], "min_rows_split": [2, 5, 10]}
# Boosting grid: rounds x depth x step x row sampling share.
BOOSTING_GRID = {
    "rounds": [50, 100, 200],
    "max_depth": [3, 6, 9],
    "step": [0.01, 0.1, 0.2],
    "row_sampling": [0.8, 0.9, 1.0],
}
# Random-search ranges (inclusive) per family.
FOREST_RANGES = {"trees": (50, 300), "max_depth": (3, 20), "min_rows_leaf": (1, 10)}
BOOSTING_RANGES = {"rounds": (50, 300), "max_depth": (3, 10), "step": (0.01, 0.3), "row_sampling": (0.6, 1.0)}


@dataclass(frozen=True)
class Candidate:
    family: str
    trial: int
    settings: tuple  # ((name, value), ...) in the order the settings are named

    @property
    def params(self) -> str:
        return ", ".join(f"{k}={_text(v)}" for k, v in self.settings)

    def get(self, name):
        return dict(self.settings)[name]


def _text(v) -> str:
    if v is None:
        return "none"
    if isinstance(v, float):
        return f"{v:.6g}"
    return str(v)


def grid_candidates() -> list[Candidate]:
    out = []
    for fam, grid in (("forest", FOREST_GRID), ("boosting", BOOSTING_GRID)):
        names = list(grid)
        for i, values in enumerate(itertools.product(*grid.values()), start=1):
            out.append(Candidate(fam, i, tuple(zip(names, values))))
    return out


def random_candidates(trials: int = 30, seed: int = SEED) -> list[Candidate]:
    """``trials`` settings per family drawn from the ranges with one seeded
    generator: the same seed always gives the same trials."""
    rng = np.random.default_rng(seed)
    out = []
    for fam, ranges in (("forest", FOREST_RANGES), ("boosting", BOOSTING_RANGES)):
        for t in range(1, trials + 1):
            drawn = []
            for name, (lo, hi) in ranges.items():
                if isinstance(lo, int):
                    drawn.append((name, int(rng.integers(lo, hi + 1))))
                else:
                    drawn.append((name, round(float(rng.uniform(lo, hi)), 6)))
            out.append(Candidate(fam, t, tuple(drawn)))
    return out


def _forest(c: Candidate) -> RandomForestRegressor:
    depth = c.get("max_depth")
    if "min_rows_leaf" in dict(c.settings):
        per_node = c.get("min_rows_leaf")
    else:
        # MLlib bounds the rows of each child, not of the parent: requiring
        # ceil(s/2) rows per child keeps every node of fewer than s rows a leaf.
        per_node = max(1, math.ceil(c.get("min_rows_split") / 2))
    return RandomForestRegressor(
        numTrees=c.get("trees"), maxDepth=ENGINE_MAX_DEPTH if depth is None else depth,
        minInstancesPerNode=per_node, seed=SEED, featuresCol="vector", labelCol="label",
    )


def _boosting(c: Candidate, rounds: int) -> GBTRegressor:
    return GBTRegressor(
        maxIter=rounds, maxDepth=c.get("max_depth"), stepSize=c.get("step"),
        subsamplingRate=c.get("row_sampling"), seed=SEED, featuresCol="vector", labelCol="label",
    )


def estimator(c: Candidate):
    return _forest(c) if c.family == "forest" else _boosting(c, c.get("rounds"))


def fold_frames(data: DataFrame, folds: DataFrame, period: str) -> list[tuple[int, DataFrame, DataFrame]]:
    """(fold, train rows, test rows) per fold.  The fold table has one row per
    (fold, period, role), bounded by the number of distinct periods, so its
    period bounds are read on the driver and each fold is a range filter of
    the cached data."""
    bounds = folds.groupBy("fold", "role").agg(F.min(period).alias("lo"), F.max(period).alias("hi")).collect()
    spans: dict[int, dict[str, tuple]] = {}
    for r in bounds:
        spans.setdefault(r["fold"], {})[r["role"]] = (r["lo"], r["hi"])
    out = []
    for fold in sorted(spans):
        tr, te = spans[fold]["train"], spans[fold]["test"]
        out.append((fold, data.where(F.col(period) <= tr[1]), data.where(F.col(period).between(te[0], te[1]))))
    return out


def _test_mse(model, test: DataFrame) -> float:
    pred = model.transform(test)
    return pred.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]


def _share_rounds(cands: list[Candidate]) -> dict[tuple, list[Candidate]]:
    """Boosting candidates grouped by every setting but the rounds."""
    groups: dict[tuple, list[Candidate]] = {}
    for c in cands:
        key = tuple((k, v) for k, v in c.settings if k != "rounds")
        groups.setdefault(key, []).append(c)
    return groups


def fold_errors(spark: SparkSession, candidates: list[Candidate], folds: list[tuple[int, DataFrame, DataFrame]],
                parallelism: int | None = None) -> dict[Candidate, list[float]]:
    """Test MSE of every candidate on every fold."""
    tasks = []  # (fit callable, [(candidate, rounds or None)], test frame)
    forests = [c for c in candidates if c.family == "forest"]
    boosting = [c for c in candidates if c.family == "boosting"]
    for _, train, test in folds:
        for c in forests:
            tasks.append((c, None, train, test))
        for group in _share_rounds(boosting).values():
            tasks.append((None, group, train, test))

    def run(task):
        c, group, train, test = task
        if c is not None:
            return [(c, _test_mse(_forest(c).fit(train), test))]
        longest = max(g.get("rounds") for g in group)
        model = _boosting(group[0], longest).fit(train)
        errors = model.evaluateEachIteration(test, "squared")
        return [(g, float(errors[g.get("rounds") - 1])) for g in group]

    if parallelism is None:
        parallelism = max(1, min(16, spark.sparkContext.defaultParallelism))
    scores: dict[Candidate, list[float]] = {c: [] for c in candidates}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for result in pool.map(run, tasks):
            for c, mse in result:
                scores[c].append(mse)
    return scores


def ranked_results(spark: SparkSession, scores: dict[Candidate, list[float]], tie: str) -> DataFrame:
    """(family, trial, params, mean_mse, best): best marks the lowest mean
    per family, ties broken by ``tie`` ('params' or 'trial')."""
    rows = [(c.family, c.trial, c.params, float(np.mean(v))) for c, v in scores.items()]
    df = spark.createDataFrame(rows, "family string, trial int, params string, mean_mse double")
    w = Window.partitionBy("family").orderBy(F.col("mean_mse").asc(), F.col(tie).asc())
    return df.withColumn("best", F.row_number().over(w) == 1)


def refit_best(results: DataFrame, candidates: list[Candidate], train: DataFrame, folder: str) -> dict[str, str]:
    """Fit the best candidate of each family on all training rows and save
    it under ``folder``/family; returns family -> saved path."""
    by_key = {(c.family, c.trial): c for c in candidates}
    saved = {}
    for r in results.where("best").select("family", "trial").collect():
        c = by_key[(r["family"], r["trial"])]
        path = f"{folder}/{c.family}"
        estimator(c).fit(train).write().save(path)
        saved[c.family] = path
    return saved
