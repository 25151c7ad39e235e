"""Setting searches: candidate grids and seeded draws, shared boosting rounds
against separate fits, fold filters and the best-per-family flag, on small
rows built here (a year with a single row, repeated feature vectors)."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T
from pyspark.sql import functions as F

from ledgerlens.models import search as S
from ledgerlens.models.validation import expanding_folds


@pytest.fixture(scope="module")
def rows(spark):
    data = []
    rid = 0
    for year in range(2000, 2012):
        n = 1 if year == 2003 else 12
        for i in range(n):
            rid += 1
            x = float((i * 7 + year) % 11)
            y = float((i * 3) % 5)
            # rows 0 and 1 of every year repeat the same features
            if i == 1:
                x, y = float((year) % 11), 0.0
            label = 0.5 * x - 0.2 * y + 0.01 * (year - 2000)
            data.append((rid, f"C{i:02d}", year, Vectors.dense([x, y]), label))
    schema = T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("country_code", T.StringType()),
        T.StructField("year", T.IntegerType()), T.StructField("vector", VectorUDT()),
        T.StructField("label", T.DoubleType()),
    ])
    return spark.createDataFrame(data, schema).cache()


def test_grid_has_every_combination():
    cands = S.grid_candidates()
    assert sum(c.family == "forest" for c in cands) == 36
    assert sum(c.family == "boosting" for c in cands) == 81
    assert len({(c.family, c.params) for c in cands}) == 117
    assert "max_depth=none" in next(c for c in cands if c.family == "forest" and c.get("max_depth") is None).params


def test_random_draws_repeat_with_the_seed_and_stay_in_range():
    a, b = S.random_candidates(30, 7), S.random_candidates(30, 7)
    assert [c.settings for c in a] == [c.settings for c in b]
    assert [c.settings for c in a] != [c.settings for c in S.random_candidates(30, 8)]
    for c in a:
        ranges = S.FOREST_RANGES if c.family == "forest" else S.BOOSTING_RANGES
        for name, (lo, hi) in ranges.items():
            assert lo <= c.get(name) <= hi
    assert sorted({c.trial for c in a}) == list(range(1, 31))


def test_fold_frames_follow_the_fold_table(rows):
    folds = expanding_folds(rows, "year", 3)
    frames = S.fold_frames(rows, folds, "year")
    expected = {(r["fold"], r["year"], r["role"]) for r in folds.collect()}
    for fold, train, test in frames:
        got = {(fold, r["year"], "train") for r in train.select("year").distinct().collect()}
        got |= {(fold, r["year"], "test") for r in test.select("year").distinct().collect()}
        assert got == {e for e in expected if e[0] == fold}


def test_shared_rounds_equal_separate_fits(spark, rows):
    folds = S.fold_frames(rows, expanding_folds(rows, "year", 2), "year")
    base = (("max_depth", 2), ("step", 0.2), ("row_sampling", 0.8))
    short = S.Candidate("boosting", 1, (("rounds", 3),) + base)
    long = S.Candidate("boosting", 2, (("rounds", 7),) + base)
    forest = S.Candidate("forest", 1, (("trees", 5), ("max_depth", None), ("min_rows_split", 2)))
    scores = S.fold_errors(spark, [short, long, forest], folds, parallelism=3)
    for i, (_, train, test) in enumerate(folds):
        for c in (short, long):
            separate = S._test_mse(S.estimator(c).fit(train), test)
            assert scores[c][i] == pytest.approx(separate, rel=1e-9, abs=1e-12)
        assert scores[forest][i] == pytest.approx(S._test_mse(S.estimator(forest).fit(train), test), rel=1e-9)


def test_best_is_lowest_mean_with_ties_broken(spark):
    a = S.Candidate("forest", 1, (("trees", 50),))
    b = S.Candidate("forest", 2, (("trees", 100),))
    c = S.Candidate("boosting", 1, (("rounds", 50),))
    d = S.Candidate("boosting", 2, (("rounds", 100),))
    scores = {a: [1.0, 3.0], b: [2.0, 2.0], c: [0.5, 0.5], d: [0.4, 0.7]}
    out = {(r["family"], r["trial"]): r for r in S.ranked_results(spark, scores, "trial").collect()}
    assert out[("forest", 1)]["best"] and not out[("forest", 2)]["best"]
    assert out[("boosting", 1)]["best"] and not out[("boosting", 2)]["best"]
    assert out[("boosting", 2)]["mean_mse"] == pytest.approx(0.55)
    by_params = S.ranked_results(spark, scores, "params").where("best").select("family", "params")
    assert sorted(r["params"] for r in by_params.collect()) == ["rounds=50", "trees=100"]


def test_refit_saves_the_winners(spark, rows, tmp_path):
    cands = [S.Candidate("forest", 1, (("trees", 3), ("max_depth", 2), ("min_rows_split", 2))),
             S.Candidate("boosting", 1, (("rounds", 2), ("max_depth", 2), ("step", 0.1), ("row_sampling", 1.0)))]
    results = S.ranked_results(spark, {c: [0.1] for c in cands}, "trial")
    saved = S.refit_best(results, cands, rows, str(tmp_path / "models"))
    assert set(saved) == {"forest", "boosting"}
    from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel

    assert RandomForestRegressionModel.load(saved["forest"]).getNumTrees == 3
    assert len(GBTRegressionModel.load(saved["boosting"]).trees) == 2
    assert rows.where(F.col("year") == 2003).count() == 1
