"""Named validation jobs over the facts table.

Two naive forecasters of the overall index serve as stand-in models that need
no training: 'lag' (the entity's previous value) and 'trailing_mean' (mean of
up to three previous values); 'ensemble' averages them.  Checks that need a
fitted model use one-feature least squares of the overall index on the
institution depth index, fitted per fold or window inside the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scores import add_risk_scores
from ledgerlens.models import validation as V
from ledgerlens.operators import cleaning
from ledgerlens.operators.ranking import ordinal_rank
from ledgerlens.plans.facts_queries import facts_series, last_period_split
from ledgerlens.sources.tables import read_facts, read_profiles
from ledgerlens.taxonomy import OVERALL_INDEX

ENTITY, PERIOD = "country_code", "year"
X, Y = "depth_institutions_index", OVERALL_INDEX

# Validation shocks: (scenario, column, factor, offset).
VALIDATION_SCENARIOS = (
    ("economic_shock", "access_institutions_index", 0.8, 0.0),
    ("economic_shock", "depth_institutions_index", 0.8, 0.0),
    ("market_volatility", "efficiency_markets_index", 1.0, -10.0),
    ("market_volatility", "stability_markets_index", 1.0, -10.0),
    ("financial_crisis", "overall_financial_development_index", 0.7, 0.0),
    ("regulatory_tightening", "access_institutions_index", 0.9, 0.0),
    ("regulatory_tightening", "efficiency_institutions_index", 0.9, 0.0),
)

# Percentage shocks for resilience scoring: scenario -> {column: change}.
RESILIENCE_SHOCKS = {
    "economic_shock": {"access_institutions_index": -0.30, "depth_institutions_index": -0.25,
                       "efficiency_institutions_index": -0.20},
    "market_volatility": {"access_markets_index": -0.40, "depth_markets_index": -0.35,
                          "efficiency_markets_index": -0.30},
    "financial_crisis": {"access_institutions_index": -0.40, "access_markets_index": -0.50,
                         "stability_institutions_index": -0.60, "stability_markets_index": -0.70},
    "regulatory_tightening": {"access_institutions_index": -0.15, "access_markets_index": -0.25,
                              "efficiency_institutions_index": -0.10, "efficiency_markets_index": -0.20},
    "pandemic_shock": {"access_institutions_index": -0.20, "access_markets_index": -0.30,
                       "efficiency_institutions_index": -0.25, "stability_markets_index": -0.40},
}


def naive_forecasts(facts: DataFrame) -> DataFrame:
    """(country_code, year, actual, lag, trailing_mean, ensemble)."""
    s = facts_series(facts.select("id", ENTITY, PERIOD, OVERALL_INDEX))
    w = Window.partitionBy(ENTITY).orderBy(PERIOD)
    out = s.select(
        ENTITY, PERIOD, F.col(OVERALL_INDEX).alias("actual"),
        F.lag(OVERALL_INDEX).over(w).alias("lag"),
        F.avg(OVERALL_INDEX).over(w.rowsBetween(-3, -1)).alias("trailing_mean"),
    )
    ens = F.when(F.col("lag").isNotNull() & F.col("trailing_mean").isNotNull(), (F.col("lag") + F.col("trailing_mean")) / 2)
    return out.withColumn("ensemble", ens)


def forecast_predictions(facts: DataFrame, models=("lag", "trailing_mean", "ensemble")) -> DataFrame:
    """Long form (model, country_code, year, actual, prediction)."""
    wide = naive_forecasts(facts)
    long = wide.unpivot([ENTITY, PERIOD, "actual"], list(models), "model", "prediction")
    return long.select("model", ENTITY, PERIOD, "actual", "prediction")


ENSEMBLE_AVERAGE_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country_code, year ORDER BY id) AS r
                          FROM development_facts) WHERE r = 1),
f AS (SELECT country_code, year, overall_financial_development_index AS actual,
             lag(overall_financial_development_index) OVER w AS lag,
             avg(overall_financial_development_index) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_mean
      FROM s WINDOW w AS (PARTITION BY country_code ORDER BY year))
SELECT *, CASE WHEN lag IS NOT NULL AND trailing_mean IS NOT NULL THEN (lag + trailing_mean) / 2 END AS ensemble FROM f
"""


def ensemble_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return naive_forecasts(read_facts(spark, tables_dir))


REGRESSION_METRICS_SQL = f"""
WITH f AS ({ENSEMBLE_AVERAGE_SQL}),
p AS (UNPIVOT f ON lag, trailing_mean, ensemble INTO NAME model VALUE prediction)
SELECT model, count(*) AS n, avg((actual - prediction) ^ 2) AS mse, sqrt(avg((actual - prediction) ^ 2)) AS rmse,
       avg(abs(actual - prediction)) AS mae,
       CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - prediction) ^ 2) / var_pop(actual) END AS r2,
       avg(CASE WHEN actual <> 0 THEN abs(actual - prediction) / abs(actual) END) AS mape
FROM p WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY model
"""


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.regression_metrics(forecast_predictions(read_facts(spark, tables_dir)))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.leaderboard(regression_metrics(spark, tables_dir))


def _residual_models(spark, tables_dir) -> DataFrame:
    return forecast_predictions(read_facts(spark, tables_dir), ("lag", "trailing_mean"))


def residual_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.residual_statistics(_residual_models(spark, tables_dir))


def residual_normality(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred = _residual_models(spark, tables_dir).withColumn("id", F.xxhash64(ENTITY, PERIOD))
    return V.residual_normality(pred)


def heteroscedasticity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.heteroscedasticity_check(_residual_models(spark, tables_dir))


def residual_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.residual_autocorrelation(_residual_models(spark, tables_dir), ENTITY, PERIOD)


def residual_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.residual_outliers(_residual_models(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profile categories scored against the categories the current
    rules give the facts."""
    facts = facts_series(read_facts(spark, tables_dir))
    actual = add_risk_scores(facts).select(ENTITY, PERIOD, F.col("risk_category").alias("actual"))
    prof = cleaning.first_per_key(read_profiles(spark, tables_dir), [ENTITY, PERIOD], "id")
    pred = prof.select(ENTITY, PERIOD, F.col("risk_category").alias("prediction"))
    pairs = actual.join(pred, on=[ENTITY, PERIOD], how="inner").where(F.col("prediction").isNotNull())
    out = V.classification_report(pairs)
    return out.select("class", "precision", "recall", "f1", "support", "accuracy")


def _labelled(spark, tables_dir) -> DataFrame:
    return read_facts(spark, tables_dir).where(F.col(OVERALL_INDEX).isNotNull())


def assign_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    rows = _labelled(spark, tables_dir)
    folds = V.expanding_folds(rows, PERIOD, k)
    per_year = rows.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("rows"))
    return folds.join(F.broadcast(per_year), on=PERIOD).select("fold", F.col(PERIOD).cast("int"), "role", "rows")


def cross_validate(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    rows = _labelled(spark, tables_dir)
    folds = V.expanding_folds(rows, PERIOD, k)
    per = V.fold_scores(rows, folds, "fold", PERIOD, X, Y).select("fold", "train_rows", "test_rows", "mse", "r2")
    summary = per.agg(
        F.lit(0).alias("fold"), F.lit(None).cast("bigint").alias("train_rows"),
        F.lit(None).cast("bigint").alias("test_rows"), F.avg("mse").alias("mse"), F.avg("r2").alias("r2"),
        F.stddev_pop("mse").alias("mse_std"), F.sqrt(F.avg("mse")).alias("rmse"),
    )
    fold_rows = per.withColumns({"mse_std": F.lit(None).cast("double"), "rmse": F.lit(None).cast("double")})
    return fold_rows.unionByName(summary).select(
        F.col("fold").cast("int"), "train_rows", "test_rows", "mse", "r2", "mse_std", "rmse"
    )


def walk_forward_backtest(spark: SparkSession, tables_dir: str, first_start: int = 2015, span: int = 3,
                          min_train: int = 50, min_test: int = 10) -> DataFrame:
    rows = read_facts(spark, tables_dir).where(F.col(X).isNotNull() & F.col(Y).isNotNull())
    windows = V.walk_forward_windows(rows, PERIOD, first_start, span)
    per = V.fold_scores(rows, windows, "start_year", PERIOD, X, Y)
    per = per.where((F.col("train_rows") >= min_train) & (F.col("test_rows") >= min_test))
    summary = per.agg(
        F.lit(None).cast("int").alias("start_year"), F.count(F.lit(1)).cast("bigint").alias("train_rows"),
        F.lit(None).cast("bigint").alias("test_rows"), F.avg("mse").alias("mse"), F.avg("mae").alias("mae"),
        F.avg("r2").alias("r2"), F.min("r2").alias("r2_min"), F.max("r2").alias("r2_max"),
        F.stddev_pop("mse").alias("mse_std"),
    )
    window_rows = per.select(
        "start_year", "train_rows", "test_rows", "mse", "mae", "r2",
        *[F.lit(None).cast("double").alias(c) for c in ("r2_min", "r2_max", "mse_std")],
    )
    return window_rows.unionByName(summary)


def performance_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_facts(spark, tables_dir).where(F.col(X).isNotNull() & F.col(Y).isNotNull())
    last = rows.agg(F.max(PERIOD).alias("__last"))
    tagged = cleaning.attach_one_row(rows, last).withColumn(
        "role", F.when(F.col(PERIOD) < F.col("__last") - 1, "history").otherwise("recent")
    )
    fit = V.ols_by_group(tagged.where(F.col("role") == "history"), [], X, Y)
    scored = cleaning.attach_one_row(tagged, fit)
    err = F.col(Y) - (F.col("intercept") + F.col("slope") * F.col(X))
    m = scored.groupBy("role").agg(F.avg(err * err).alias("mse"), F.var_pop(Y).alias("__var"))
    m = m.withColumn("r2", 1 - F.col("mse") / F.col("__var"))
    wide = m.agg(
        F.max(F.when(F.col("role") == "history", F.col("mse"))).alias("base_mse"),
        F.max(F.when(F.col("role") == "recent", F.col("mse"))).alias("recent_mse"),
        F.max(F.when(F.col("role") == "history", F.col("r2"))).alias("base_r2"),
        F.max(F.when(F.col("role") == "recent", F.col("r2"))).alias("recent_r2"),
    )
    rise = 100 * (F.col("recent_mse") - F.col("base_mse")) / F.col("base_mse")
    drop = 100 * (F.col("base_r2") - F.col("recent_r2")) / F.abs(F.col("base_r2"))
    out = wide.withColumns({"mse_rise_pct": rise, "r2_drop_pct": drop})
    status = (
        F.when((F.col("mse_rise_pct") > 30) | (F.col("r2_drop_pct") > 15), "retrain")
        .when((F.col("mse_rise_pct") > 20) | (F.col("r2_drop_pct") > 10), "warning")
        .otherwise("stable")
    )
    return out.withColumn("status", status)


def apply_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.shocked_long(read_facts(spark, tables_dir), "id", VALIDATION_SCENARIOS)


def stress_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample effect of each scenario on the one-feature model."""
    rows = read_facts(spark, tables_dir).where(F.col(X).isNotNull() & F.col(Y).isNotNull())
    fit = V.ols_by_group(rows, [], X, Y)
    j = cleaning.attach_one_row(rows, fit)
    base_pred = F.col("intercept") + F.col("slope") * F.col(X)
    scenarios = sorted({s for s, *_ in VALIDATION_SCENARIOS})
    items = []
    for s in scenarios:
        shocks = {c: (f, o) for sc, c, f, o in VALIDATION_SCENARIOS if sc == s}
        stressed = F.col("intercept") + F.col("slope") * V.shocked_column(X, shocks)
        items.append(F.struct(F.lit(s).alias("scenario"), F.lit(int(X in shocks)).alias("features_shocked"),
                              stressed.alias("stressed_pred")))
    long = j.select(Y, base_pred.alias("base_pred"), F.explode(F.array(*items)).alias("r")).select(Y, "base_pred", "r.*")
    agg = long.groupBy("scenario", "features_shocked").agg(
        F.avg(F.pow(F.col(Y) - F.col("base_pred"), 2)).alias("baseline_mse"),
        F.avg(F.pow(F.col(Y) - F.col("stressed_pred"), 2)).alias("stressed_mse"),
        F.avg(F.col("stressed_pred") - F.col("base_pred")).alias("shift_mean"),
        F.stddev_pop(F.col("stressed_pred") - F.col("base_pred")).alias("shift_std"),
    )
    change = F.col("stressed_mse") - F.col("baseline_mse")
    return agg.select(
        "scenario", F.col("features_shocked").cast("int"), "baseline_mse", "stressed_mse", change.alias("change"),
        F.when(F.col("baseline_mse") != 0, 100 * change / F.col("baseline_mse")).alias("pct_change"),
        "shift_mean", "shift_std",
    )


def resilience_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resilience of two one-feature models to five percentage shocks on the
    test years of the last-periods split."""
    rows = last_period_split(read_facts(spark, tables_dir).where(F.col(PERIOD) >= 2000))
    models = {"ols_depth": "depth_institutions_index", "ols_access": "access_institutions_index"}
    parts = []
    for name, x in models.items():
        both = rows.where(F.col(x).isNotNull() & F.col(Y).isNotNull())
        fit = V.ols_by_group(both.where(F.col("part") == "train"), [], x, Y)
        test = cleaning.attach_one_row(both.where(F.col("part") == "test"), fit)
        base = F.pow(F.col(Y) - (F.col("intercept") + F.col("slope") * F.col(x)), 2)
        items = []
        for s, shocks in RESILIENCE_SHOCKS.items():
            factor = 1 + shocks.get(x, 0.0)
            stressed = F.pow(F.col(Y) - (F.col("intercept") + F.col("slope") * F.col(x) * factor), 2)
            items.append(F.struct(F.lit(s).alias("scenario"), stressed.alias("se")))
        long = test.select(base.alias("base_se"), F.explode(F.array(*items)).alias("r")).select("base_se", "r.*")
        per = long.groupBy("scenario").agg(F.avg("base_se").alias("mse"), F.avg("se").alias("stressed_mse"))
        score = F.greatest(F.lit(0.0), 100 - F.abs(100 * (F.col("stressed_mse") - F.col("mse")) / F.col("mse")))
        parts.append(per.agg(F.avg(score).alias("resilience")).select(F.lit(name).alias("model"), "resilience"))
    out = parts[0].unionByName(parts[1])
    w = Window.orderBy(F.col("resilience").desc_nulls_last(), F.col("model"))
    ranked = out.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("winner", F.col("rank") == 1)


SPLIT_BY_PERIOD_QUANTILE_SQL = """
WITH r AS (SELECT id, year FROM development_facts WHERE overall_financial_development_index IS NOT NULL)
SELECT id, year, CASE WHEN year <= (SELECT quantile_cont(year, 0.8) FROM r) THEN 'train' ELSE 'test' END AS part FROM r
"""


def split_by_period_quantile(spark: SparkSession, tables_dir: str, q: float = 0.8) -> DataFrame:
    rows = _labelled(spark, tables_dir).select("id", PERIOD)
    cut = rows.agg(F.percentile(PERIOD, F.lit(q)).alias("__cut"))
    j = cleaning.attach_one_row(rows, cut)
    return j.select("id", PERIOD, F.when(F.col(PERIOD) <= F.col("__cut"), "train").otherwise("test").alias("part"))


def stratified_split(df: DataFrame, stratum: str, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``part``: in each stratum of n rows, round(test_share n) rows
    (halves up) chosen by a seeded hash of the key are 'test'.  The choice
    depends only on the seed and the data, never on partitioning."""
    h = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = ordinal_rank(h, [stratum], [F.col("__h"), F.col(key)], "__r", "__n")
    n_test = F.floor(F.col("__n") * test_share + 0.5)
    return ranked.withColumn("part", F.when(F.col("__r") <= n_test, "test").otherwise("train")).drop("__h", "__r", "__n")


def split_random(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    prof = read_profiles(spark, tables_dir).select("id", F.col("risk_category").alias("stratum"))
    parts = stratified_split(prof, "stratum", "id", 0.2, seed)
    counts = parts.groupBy("stratum").agg(
        F.count_if(F.col("part") == "train").alias("train"), F.count_if(F.col("part") == "test").alias("test")
    )
    return counts.unpivot(["stratum"], ["train", "test"], "part", "rows").select("stratum", "part", F.col("rows").cast("bigint"))


FIT_LINEAR_SQL = """
SELECT count(*) AS n,
       CASE WHEN var_pop(depth_institutions_index) > 0 THEN regr_slope(overall_financial_development_index, depth_institutions_index) END AS slope,
       CASE WHEN var_pop(depth_institutions_index) > 0 THEN regr_intercept(overall_financial_development_index, depth_institutions_index) END AS intercept,
       CASE WHEN var_pop(overall_financial_development_index) > 0 THEN regr_r2(overall_financial_development_index, depth_institutions_index) END AS r2
FROM development_facts
WHERE overall_financial_development_index IS NOT NULL AND depth_institutions_index IS NOT NULL
"""


def fit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_facts(spark, tables_dir).where(F.col(X).isNotNull() & F.col(Y).isNotNull())
    fit = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.var_pop(X) > 0, F.regr_slope(F.col(Y), F.col(X))).alias("slope"),
        F.when(F.var_pop(X) > 0, F.regr_intercept(F.col(Y), F.col(X))).alias("intercept"),
        F.var_pop(Y).alias("__vy"),
    )
    j = cleaning.attach_one_row(rows, fit)
    resid = F.col(Y) - (F.col("intercept") + F.col("slope") * F.col(X))
    rss = j.agg(F.sum(resid * resid).alias("__rss"), F.var_pop(Y).alias("__v"), F.count(F.lit(1)).alias("__n"))
    stats = cleaning.attach_one_row(fit, rss)
    r2 = F.when((F.col("__v") > 0) & F.col("slope").isNotNull(), 1 - F.col("__rss") / (F.col("__v") * F.col("__n")))
    return stats.select("n", "slope", "intercept", r2.alias("r2"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlens.models.features import feature_table

    return feature_table(_labelled(spark, tables_dir)).select("id", "features", "label")

