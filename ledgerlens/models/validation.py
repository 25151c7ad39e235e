"""Model validation over a long table of predictions.

Metrics take a frame of (model, keys..., actual, prediction) and are grouped
aggregates per model, so any number of models is scored in one job.  Folds,
walk-forward windows and stress scenarios are expressed by tagging each row
with the folds, windows or scenarios it belongs to (an ``explode`` over a
bounded list), after which every per-fold fit and score is again a grouped
aggregate: no driver loop over folds and no cross join.

The one-feature least-squares model used by the checks is fitted with
``regr_slope`` / ``regr_intercept``; any MLlib model can be scored the same
way by producing the prediction column first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import log_normal_cdf, pearson, population_kurtosis, population_skewness
from ledgerlens.operators.cleaning import attach_one_row
from ledgerlens.operators.quantiles import quantile_table
from ledgerlens.operators.ranking import ordinal_rank


def regression_metrics(pred: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """n, MSE, RMSE, MAE, R-squared (1 - MSE / population variance) and MAPE
    (a fraction over non-zero actuals) per group."""
    ok = pred.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())
    err = F.col("actual") - F.col("prediction")
    agg = ok.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop("actual").alias("__var"),
        F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))).alias("mape"),
    )
    return agg.select(
        *group, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
        F.when(F.col("__var") > 0, 1.0 - F.col("mse") / F.col("__var")).alias("r2"), "mape",
    )


def residuals(pred: DataFrame) -> DataFrame:
    return pred.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull()).withColumn(
        "residual", F.col("actual") - F.col("prediction")
    )


def residual_statistics(pred: DataFrame) -> DataFrame:
    r = F.col("residual")
    return residuals(pred).groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean"), F.min(r).alias("min"), F.max(r).alias("max"),
        F.stddev_pop(r).alias("std"), population_skewness(r).alias("skewness"), population_kurtosis(r).alias("kurtosis"),
    )


def residual_normality(pred: DataFrame) -> DataFrame:
    """Jarque-Bera from the population moments, and Anderson-Darling A2 on
    standardised residuals ranked within each model (range-partitioned
    ranks, so one model's residuals are not sorted in a single task)."""
    res = residuals(pred)
    stats = res.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("residual").alias("__mean"), F.stddev_samp("residual").alias("__sd"),
        population_skewness("residual").alias("__skew"), population_kurtosis("residual").alias("__kurt"),
    )
    ranked = ordinal_rank(res.select("model", "residual", *[c for c in ("id",) if c in res.columns]), ["model"],
                          [F.col("residual")] + ([F.col("id")] if "id" in res.columns else []), "i")
    z = ranked.join(F.broadcast(stats), on="model").withColumn("z", (F.col("residual") - F.col("__mean")) / F.col("__sd"))
    i, n = F.col("i").cast("double"), F.col("n").cast("double")
    term = (2 * i - 1) * log_normal_cdf(F.col("z")) + (2 * n - 2 * i + 1) * log_normal_cdf(-F.col("z"))
    ad = z.groupBy("model").agg(F.sum(term).alias("__sum"), F.first("n").alias("__n"))
    out = stats.join(ad, on="model", how="left")
    nn = F.col("n").cast("double")
    jb = nn / 6.0 * (F.pow("__skew", 2) + F.pow("__kurt", 2) / 4.0)
    a2 = F.when(F.col("__sd") > 0, -nn - F.col("__sum") / nn)
    crit = F.round(0.787 / (1 + 4.0 / nn - 25.0 / (nn * nn)), 3)
    return out.select(
        "model", jb.alias("jb"), F.exp(-jb / 2.0).alias("jb_p"), (F.exp(-jb / 2.0) > 0.05).alias("jb_normal"),
        a2.alias("ad"), crit.alias("ad_critical_5"), (a2 < crit).alias("ad_normal"),
    )


def heteroscedasticity_check(pred: DataFrame, limit: float = 0.1) -> DataFrame:
    res = residuals(pred).withColumn("__sq", F.col("residual") * F.col("residual"))
    out = res.groupBy("model").agg(pearson("prediction", "__sq").alias("r"))
    return out.select("model", "r", (F.abs("r") < limit).alias("passed"))


def residual_autocorrelation(pred: DataFrame, entity: str, period: str, limit: float = 0.1) -> DataFrame:
    """Lag-one correlation of residuals within each entity's series."""
    res = residuals(pred)
    w = Window.partitionBy("model", entity).orderBy(period)
    pairs = res.withColumn("__prev", F.lag("residual").over(w)).where(F.col("__prev").isNotNull())
    out = pairs.groupBy("model").agg(F.count(F.lit(1)).alias("pairs"), pearson("residual", "__prev").alias("r"))
    out = res.select("model").distinct().join(out, on="model", how="left")
    return out.select(
        "model", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"), "r",
        (F.abs("r") < limit).alias("passed"),
    )


def residual_outliers(pred: DataFrame) -> DataFrame:
    res = residuals(pred)
    q = quantile_table(res, "model", "residual", [0.25, 0.75])
    q = q.select("model", (F.col("q")[0] - 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("lower"),
                 (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("upper"))
    j = res.join(F.broadcast(q), on="model")
    out = j.groupBy("model").agg(
        F.first("lower").alias("lower"), F.first("upper").alias("upper"),
        F.count_if((F.col("residual") < F.col("lower")) | (F.col("residual") > F.col("upper"))).alias("outliers"),
        F.count(F.lit(1)).alias("__n"),
    )
    return out.select("model", "lower", "upper", "outliers", (100.0 * F.col("outliers") / F.col("__n")).alias("pct"))


def leaderboard(metrics: DataFrame, good_r2: float = 0.95) -> DataFrame:
    """Rank models by R-squared (NULL last, ties by name); one row per model."""
    w = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("model"))
    ranked = metrics.select("model", "r2").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        "model", "r2", "rank", (F.col("rank") == 1).alias("best"),
        F.when(F.col("r2") > good_r2, "Good").otherwise("Needs Attention").alias("status"),
    )


def classification_report(pairs: DataFrame) -> DataFrame:
    """Per class precision, recall, F1 and support, macro and weighted means,
    and accuracy on every row, from (actual, prediction) pairs."""
    counts = pairs.groupBy("actual", "prediction").agg(F.count(F.lit(1)).alias("c"))
    labels = counts.select(F.col("actual").alias("class")).union(counts.select(F.col("prediction"))).distinct()
    support = counts.groupBy("actual").agg(F.sum("c").alias("support"))
    predicted = counts.groupBy("prediction").agg(F.sum("c").alias("pred"))
    correct = counts.where(F.col("actual") == F.col("prediction")).select(F.col("actual").alias("class"), F.col("c").alias("tp"))
    per = (
        labels.join(support.withColumnRenamed("actual", "class"), "class", "left")
        .join(predicted.withColumnRenamed("prediction", "class"), "class", "left")
        .join(correct, "class", "left")
        .fillna(0, ["support", "pred", "tp"])
    )
    precision = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per = per.withColumn("f1", f1)
    totals = per.agg(
        F.sum("support").alias("__all"), F.sum("tp").alias("__tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    acc = (F.col("__tp") / F.col("__all")).alias("accuracy")
    rows = per.select("class", "precision", "recall", "f1", F.col("support").cast("bigint"))
    macro = totals.select(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                          F.col("mf").alias("f1"), F.col("__all").cast("bigint").alias("support"))
    weighted = totals.select(F.lit("weighted avg").alias("class"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                             F.col("wf").alias("f1"), F.col("__all").cast("bigint").alias("support"))
    return attach_one_row(rows.unionByName(macro).unionByName(weighted), totals.select(acc))


# ---------------------------------------------------------------- folds and windows


def expanding_folds(df: DataFrame, period: str, k: int = 5) -> DataFrame:
    """(fold, period, role): k test blocks of b = floor(m/(k+1)) distinct
    periods at the end, each trained on all earlier periods.  Built from the
    distinct periods (a table bounded by the number of periods)."""
    years = df.select(period).distinct()
    m = years.count()
    b = m // (k + 1)
    if b == 0:
        raise ValueError(f"{m} distinct periods are too few for {k} expanding folds")
    pos = years.withColumn("__pos", F.row_number().over(Window.orderBy(period)))
    tagged = pos.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    start = F.lit(m) - (F.lit(k) - F.col("fold") + 1) * b + 1
    end = F.lit(m) - (F.lit(k) - F.col("fold")) * b
    role = F.when(F.col("__pos").between(start, end), "test").when(F.col("__pos") < start, "train")
    return tagged.withColumn("role", role).where(F.col("role").isNotNull()).select(
        F.col("fold").cast("int"), period, "role"
    )


def walk_forward_windows(df: DataFrame, period: str, first_start: int, span: int = 3) -> DataFrame:
    """(window start, period, role): windows start at ``first_start`` and
    continue while start + span <= the last period; train on earlier periods,
    test on [start, start + span)."""
    years = df.select(period).distinct()
    last = years.agg(F.max(period).alias("__last"))
    tagged = attach_one_row(years, last).withColumn(
        "start_year", F.explode(F.sequence(F.lit(first_start), F.greatest(F.col("__last") - span, F.lit(first_start))))
    ).where(F.col("start_year") + span <= F.col("__last"))
    role = F.when(F.col(period) < F.col("start_year"), "train").when(
        F.col(period) < F.col("start_year") + span, "test"
    )
    return tagged.withColumn("role", role).where(F.col("role").isNotNull()).select(
        F.col("start_year").cast("int"), period, "role"
    )


def ols_by_group(df: DataFrame, group: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line of y on x per group (rows with both non-NULL)."""
    return df.groupBy(*group).agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"), F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_count(F.col(y), F.col(x)).alias("train_rows"),
    )


def fold_scores(rows: DataFrame, tags: DataFrame, tag: str, period: str, x: str, y: str) -> DataFrame:
    """Fit per tag on its train rows and score its test rows: (tag,
    train_rows, test_rows, mse, mae, r2)."""
    both = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    tagged = both.join(F.broadcast(tags), on=period, how="inner")
    fits = ols_by_group(tagged.where(F.col("role") == "train"), [tag], x, y)
    test = tagged.where(F.col("role") == "test").join(F.broadcast(fits), on=tag, how="left")
    pred = F.col("intercept") + F.col("slope") * F.col(x)
    err = F.col(y) - pred
    scored = test.groupBy(tag).agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.var_pop(y).alias("__var"), F.first("train_rows").alias("train_rows"),
    )
    all_tags = tags.select(tag).distinct()
    out = all_tags.join(scored, tag, "left").join(fits.select(tag, F.col("train_rows").alias("__tr")), tag, "left")
    return out.select(
        tag, F.coalesce(F.col("__tr"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"), "mse", "mae",
        F.when(F.col("__var") > 0, 1 - F.col("mse") / F.col("__var")).alias("r2"),
    )


# ---------------------------------------------------------------- stress scenarios


def shocked_long(df: DataFrame, key: str, scenarios: Sequence[tuple[str, str, float, float]]) -> DataFrame:
    """(key, scenario, column_name, value) for each row and shocked column:
    value = x * factor + offset; absent columns are ignored.  Built with one
    ``explode`` over the fixed list of (scenario, column) shocks."""
    present = [s for s in scenarios if s[1] in df.columns]
    items = [
        F.struct(F.lit(s).alias("scenario"), F.lit(c).alias("column_name"),
                 (F.col(c) * f + o).alias("value"))
        for s, c, f, o in present
    ]
    return df.select(key, F.explode(F.array(*items)).alias("r")).select(key, "r.*")


def shocked_column(x: str, scenario_shocks: dict[str, tuple[float, float]]) -> Column:
    """The feature after a scenario's shock (unchanged when not shocked)."""
    if x in scenario_shocks:
        f, o = scenario_shocks[x]
        return F.col(x) * f + o
    return F.col(x)
