"""Statistical aggregate expressions.

Quantiles are exact by default (``percentile``: linear interpolation between
order statistics, the same rule as the usual dataframe libraries); pass
``approx=True`` for ``percentile_approx`` on very large groups, whose memory is
bounded by its accuracy setting instead of by the number of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import col_of

APPROX_ACCURACY = 10_000


def quantile(c: str | Column, p: float, approx: bool = False) -> Column:
    c = col_of(c)
    if approx:
        return F.percentile_approx(c, p, APPROX_ACCURACY)
    return F.percentile(c, F.lit(p))


def quantiles(c: str | Column, ps: list[float], approx: bool = False) -> Column:
    """Array of quantiles of one column, computed in a single pass."""
    c = col_of(c)
    if approx:
        return F.percentile_approx(c, ps, APPROX_ACCURACY)
    return F.percentile(c, F.array(*[F.lit(p) for p in ps]))


def pandas_skewness(c: str | Column) -> Column:
    """Bias-corrected sample skewness; NULL under 3 values, 0 for a constant."""
    c = col_of(c)
    n = F.count(c).cast("double")
    corrected = F.skewness(c) * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None).cast("double")).when(
        F.stddev_pop(c) == 0, F.lit(0.0)
    ).otherwise(corrected)


def pandas_kurtosis(c: str | Column) -> Column:
    """Bias-corrected excess kurtosis; NULL under 4 values, 0 for a constant."""
    c = col_of(c)
    n = F.count(c).cast("double")
    g2 = F.kurtosis(c)
    corrected = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n < 4, F.lit(None).cast("double")).when(
        F.stddev_pop(c) == 0, F.lit(0.0)
    ).otherwise(corrected)


def population_skewness(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(F.stddev_pop(c) > 0, F.skewness(c))


def population_kurtosis(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(F.stddev_pop(c) > 0, F.kurtosis(c))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL when fewer
    than 2 such rows or either side is constant (never a division error)."""
    x, y = col_of(x), col_of(y)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.when((sxx > 0) & (syy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
    return F.when(F.regr_count(y, x) >= 2, r)


def log_normal_cdf(z: Column) -> Column:
    """ln Phi(z), accurate in the far lower tail.

    Uses the complementary error function with the Numerical Recipes
    Chebyshev fit (fractional error below 1.2e-7)."""
    x = F.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + 0.5 * x)
    poly = (
        -x * x
        - 1.26551223
        + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (-0.18628806
        + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (-0.82215223 + t * 0.17087277))))))))
    )
    log_tail = F.log(0.5 * t) + poly
    return F.when(z < 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))
