"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Missing numbers are NULL throughout the library; ``missing``
also treats NaN as missing for raw inputs that still carry it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: str | Column) -> Column:
    """True where a value is NULL or NaN (NaN only exists in floating columns)."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def clean_double(c: str | Column) -> Column:
    """A floating value with NaN and +-infinity turned into NULL."""
    c = col_of(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN (and infinities) by NULL in the floating columns of ``df``."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    targets = floating if columns is None else floating.intersection(columns)
    if not targets:
        return df
    # SQL text: one call into the JVM per column, which matters for wide panels.
    def cleaned(c: str) -> Column:
        q = "`" + c.replace("`", "``") + "`"
        return F.expr(
            f"CASE WHEN isnan({q}) OR abs({q}) = CAST('Infinity' AS DOUBLE) THEN CAST(NULL AS DOUBLE) ELSE {q} END"
        ).alias(c)

    return df.select(*[cleaned(c) if c in targets else F.col(c) for c in df.columns])


def present_count(columns: Sequence[str | Column]) -> Column:
    """Number of non-NULL values among ``columns`` of one row."""
    if not columns:
        return F.lit(0)
    total = None
    for c in columns:
        term = col_of(c).isNotNull().cast("int")
        total = term if total is None else total + term
    return total


def row_mean(columns: Sequence[str | Column]) -> Column:
    """Mean of the non-NULL values of ``columns`` in a row; NULL when none is present."""
    if not columns:
        return F.lit(None).cast("double")
    total = None
    for c in columns:
        term = F.coalesce(col_of(c).cast("double"), F.lit(0.0))
        total = term if total is None else total + term
    return F.try_divide(total, present_count(columns).cast("double"))


def clamp_keep_null(c: str | Column, low: float | None, high: float | None) -> Column:
    """Clamp a value to [low, high] while a NULL input stays NULL."""
    c = col_of(c)
    out = c
    if low is not None:
        out = F.greatest(out, F.lit(low))
    if high is not None:
        out = F.least(out, F.lit(high))
    return F.when(c.isNotNull(), out)


def title_case(c: str | Column) -> Column:
    """Unicode-aware title case: a letter that starts the text or follows a
    non-letter is upper-cased, every other letter lower-cased; other
    characters are kept as they are."""
    c = col_of(c)
    chars = F.split(c, "")
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.regexp_like(F.element_at(chars, i), F.lit(r"^\p{L}$")),
            F.upper(ch),
        ).otherwise(F.lower(ch)),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def income_label(c: str | Column) -> Column:
    """Map the four lower-case income labels to title case; leave others alone."""
    c = col_of(c)
    # Income group labels as received -> standard display labels.
    mapping = {
        "High income": "High Income",
        "Upper middle income": "Upper Middle Income",
        "Lower middle income": "Lower Middle Income",
        "Low income": "Low Income",
    }
    out = c
    for raw, std in mapping.items():
        out = F.when(c == raw, F.lit(std)).otherwise(out)
    return out
