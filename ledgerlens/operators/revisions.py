"""Which delivery changed which cell of a panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double

DELIVERY = ["arrived_at", "source_file"]


def _cells(columns: Sequence[str]) -> Column:
    """All values of a row as one array; NaN counts as missing."""
    return F.array(*[clean_double(c) for c in columns])


def cell_changes(panel: DataFrame, arrivals: DataFrame, columns: Sequence[str], entity: str = "iso3",
                 period: str = "year") -> DataFrame:
    """One row per cell that a delivery changes, with the value before and after.

    The panel starts with the row of least row_seq per key.  Deliveries apply
    by arrival time, then file name; in each, the last line of a key replaces
    all its cells.  A key's rows are compared with their predecessors only,
    and unchanged cells are dropped before cells become rows."""
    key = [entity, period]
    delivered = (
        arrivals.select(*key, *DELIVERY, F.struct("file_line", _cells(columns).alias("cells")).alias("line"))
        .groupBy(*key, *DELIVERY)
        .agg(F.max("line").alias("line"))
        .select(*key, *DELIVERY, F.lit(True).alias("delivered"), "line.cells")
    )
    touched = arrivals.select(F.col(entity).alias("__entity"), F.col(period).alias("__period")).distinct()
    same_key = F.col(entity).eqNullSafe(F.col("__entity")) & F.col(period).eqNullSafe(F.col("__period"))
    start = (
        panel.select(*key, F.struct("row_seq", _cells(columns).alias("cells")).alias("line"))
        .join(touched, same_key, "left_semi")
        .groupBy(*key)
        .agg(F.min("line").alias("line"))
        .select(*key, F.lit(False).alias("delivered"), "line.cells")
    )
    in_turn = Window.partitionBy(*key).orderBy("delivered", *DELIVERY)
    names = F.array(*[F.lit(c) for c in columns])
    nothing = F.array_repeat(F.lit(None).cast("double"), len(columns))
    steps = delivered.unionByName(start, allowMissingColumns=True).withColumn(
        "before", F.coalesce(F.lag("cells").over(in_turn), nothing)
    )
    zipped = F.arrays_zip(names.alias("column_name"), F.col("before").alias("old_value"), F.col("cells").alias("new_value"))
    changed = F.filter(zipped, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    return steps.where("delivered").select(*key, *DELIVERY, F.inline(changed)).select(
        *key, "column_name", *DELIVERY, "old_value", "new_value"
    )
