"""Exact ranks for global or few-group orderings.

A ``row_number`` window partitioned by a low-cardinality key (a region, an
income group, or no key at all) sends each group to one task.  ``ordinal_rank``
instead range-partitions on the full ordering, numbers rows inside each
partition and adds the counts of the earlier partitions of the same group,
taken from a small (group x partition) table.  The partitioned rows are
written once: planned twice, they could be cut at different points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir

_POS_BITS = 33


def ordinal_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    rank_col: str = "rank",
    size_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position of each row within its group, in the given
    order (which must break every tie), and optionally the group size.

    Work is spread over ``partitions`` range partitions whatever the group
    sizes; the only grouped state is one row per (group, partition)."""
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + orders
    ranged = df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns(
        {
            "__pid": F.shiftright(F.col("__mid"), _POS_BITS),
            "__pos": F.col("__mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        }
    )
    path = f"{new_run_dir(spark, 'ranks')}/rows"
    tagged.drop("__mid").write.parquet(path)
    tagged = spark.read.schema(tagged.drop("__mid").schema).parquet(path)
    per_part = tagged.groupBy(*group_cols, "__pid").agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__pos").alias("__first")
    )
    w = Window.partitionBy(*[F.col(g) for g in group_cols]).orderBy("__pid")
    offsets = per_part.withColumns(
        {
            "__offset": F.coalesce(F.sum("__cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "__gsize": F.sum("__cnt").over(Window.partitionBy(*[F.col(g) for g in group_cols])),
        }
    ).drop("__cnt")
    renamed = offsets.select(
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(group_cols)],
        F.col("__pid").alias("__opid"), "__first", "__offset", "__gsize",
    )
    on = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(group_cols)]
    on.append(F.col("__pid") == F.col("__opid"))
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    joined = tagged.join(F.broadcast(renamed), on=cond, how="inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("__pos") - F.col("__first") + 1 + F.col("__offset")).alias(rank_col),
        F.col("__gsize"),
    )
    if size_col:
        out = out.withColumnRenamed("__gsize", size_col)
    else:
        out = out.drop("__gsize")
    return out
