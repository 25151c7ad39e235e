"""Exact quantiles of many columns or groups at once, without sorting.

Each pass counts the values of every group per value range, which partial
aggregation does before the shuffle. Only the ranges that hold a wanted position
are looked at again, until a range holds one value or few enough to list. No
task holds a whole column, and the driver sees counts of ranges only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import clean_double

#: Ranges that a pass cuts a range into, and values up to which ranges are listed.
RANGES, LISTED = 128, 200


def _positions(count: int, probabilities: Sequence[float]) -> set[int]:
    return {r for p in probabilities for r in (math.floor((count - 1) * p), math.ceil((count - 1) * p))}


def group_quantiles(values: DataFrame, group: str, value: str, probabilities: Sequence[float]) -> dict:
    """The quantiles of each group's non-null values, by linear interpolation
    between order statistics; None for groups without values. ``values`` is read
    several times. Groups are few, such as column names."""
    kind, spark = values.schema[group].dataType, values.sparkSession
    rows = values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    sizes, found, left = {}, {}, []  # found: (group, position) -> value; left: ranges with their positions
    for g, n, low, high in rows.groupBy("g").agg(F.count("v"), F.min("v"), F.max("v")).collect():
        sizes[g] = n
        if n:
            left.append((g, low, high, n, 0, _positions(n, probabilities)))
    while left:
        still = []
        for g, low, high, n, below, wanted in left:
            ends = {below: low, below + n - 1: high} if low < high else dict.fromkeys(wanted, low)
            found |= {(g, r): ends[r] for r in wanted if r in ends}
            if rest := {r for r in wanted if r not in ends}:
                still.append((g, low, high, n, below, rest))
        left = []
        if not still:
            break
        schema = T.StructType([T.StructField("of", kind), *[T.StructField(c, T.DoubleType()) for c in ("low", "high")]])
        ranges = F.broadcast(spark.createDataFrame([r[:3] for r in still], schema))  # one row per column and quantile at most
        inside = rows.join(ranges, F.col("g").eqNullSafe(F.col("of")) & F.col("v").between(F.col("low"), F.col("high")))
        parts: dict = {}
        if all(r[3] <= LISTED for r in still):
            for g, low, v in inside.select("g", "low", "v").collect():
                parts.setdefault((g, low), []).append(v)
            for g, low, _, _, below, wanted in still:
                values_there = sorted(parts[g, low])
                found |= {(g, r): values_there[r - below] for r in wanted}
            break
        place = (F.col("v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        part = F.least(F.floor(place * RANGES), F.lit(RANGES - 1)).alias("part")
        counts = inside.groupBy("g", "low", part).agg(F.count("v").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
        for row in sorted(counts.collect(), key=lambda r: r["part"]):
            parts.setdefault((row["g"], row["low"]), []).append(row)
        for g, low, _, _, below, wanted in still:
            for row in parts[g, low]:
                if own := {r for r in wanted if below <= r < below + row["n"]}:
                    left.append((g, row["least"], row["most"], row["n"], below, own))
                below += row["n"]

    def between(g, p: float) -> float | None:
        if not sizes[g]:
            return None
        place = (sizes[g] - 1) * p
        first, second = math.floor(place), math.ceil(place)
        if first == second or found[g, first] == found[g, second]:
            return found[g, first]
        return (second - place) * found[g, first] + (place - first) * found[g, second]

    return {g: [between(g, p) for p in probabilities] for g in sizes}


def quantile_table(values: DataFrame, group: str, value: str, probabilities: Sequence[float]) -> DataFrame:
    """``group_quantiles`` as a table: the group and ``q``, an array."""
    schema = T.StructType([values.schema[group], T.StructField("q", T.ArrayType(T.DoubleType()))])
    return values.sparkSession.createDataFrame(list(group_quantiles(values, group, value, probabilities).items()), schema)


def column_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, list[float | None]]:
    """``group_quantiles`` of each column; NULL, NaN and infinities are skipped.
    The columns are kept in the executors' memory or disk meanwhile."""
    if not columns:
        return {}
    kept = df.select(*[clean_double(F.col(c).cast("double")).alias(c) for c in columns]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cells = F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).alias("v")) for i, c in enumerate(columns)])
        long = kept.select(F.explode(cells).alias("cell")).select("cell.c", "cell.v").where("v IS NOT NULL")
        found = group_quantiles(long, "c", "v", probabilities)
    finally:
        kept.unpersist()
    return {c: found.get(i, [None] * len(probabilities)) for i, c in enumerate(columns)}


def one_row(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """A frame with one row of doubles, in the session of ``df``."""
    schema = T.StructType([T.StructField(name, T.DoubleType()) for name in values])
    return df.sparkSession.createDataFrame([tuple(values.values())], schema)
