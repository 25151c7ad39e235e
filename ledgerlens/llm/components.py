"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored


def _pairs(df: DataFrame, high: str, low: str) -> DataFrame:
    return df.select(F.col(high).alias("a"), F.col(low).alias("b")).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node: columns ``node`` and ``root``.

    ``edges`` has columns a and b of any order and direction; nodes without
    edges, and roots themselves, do not appear in the result. Each round moves
    the larger neighbours of a node to its least neighbour, then does the same
    for smaller ones, until only stars are left; rounds grow with the
    logarithm of the longest path. The edges of a round are written to the
    shared folder."""
    star = stored(_pairs(edges.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")), "x", "y"), "edges")
    before = None
    while True:
        both = star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _pairs(both.where("b > a").join(least, "a"), "b", "low")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("x"), "low")
        star = stored(_pairs(moved, "x", "low"), "edges")
        now = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return star.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
