"""Exact token counts of a corpus for every context limit.

Documents are counted by encoded length. That histogram answers everything:
suffix sums over its lengths give, for a context limit L, how many documents
reach L and how many tokens remain when every document is cut at L.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import count_tokens, default_vocabulary
from ledgerlens.llm.texts import stored
from ledgerlens.sources.tables import read_table

#: Lengths per block of the two-step running sums.
BLOCK = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents per length, ``n_tokens`` and ``n_docs``; null lengths count as 0."""
    return lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).agg(
        F.count(F.lit(1)).alias("n_docs")
    )


def limits_table(histogram: DataFrame) -> DataFrame:
    """One row per occurring length L, read as a context limit.

    ``docs_up_to`` and ``docs_over`` count documents of at most L and of more
    than L tokens; ``tokens_up_to`` sums the former's tokens;
    ``truncated_total`` is the corpus total when each document keeps at most L
    tokens; ``quantile`` is the share of documents of at most L tokens.

    Sums run within blocks of lengths, then over one row per block, so no
    task holds more than a block or the list of blocks."""
    block = F.floor(F.col("n_tokens") / BLOCK)
    blocks = histogram.groupBy(block.alias("block")).agg(
        F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens")
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(every).alias("all_docs"),
    )
    within = Window.partitionBy("block").orderBy("n_tokens")
    summed = histogram.withColumn("block", block).select(
        "*",
        F.sum("n_docs").over(within).alias("docs"),
        F.sum(F.col("n_docs") * F.col("n_tokens")).over(within).alias("tokens"),
    )
    over = F.col("all_docs") - F.col("docs_up_to")
    return (
        summed.join(offsets, "block")
        .select(
            "n_tokens",
            "n_docs",
            (F.col("docs") + F.col("docs_before")).alias("docs_up_to"),
            (F.col("tokens") + F.col("tokens_before")).alias("tokens_up_to"),
            "all_docs",
        )
        .select(
            "n_tokens",
            "n_docs",
            "docs_up_to",
            over.alias("docs_over"),
            "tokens_up_to",
            (F.col("tokens_up_to") + F.col("n_tokens") * over).alias("truncated_total"),
            (F.col("docs_up_to") / F.col("all_docs")).alias("quantile"),
        )
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: tokens left when each document keeps at most ``limit``; 0 for
    an empty histogram."""
    kept = F.least("n_tokens", F.lit(limit)) * F.col("n_docs")
    return histogram.agg(F.coalesce(F.sum(kept), F.lit(0)).alias("truncated_total"))


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """One row: the least length that at least ``share`` of the documents do
    not exceed; null for an empty table."""
    return limits.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def corpus_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The limits table of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    # Written once: the table reads the histogram twice.
    return limits_table(stored(length_histogram(count_tokens(docs, default_vocabulary(), keep=())), "lengths"))
