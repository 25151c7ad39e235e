"""From raw documents to token ids for training, in five stages.

Low-quality documents go, then exact copies, then near copies; the languages
are evened out by repeating documents of the smaller ones; what is left is
encoded. Every stage is written as a table, which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import default_vocabulary, encode
from ledgerlens.llm.exact_dedup import drop_copies
from ledgerlens.llm.quality_classifier import keep_accepted, train
from ledgerlens.llm.shingle_join import drop_near_duplicates
from ledgerlens.llm.source_mixing import repeat_to_weights, reviewed_languages
from ledgerlens.llm.texts import stored
from ledgerlens.sources.tables import read_table


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels table accepts."""
    return keep_accepted(docs, train(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that differs in white space only."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80% of their five-word shingles."""
    return drop_near_duplicates(docs, size=5, percent=80)


def even_out_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of smaller languages partly more than once."""
    return repeat_to_weights(docs, reviewed_languages(spark, sf_dir, docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source and lang with the text's token ids and their number."""
    encoded = encode(docs, default_vocabulary(), keep=("doc_id", "source", "lang"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("accept_quality", accept_quality),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("even_out_languages", even_out_languages),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the token ids per document."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
