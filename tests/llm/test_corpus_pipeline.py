"""The pipeline's stages keep the documents' columns and do their work."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_on_the_small_tables(spark, sf0001, tmp_path):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, before = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        after = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert after and after <= before
        assert number < 3 or after == before
        before = after
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert docs.where("n_tokens <> size(ids)").count() == 0
