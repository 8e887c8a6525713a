from __future__ import annotations

import os

import corpus_pipeline


def test_stages_hand_on_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
    result = corpus_pipeline.run(spark, tables)
    assert 0 < result.count() and result.columns == ["doc_id", "ids", "decoded"]
