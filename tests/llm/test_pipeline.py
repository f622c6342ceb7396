from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    ids = {row["doc_id"] for row in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns and out.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
        kept = {row["doc_id"] for row in out.select("doc_id").collect()}
        assert kept <= ids and len(kept) > 0.8 * len(ids), name


def test_run_ends_with_token_ids(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).select("text", "token_ids").collect()
    assert rows and all(len(np.frombuffer(row["token_ids"], "<u4")) > 0 for row in rows if row["text"])
