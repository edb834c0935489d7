"""The pipeline on a few documents of which each stage has something to do."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from odd_rows import made_up_text, odd_documents


def test_stages_keep_clean_documents(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    item, passage = made_up_text(50, 60), made_up_text(51, 60)
    texts = [
        made_up_text(40, 200),
        made_up_text(40, 200),
        made_up_text(41, 200) + " " + passage,
        made_up_text(42, 200) + " " + passage,
        made_up_text(43, 60) + " " + item,
        "short",
    ]
    documents = odd_documents(spark, texts).selectExpr("*", "cast(length(text) as long) as n_chars")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents.columns
        kept.append({r.doc_id for r in docs.where("doc_id >= 10").collect()})
    assert kept == [{10, 11, 12, 13, 14}, {10, 12, 13, 14}, {10, 12, 13, 14}, {10, 12, 13}]
    left = {r.doc_id: r for r in docs.collect()}
    assert left[12].text == texts[2]
    assert left[13].text.strip() == made_up_text(42, 200) and left[13].n_chars == len(left[13].text)
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == set(left)
