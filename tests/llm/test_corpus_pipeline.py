"""The stages of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimforge.session import run_folder
from tests.llm.rows import documents, sentence


def test_stages_keep_clean_documents_and_apply_their_decisions(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = run_folder(spark, "test")
    docs = (spark.createDataFrame(documents(), "doc_id long, text string")
                 .withColumn("lang", F.lit("xx")).withColumn("score", F.lit("clash")).withColumn("n_chars", F.length("text").cast("long")))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, sentence(2, 60))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = []
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number < 4:
            assert docs.columns == columns
            kept.append(sorted((r["doc_id"] or 0 for r in docs.collect())))
    assert kept[0] == [0, 4, 7, 10, 11, 12, 13, 13, 13, 17, 18, 20, 21]
    assert kept[1] == [0, 4, 11, 12, 13, 13, 17, 20, 21]
    assert kept[2] == kept[3] == [0, 4, 13, 13, 17, 20, 21]
    assert {r["doc_id"] or 0 for r in docs.collect()} == set(kept[3])
