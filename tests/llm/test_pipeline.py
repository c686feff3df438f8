"""The five stages in order over landed documents, each doing its own part."""

from __future__ import annotations

import os

import corpus_pipeline
from genefold.llm import secrets, simhash


def test_stages_over_odd_documents(spark, odd_docs, data_dir):
    columns = odd_docs.columns
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == columns, name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {r["doc_id"] for r in last} == {6, 9, 10, 11}
    assert all(r["token_ids"] for r in last)


def test_run_over_landed_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    landed = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*landed.columns, "token_ids"]
    once = result.drop("token_ids").dropDuplicates(["doc_id"]).cache()
    assert 0 < once.count() < landed.count()
    assert once.select("source").distinct().count() == landed.select("source").distinct().count()
    assert secrets.find_secrets(once).filter("size(spans) > 0").count() == 0
    assert simhash.near_duplicates(once).groupBy("component_id").count().filter("count > 1").count() <= 2


def test_empty_table(spark, odd_docs, data_dir):
    docs = odd_docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
    assert docs.count() == 0
