"""The corpus pipeline from stored tables to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_works_on_what_is_left(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.links.stored(stage(spark, docs, sf001), "test")
        assert docs.columns == before.columns and docs.dtypes == before.dtypes, name
        kept.append(docs.count())
    assert kept[0] > kept[1] > 0.8 * kept[0] and kept[1] >= kept[2] > kept[3] > 0.6 * kept[0]
    packed = corpus_pipeline.pack(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
