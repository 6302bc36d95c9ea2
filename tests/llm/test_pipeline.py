"""The corpus pipeline on the small tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, sf, odd):
    for folder in (sf, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder).checkpoint()
            assert kept.columns == docs.columns, name
            assert 0 < kept.count() <= 3 * docs.count(), name
            assert kept.join(docs, "text", "left_anti").where("text is not null").count() == 0, name
            docs = kept
        assert set(docs.columns) < set(corpus_pipeline.STAGES[-1][1](spark, docs, folder).columns)


def test_stages_take_an_empty_table(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf).count() == 0, name
