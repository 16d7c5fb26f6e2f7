"""The stages in sequence: junk, copies and benchmark passages go, the rest is encoded."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, left = docs.columns, docs.count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, sf001), "test-stage")
        assert kept.columns == columns
        assert kept.exceptAll(docs).count() == 0
        assert 0.5 * left < kept.count() < left + (name == "quality rules")
        docs, left = kept, kept.count()
    assert docs.join(labels.where("quality = 0"), "doc_id").count() == 0
    encoded = corpus_pipeline.run(spark, sf001)
    assert encoded.count() == left
