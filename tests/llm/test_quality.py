"""Rule extraction, scoring of made-up junk, and held-out accuracy on the labelled documents."""

from __future__ import annotations

import numpy as np

from hidrored.llm.quality import (PENALTY, _statistics, accepted_documents, applies, fit,
                                  quality_scores, tree_rules)
from hidrored.llm.queries import document_quality
from hidrored.llm.text_stats import text_counts


def test_tree_rules():
    text = """Model
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 1.5E-4)
      Predict: 0.0
     Else (feature 1 > 1.5E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    If (feature 0 <= 0.5)
     Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 0.0
"""
    low, high = ("symbols", False, 0.5), ("symbols", True, 0.5)
    assert tree_rules(text) == [(low,), (low, ("capitals", False, 1.5e-4)),
                                (low, ("capitals", True, 1.5e-4)), (high,)]


def test_made_up_junk(spark):
    rows = [(i, f"plain words number {i} go here and there" if i % 3 else f"BUY $$$ NOW ### {i}",
             "x") for i in range(90)] + [(None, None, "x"), (90, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(3, None)],
                                   "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality_scores(docs, labels).collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(90))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 92
    kept = accepted_documents(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id < 90").count() == 60
    assert {r["score"] for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert accepted_documents(docs, labels.where("quality = 1")).count() == 92
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_fit_converges(spark, sf001):
    counts = text_counts(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    model = fit(counts, labels)
    rules, weights = zip(*model.rules)
    rows = counts.join(labels, "doc_id").select("quality", "doc_id", *_statistics()).select(
        model.score(), "quality", *(applies(rule).cast("double") for rule in rules)).collect()
    score, quality, *met = np.array(rows, dtype=float).T
    slopes = np.array(met) @ (score - quality) / len(rows)
    assert abs(np.mean(score - quality)) < 0.02 * PENALTY
    assert np.allclose(slopes, -PENALTY * np.sign(weights), atol=0.02 * PENALTY)


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = (document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
            .select("predicted", "quality").collect())
    assert len(rows) > 50
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.95
