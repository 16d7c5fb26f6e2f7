"""From raw documents to token ids: the corpus operators in sequence.

Each stage takes (spark, documents, data folder) and works on what the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hidrored.llm import decontaminate, quality, simhash, thresholds
from hidrored.llm.common import stored, table
from hidrored.llm.queries import encoded_digests


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.accepted_documents(docs, table(spark, data_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return thresholds.kept_documents(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return decontaminate.without_hits(docs, table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining documents, as counts and checksums."""
    return encoded_digests(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level bpe", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
