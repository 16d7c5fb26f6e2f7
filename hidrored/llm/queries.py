"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder and derives compact columns (counts,
checksums, verdicts) from the operator's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.llm import (bpe, decontaminate, html_text, language, merkle, minhash, quality, search,
                          shards, simhash, thresholds, token_files, urls)
from hidrored.llm.common import scratch_path, stored, table


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages shared with the benchmark, and the items."""
    hits = decontaminate.benchmark_hits(table(spark, data_dir, "documents"),
                                        table(spark, data_dir, "benchmark"))
    items = F.coalesce(F.array_sort("items"), F.array().cast("array<string>"))
    n_hit = decontaminate.hit_words(F.col("spans"))
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"),
                       F.size(items).cast("long").alias("n_items"),
                       _sha256(F.array_join(items, ",")).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, and the bytes they decode to, as checksums."""
    return encoded_digests(table(spark, data_dir, "documents"))


def encoded_digests(documents: DataFrame) -> DataFrame:
    """Number and checksum of each document's token ids, and checksum of the decoded bytes.

    The ids are stored before they are decoded, so encoding and decoding never share the memory
    of an executor, and a lost decoding task does not encode again.
    """
    ids = bpe.encode(documents).select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                       _sha256(F.array_join("ids", " ")).alias("ids_sha256"), "ids")
    return bpe.decode(stored(ids, "token-ids")).select("doc_id", "n_tokens", "ids_sha256",
                                  F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as packed files and check them off from the files."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(table(spark, data_dir, "documents"), path, end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by a rule model; a fifth of the labels is held out."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality.quality_scores(documents, table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's text and whether it passes the certified quality rules."""
    judged = thresholds.verdicts(table(spark, data_dir, "documents"),
                                 table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "broken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a third of the labelled ones is held out."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: Rules for the crawl: host and start of the path.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return urls.judge_urls(table(spark, data_dir, "pages"), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document; shards are of nearly equal bytes."""
    placed = shards.balanced_shards(table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page and its length."""
    found = html_text.extract_text(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle leaf and proof of each document, and whether it still verifies.

    A seventh of the documents is checked in a changed form, with one more in ``n_chars``.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    found = merkle.manifest(table(spark, data_dir, "documents"), {
        "n_chars": F.col("n_chars") + F.when(changed, 1).otherwise(0)})
    siblings = F.replace(F.array_join("proof", ""), F.lit("*"), F.lit(""))
    return found.select("doc_id", "leaf", "subroot", "root",
                        _sha256(siblings).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles of each document and the smallest id of its group of near duplicates."""
    found = minhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
