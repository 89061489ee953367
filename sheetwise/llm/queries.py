"""Ready-made text jobs: each takes a session and the folder holding the input tables and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.llm import (decontaminate, jaccard, language, licenses, lines, pieces, quality, ranked_search, records,
                           secret_scan, simhash)
from sheetwise.llm.common import stored
from sheetwise.session import scratch_path

#: Documents with a lower probability of being good are rejected.
LEAST_QUALITY = 0.3


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.scan_licenses(_documents(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_scan.scan_with_ledger(_documents(spark, folder), scratch_path(spark, f"secret-ledger-{uuid.uuid4().hex}"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items of which any ten consecutive words occur in a document."""
    found = decontaminate.find_benchmark_passages(_documents(spark, folder),
                                                  spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are at most three bits apart."""
    return simhash.near_duplicates(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of training."""
    docs = _documents(spark, folder)
    held_out = language.fold(F.col("doc_id"), 4) == 2
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the documents is held out of training."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = language.fold(F.col("doc_id"), 5) == 0
    model = quality.fit(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, written to record files in the shared checkpoint folder and read back."""
    target = scratch_path(spark, f"token-records-{uuid.uuid4().hex}")
    records.write_records(_documents(spark, folder), target, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    return records.read_records(spark, target).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with passages that several of them share left in the first one only."""
    cleaned = lines.remove_repeated_passages(_documents(spark, folder))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as word pieces with randomly skipped merges, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(_documents(spark, folder).select("doc_id", "text"), model, with_decoded=True).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    index = stored(ranked_search.build_index(_documents(spark, folder)), "search-index")
    return ranked_search.search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.similar_groups(_documents(spark, folder), shingle=3, percent=90)
