"""Prepare a document collection for training a language model, stage by stage.

``run(spark, folder)`` takes the ``documents`` table of a folder through all stages. Each stage works on all that the
one before it kept, and its result is written as Parquet in the shared checkpoint folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.llm import decontaminate, lines, pieces, quality, simhash
from sheetwise.llm.common import stored
from sheetwise.llm.queries import LEAST_QUALITY


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality.quality_score(docs, model) >= LEAST_QUALITY)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each passage that repeats across documents at its first place only."""
    return lines.remove_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's word pieces and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(docs, model, with_decoded=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_repeats),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
