"""Prepares a corpus for training: from raw documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
it kept, and the folder of tables; its result is stored before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataspark.llm import jobs, line_dedup, packing, quality_rules, simhash
from strataspark.plans.lineage import scratch_path


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the heuristic quality rules."""
    return quality_rules.passing(docs)


def pass_quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned classifier rejects."""
    return jobs.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def dedup_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of repeated or nearly repeated lines; ``n_chars`` follows, if given."""
    cleaned = line_dedup.without_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the remaining documents, placed in sequences of 4096."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_model),
    ("line dedup", dedup_lines),
    ("near-duplicate documents", dedup_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), scratch_path(spark, "corpus", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
