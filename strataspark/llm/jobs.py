"""Corpus jobs over a folder of tables: each applies one operator to all ``documents``."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataspark.llm import bpe_automaton, filter_audit, jaccard_join, line_dedup, packing, quality_model, quality_rules, simhash, sketches, token_counts, token_shards, toxicity
from strataspark.plans.lineage import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its id: never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by SimHash of four-word shingles."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy, whose second half
    comes from the next document, and to that of the next document itself."""

    def compare(own, following):
        doc_id, text, print_ = own
        half = len(text) // 2
        edited = text[: len(text) - half] + following[1][:half]
        other = sketches.sketch(edited)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, sketches.encode(print_), sketches.encode(other), sketches.containment(print_, other), sketches.containment(print_, following[2])

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return sketches.compare_in_order(_table(spark, folder, "documents"), compare, schema)


def judge_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's text and whether it passes the quality rules."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def _fitted_quality(docs: DataFrame, labels: DataFrame) -> quality_model.QualityModel:
    return quality_model.fit(docs.where(~held_out()), labels.where(~held_out()))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier, fitted on them, takes for good; all columns."""
    return docs.where(_fitted_quality(docs, labels).column()(docs["text"]) >= 0.3)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality score of each document."""
    docs = _table(spark, folder, "documents")
    model = _fitted_quality(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.column()(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, with its nearest labelled examples."""
    labels = _table(spark, folder, "labels").where(~held_out())
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def write_and_read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token shards and describe what reading them back gives."""
    shards = scratch_path(spark, "token_shards", uuid.uuid4().hex)
    token_shards.write_shards(_table(spark, folder, "documents"), shards, tokenizer_file("byte_bpe_50k.json"))
    return token_shards.read_shards(spark, shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs, tokenizer = _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")
    encoded = docs.select("doc_id", bpe_automaton.encode_column(docs, tokenizer)(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe_automaton.decode_column(docs, tokenizer)(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it or another repeats, nearly or in full."""
    cleaned = line_dedup.without_repeated_lines(_table(spark, folder, "documents"), removed="n_removed")
    return cleaned.select("doc_id", "text", "n_removed")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of each document and whether it exceeds a context of 1024 tokens."""
    docs = _table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.count_column(docs, tokenizer_file("byte_bpe_50k.json"))(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def audit_text_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove by language in each of their 120 orders."""
    failing = filter_audit.text_failures(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.audit_filters(failing, ["A", "B", "C", "D", "E"], losses=["good", "toxic"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document by Jaccard similarity of its five-word shingles, from 80 %."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), words=5, percent=80)
