"""Corpus jobs over a folder of Parquet tables, each with its production parameters.

Every function takes ``(spark, folder)``, reads whole tables and returns one row for each document, page or piece with
digests of what the operator made. The vocabulary file lies in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.llm import archive, bpe, copies, divergence, licenses, lines, packing, quality, repeats, rules, simhash, topk
from piste.session import checkpoint_dir

VOCABULARY = "word_bpe_49k.json"


def vocabulary() -> str:
    """Path of the vocabulary file, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and text."""
    encoded = bpe.encode_documents(_documents(spark, folder), vocabulary())
    return bpe.decode_documents(encoded, vocabulary()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 100 bytes or more that occur earlier in the corpus: bytes and runs removed, digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return repeats.drop_repeats(_documents(spark, folder)).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document: places of the base phrases, their labels, all labels, and a score."""
    labels = F.array_union("phrase_labels", "detections.label")
    phrase_score = F.when(F.col("n_phrases") > 0, 0.5).otherwise(0.0)
    return licenses.license_notices(_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join(F.array_sort("phrase_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max("detections.score"), F.lit(0.0)), phrase_score).alias("score"),
        "detections",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that three or more documents share, but for one document: lines dropped, digest of the rest."""
    return lines.drop_repeated_lines(_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, from its text and from its source and language."""
    return quality.classify(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which document of each stays."""
    return copies.exact_duplicates(_documents(spark, folder))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record in a new folder and read the archive back: type and payload of each record."""
    target = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    archive.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return archive.read_records(spark, target).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens: where each piece lies."""
    return packing.pack_documents(_documents(spark, folder), vocabulary())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group of near duplicates."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    grouped = simhash.near_duplicates(_documents(spark, folder))
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by rules whose cutoffs reject few good ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.judge(_documents(spark, folder), labels).select("doc_id", *counts, "base_failed", "kept")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far every two sources of a language diverge, and the ten terms that set each source apart."""
    return divergence.audit(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product to each vector whose id is divisible by 20."""
    return topk.top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
