"""The corpus jobs: each reads its tables from a folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoforge.llm import byte_bpe, language_id, license_scan, line_dedup, packing, quality_rules, quality_score, secret_scan, simhash, token_alignment, token_files, vector_search
from phenoforge.llm.tables import read_table
from phenoforge.session import scratch_path


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenizer_bytes(name: str) -> bytes:
    """The same for files that are not text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def remainder(by: int):
    """The crc32 of a document's id, written as text, modulo ``by``: how examples are split."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level tokens of every document, and a check that they decode to its text."""
    return byte_bpe.token_round_trip(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token files and digest what they hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    stats = quality_score.staged_statistics(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_score.fit_quality(stats.where(remainder(3) != 1).join(labels, "doc_id"))
    return quality_score.score_quality(stats, model).select(
        "doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that state theirs."""
    documents = read_table(spark, folder, "documents")
    model = language_id.fit_languages(documents.where(remainder(4) != 2))
    return language_id.identify_languages(documents, model).select(
        "doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score", "languages"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a digest of the ids there."""
    placed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048)
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of the basic kinds."""
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda s: s["order"] < len(secret_scan.BASE_RULES))
    counts = [secret_scan.count_of(r.kind, spans).alias(f"n_{r.kind}") for r in secret_scan.BASE_RULES]
    return secret_scan.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(spans).alias("spans")
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer cover each document, with a digest of their groups."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.align_tokens(read_table(spark, folder, "documents"), *files).withColumn("groups_sha256", digest).drop("groups")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents")).drop("licenses")
