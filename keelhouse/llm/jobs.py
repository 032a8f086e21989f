"""Ready-made jobs over a folder of tables: each reads whole tables, runs one operation and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.llm import (
    decontamination, host_quality, language_id, ngram_join, private_data, secret_scan, sequence_packing, sharding, spans, token_alignment,
    token_counts, toxicity,
)
from keelhouse.llm.texts import hash_bucket


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return token_counts.with_context_limit(counts, 4096)


def document_similarity_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of texts linked by a 4-word shingle similarity of 0.85 or more."""
    linked = ngram_join.link_texts(table(spark, tables_dir, "documents"), ngram_join.Similarity(words=4, percent=85))
    return linked.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("class_id").alias("component_id"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of 1024 tokens."""
    pieces = sequence_packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return sequence_packing.with_checksums(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality counts and whether it and its host pass."""
    return host_quality.judge_documents(table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts, a digest of the base findings, and all spans."""
    return span_report(secret_scan.scan_secrets(table(spark, tables_dir, "documents")), secret_scan.BASE_RULES)


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts, a digest of the base findings, and all spans."""
    return span_report(private_data.find_private_data(table(spark, tables_dir, "documents")), private_data.BASE_RULES)


def span_report(found: DataFrame, base_rules: tuple[spans.Rule, ...]) -> DataFrame:
    kinds = [r.kind for r in base_rules]
    every = F.col("spans")
    return found.select(
        "doc_id", *(spans.span_count(every, k).alias(f"n_{k}") for k in kinds),
        F.sha2(spans.span_text(every, kinds).cast("binary"), 256).alias("base_sha256"), spans.span_text(every).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of them (by id) is held out from fitting."""
    docs = table(spark, tables_dir, "documents")
    held_out = hash_bucket("doc_id", 3) == 1
    model = language_id.fit_languages(docs.filter(~held_out))
    return language_id.label_texts(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them (by id) is held out from fitting."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = hash_bucket("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(table(spark, tables_dir, "documents"), shards=40)
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return placed.select("doc_id", "size", checksum, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual these links are."""
    aligned = token_alignment.align_documents(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
