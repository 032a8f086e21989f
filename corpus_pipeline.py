"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and works on all that the stage before it kept; its result is written to
the shared folder and read back. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelhouse.llm import decontamination, host_quality, ngram_join, secret_scan, sequence_packing
from keelhouse.llm.jobs import table, vocabulary
from keelhouse.llm.texts import saved


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host is not rejected."""
    return host_quality.kept_documents(docs, host_quality.judge_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of texts that share 80 % of their 5-word shingles."""
    return ngram_join.one_per_class(docs, ngram_join.link_texts(docs))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_leaks(docs, decontamination.find_leaks(docs, table(spark, tables_dir, "benchmark")))


def secret_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by the kind of secret."""
    return secret_scan.without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with their token ids."""
    return sequence_packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_removal),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
