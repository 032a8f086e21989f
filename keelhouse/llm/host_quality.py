"""Quality rules per document, and verdicts on whole hosts from how often their documents fail.

Each document gets plain counts and a base verdict. Failures are then counted per host; a host's failure rate is
shrunk towards the rate of all hosts by a beta prior fitted to them, so a host with few documents is not condemned on
thin evidence. A host whose shrunk rate reaches the limit is rejected, and its verdict joins back to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.llm.texts import WordHashes, id_type, map_texts, saved, small_side, window_hashes

SPACES = [9, 10, 11, 12, 13, 32]
SYMBOLS = list(b"#*$%&|<>")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: bytes, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in 3-word windows that occur more than once."""
    words = text.split()
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = len(text) - int(seen[0x80:0xC0].sum()) - int(seen[SPACES].sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > 3:
        windows = window_hashes(hashes.of(words), 3)
        order = np.sort(windows)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            again = np.isin(windows, twice)
            covered = np.zeros(len(words), bool)
            for i in range(3):
                covered[i : i + len(windows)] |= again
            repeated = int(covered.sum())
    return len(words), chars, int(seen[SYMBOLS].sum()), len(lines) - len(set(lines)), repeated


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row: id, host, the five counts and base_failed (under 50 words, or over half of them in repeated windows).

    Words are runs without ASCII white space. A null or empty text has no words, so it fails.
    """

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        hashes = WordHashes()
        for key, text, host in texts:
            yield key, host, *text_counts(text or b"", hashes)

    schema = T.StructType([
        T.StructField(id_col, id_type(docs, id_col)), T.StructField("host", id_type(docs, host_col)),
        *(T.StructField(c, T.LongType()) for c in COUNTS),
    ])
    counted = map_texts(docs, id_col, text_col, schema, rows, [host_col])
    return counted.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def host_verdicts(counts: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Per known host: documents, failures, the shrunk failure rate and host_rejected.

    The prior's mean and strength come from the hosts' own rates (method of moments). Rates of small hosts differ by
    chance alone; only what they differ beyond that counts as a difference between hosts. If chance explains it all, every
    host gets the mean. With one host, or if all fail or none does, the strength is the size of a typical host.
    """
    hosts = counts.filter(F.col("host").isNotNull()).groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread"), F.avg("n_docs").alias("typical"), F.avg(1 / F.col("n_docs")).alias("chance"))
    # Beta-binomial rates spread by mean * (1 - mean) * (chance + (1 - chance) * alike), with alike = 1 / (strength + 1).
    alike = F.try_divide(F.try_divide("spread", F.col("mean") * (1 - F.col("mean"))) - F.col("chance"), 1 - F.col("chance"))
    strength = (F.when(F.coalesce("spread", F.lit(0.0)) == 0, F.col("typical"))
                .when(F.coalesce(alike, F.lit(0.0)) <= 1e-9, F.lit(1e9)).otherwise(F.greatest(F.lit(1.0), 1 / alike - 1)))
    # The prior is one row, so this join adds two numbers to each host.
    shrunk = hosts.join(F.broadcast(prior.select("mean", strength.alias("strength"))))
    shrunk = shrunk.withColumn("failure_rate", (F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength")))
    return shrunk.select("host", "n_docs", "n_failed", "failure_rate", (F.col("failure_rate") >= max_failure_rate).alias("host_rejected"))


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_failure_rate: float = 0.5,
) -> DataFrame:
    """Per row of ``docs``: id, the counts, base_failed, the host's failure rate, and kept.

    A document is kept unless it fails itself or its host is rejected. Documents without a host are judged alone.
    """
    counts = saved(document_counts(docs, id_col, text_col, host_col), "document-counts")
    verdicts = small_side(saved(host_verdicts(counts, max_failure_rate), "host-verdicts"))
    judged = counts.join(verdicts.select("host", "failure_rate", "host_rejected"), "host", "left")
    return judged.select(
        id_col, *COUNTS, "base_failed", (~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )


def kept_documents(docs: DataFrame, judged: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rejected ones. Rows without an id cannot be told apart, so they stay."""
    rejected = saved(judged.filter("NOT kept").select(id_col).distinct(), "rejected-documents")
    return docs.join(small_side(rejected), id_col, "left_anti").select(docs.columns)
