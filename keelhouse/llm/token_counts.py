"""Token counts of whole texts under a SentencePiece model.

Counting works on pre-tokens (a word with the space before it, or with the line break before it). No vocabulary entry
spans the start of a pre-token, so a text's count is the sum over its pre-tokens. Lengths are looked up in two tiers,
inside the tasks that read the texts: a table of the tokenizer's own frequent words, broadcast once (its size is
bounded by the vocabulary), then a bounded cache per worker for everything else. Only misses are encoded, and no
pre-token is ever shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.llm.texts import id_type, map_texts

WORD_MARK = "▁"
PRE_TOKENS = re.compile(r" *[^ \n]+|\n[^ \n]*| +")


class Lengths(dict):
    """Token counts of pre-tokens: the broadcast table first, then what this worker has encoded, up to ``limit``."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, frequent: dict[str, int], limit: int):
        super().__init__(frequent)
        self.model, self.frequent, self.limit = model, frequent, limit + len(frequent)

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        count = self[pre_token] = encoded_length(self.model, pre_token)
        return count


def encoded_length(model: sentencepiece.SentencePieceProcessor, pre_token: str) -> int:
    """Tokens of a pre-token inside a text: a line break keeps it apart from the mark that starts every text."""
    return len(model.encode("\n" + (pre_token if pre_token[0] in "\n " else " " + pre_token))) - 2


def frequent_lengths(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Lengths of the words in the vocabulary, which is the tokenizer's own list of frequent words."""
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    words = {p[1:] for p in pieces if p[:1] == WORD_MARK and len(p) > 1 and p[1] != WORD_MARK}
    return {w: encoded_length(model, w) for w in words}


def splits_at_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no vocabulary entry joins a word to the space or line break after it, and a line break stands alone."""
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    joined = any(WORD_MARK in p.lstrip(WORD_MARK) or "\n" in p and len(p) > 1 for p in pieces)
    return not joined and len(model.encode("\n")) == 2 and len(model.encode("a\nb")) == 3


def text_length(text: str, lengths: Lengths) -> int:
    """Tokens of a whole text."""
    if not text:
        return 0
    text = text.replace(WORD_MARK, " ")
    parts = text.replace("\n", " \n").split(" ")
    if "" not in parts:
        return sum(map(lengths.__getitem__, parts))
    # Runs of spaces form pre-tokens of their own or with the next word; a word after a line break keeps it.
    return sum(lengths[p[1:] if p[0] == " " and p[1:2] not in ("", " ") else p] for p in PRE_TOKENS.findall(" " + text))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", cached_words: int = 300_000) -> DataFrame:
    """Per row of ``docs``: id, n_bytes (UTF-8) and n_tokens of the whole text, without begin, end or added special tokens.

    A null text counts as empty (0 and 0). Repeated rows give repeated results; rows with a null id keep it.
    ``cached_words`` bounds each worker's cache and never changes a result. Strings such as ``<s>`` inside a text are
    ordinary text, as the tokenizer treats them.
    """
    with open(model_path, "rb") as file:
        proto = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    if not splits_at_words(model):
        raise ValueError(f"{model_path} has entries that span words; counts by pre-token would be wrong")
    shared = docs.sparkSession.sparkContext.broadcast((proto, frequent_lengths(model)))

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        proto, frequent = shared.value
        lengths = Lengths(sentencepiece.SentencePieceProcessor(model_proto=proto), frequent, cached_words)
        for key, text in texts:
            yield key, len(text or b""), text_length((text or b"").decode("utf-8", "replace"), lengths)

    schema = T.StructType([T.StructField(id_col, id_type(docs, id_col)), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return map_texts(docs, id_col, text_col, schema, rows)


def with_context_limit(counts: DataFrame, limit: int = 4096) -> DataFrame:
    """Adds over_limit: whether a text has more tokens than a context of ``limit`` holds."""
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
