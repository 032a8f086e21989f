"""Packing of tokenized texts into training sequences of a fixed length.

Packing is vector bin packing: a sequence has room for so many tokens, so many segments and so many tokens that bear
loss, all at once. The next piece for a sequence is the one whose demands have the largest dot product with the room
left, so a piece that uses what is plentiful goes first. A gap that no waiting piece fits is filled by cutting one.

Each task packs the texts it reads, so nothing is shuffled; a task leaves one partly filled sequence at most.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.llm.texts import id_type, map_texts

# How the byte-level tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern means it, in runs that are too long for its look-ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most, and how many pieces wait for a place at a time."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024
    waiting: int = 2048


def byte_ranks(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings with their ids, which are also merge ranks, and the special strings, of a byte-level BPE file."""
    spec = json.loads(tokenizer_json)
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("a byte-level BPE tokenizer without normalizer and prefix space is needed")
    # The file writes printable bytes as themselves and the others as code points from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {k: v for k, v in spec["model"]["vocab"].items() if k not in special}
    merges = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
    if merges != sorted(merges):
        raise ValueError("the merges are not in the order of their ids")
    return {bytes(byte_of[c] for c in k): v for k, v in vocab.items()}, special


def byte_encoding(ranks: dict[bytes, int], special: dict[str, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode_text(encoding: tiktoken.Encoding, text: str, special: bool = False) -> np.ndarray:
    """Ids of a whole text; ``special`` tells whether special strings in it become their own ids.

    The split pattern looks ahead of a run of white space and gives up on a very long one, so such runs are cut by hand:
    all but the last character of a run before a word is one part, as in the pattern.
    """
    allowed, found, start = "all" if special else set(), [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        found.append(encoding.encode_to_numpy(text[start : run.start()], allowed_special=allowed, disallowed_special=()))
        found.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        start = end
    last = encoding.encode_to_numpy(text[start:], allowed_special=allowed, disallowed_special=())
    return np.concatenate([*found, last]) if found else last


class Packer:
    """Places pieces (owner, start, ids, loss tokens) into sequences and yields them placed."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.pieces: list[tuple] = []

    def add(self, owner: tuple, ids: bytes, loss_tokens: int) -> Iterator[tuple]:
        """Full sequences of a long text leave at once; its rest waits for company."""
        size, n = min(self.limits.tokens, self.limits.loss_tokens), len(ids) // 4
        whole = n // size * size
        for start in range(0, whole, size):
            yield *owner, start, size, ids[4 * start : 4 * (start + size)], self.sequence, 0
            self.sequence += 1
        if n > whole:
            self.pieces.append((owner, whole, ids[4 * whole :], min(n - whole, loss_tokens)))
        if len(self.pieces) >= self.limits.waiting:
            yield from self.place(self.limits.waiting // 2)

    def place(self, keep: int = 0) -> Iterator[tuple]:
        """Fill sequences until ``keep`` pieces or fewer wait."""
        room = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
        demand = np.array([[len(ids) // 4, 1, loss] for _, _, ids, loss in self.pieces]).reshape(-1, 3)
        waits, waiting = np.ones(len(self.pieces), bool), len(self.pieces)
        left = room.copy()
        while waiting > keep or waiting and left[0] < room[0]:
            fits = waits & (demand <= left).all(axis=1)
            if fits.any():
                i = int(np.where(fits, demand @ (left / room**2), -1.0).argmax())
                owner, start, ids, loss = self.pieces[i]
                waits[i], waiting = False, waiting - 1
            elif left.min() > 0:
                # No waiting piece fits: cut the longest one to fill the gap. Its loss-bearing tokens are its last ones.
                gap = int(min(left[0], left[2]))
                i = int(np.where(waits, demand[:, 0], -1).argmax())
                owner, start, ids, total = self.pieces[i]
                loss = max(0, gap - (len(ids) // 4 - total))
                self.pieces[i] = (owner, start + gap, ids[4 * gap :], total - loss)
                demand[i] = len(ids) // 4 - gap, 1, total - loss
                ids = ids[: 4 * gap]
            else:
                self.sequence, left = self.sequence + 1, room.copy()
                continue
            yield *owner, start, len(ids) // 4, ids, self.sequence, int(room[0] - left[0])
            left = left - (len(ids) // 4, 1, loss)
        if left[0] < room[0]:
            self.sequence += 1
        self.pieces = [p for p, w in zip(self.pieces, waits) if w]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limits: Limits = Limits(), end_id: int = 0,
    loss_from_col: str | None = None,
) -> DataFrame:
    """Per piece: id, start, length, ids (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.

    A text's ids end with ``end_id``. Its pieces cover each id once, and a sequence's pieces lie without gaps from 0.
    A null or empty text is its ``end_id`` alone; repeated rows are packed each. ``loss_from_col`` may name a column
    with the number of leading ids that bear no loss (a prompt); by default every id bears loss.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(byte_ranks(file.read()))
    end = np.array([end_id], "<u4").tobytes()

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        ranks, special = shared.value
        encoding = byte_encoding(ranks, special)
        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        for key, text, *prompt in texts:
            found = encode_text(encoding, (text or b"").decode("utf-8", "replace"), special=True)
            ids = found.astype("<u4").tobytes() + end
            n = len(ids) // 4
            yield from packer.add((key, n), ids, n - (prompt[0] or 0 if prompt else 0))
        yield from packer.place()

    def ordered(texts: Iterator[tuple]) -> Iterator[tuple]:
        for key, n, start, length, ids, sequence, offset in rows(texts):
            yield key, start, length, ids, n, sequence, offset

    long = T.LongType()
    schema = T.StructType([
        T.StructField(id_col, id_type(docs, id_col)), T.StructField("start", long), T.StructField("length", long), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", long), T.StructField("sequence_id", long), T.StructField("offset", long),
    ])
    return map_texts(docs, id_col, text_col, schema, ordered, [loss_from_col] if loss_from_col else [])


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replaces the ids by their crc32, to compare packings without carrying them."""
    return pieces.select(*(F.crc32("ids").alias("ids_crc32") if c == "ids" else c for c in pieces.columns))
