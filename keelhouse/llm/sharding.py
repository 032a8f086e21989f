"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of the text, then by a hash of their other columns. Every round counts, over all
partitions, the exact rows and bytes below a set of candidate boundaries; candidates then move into the gaps that still
hold a wanted boundary, until each is close enough to its share of the bytes. Only then are the documents exchanged,
once. Copies of a text lie side by side; a group of copies larger than a shard is cut inside, by the second hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keelhouse.llm.texts import saved

# What a document takes besides its text.
ROW_BYTES = 16
KEYS = 1 << 128
FIRST_PROBES = 4096
PROBES = 1 << 16


@dataclass(frozen=True)
class Bucket:
    """The documents from key ``first`` to ``last``, and the rows and bytes that lie below them."""

    first: int
    last: int
    rows_below: int
    bytes_below: int
    bytes: int


def shard_documents(
    docs: DataFrame, shards: int = 40, text_col: str = "text", tolerance: float = 0.001, task_bytes: int = 256 << 20,
) -> DataFrame:
    """The documents with ``size`` (UTF-8 bytes of the text plus 16), ``shard`` (from 0) and ``slot`` (gapless from 0 per shard).

    Each boundary between shards lies within ``tolerance`` of a shard's bytes from its place, or at the document nearest
    to it if a long text is in the way. A shard of more than ``task_bytes`` is ordered by several tasks. A null text has
    no bytes. Rows that are equal in every column stay together; all others can be separated. Columns of ``docs`` named
    like the three results are replaced. An empty table gives an empty result.
    """
    docs = docs.drop("size", "shard", "slot")
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), *order_columns(docs, text_col))
    keys = saved(keyed.select("high", "low", "size"), "shard-keys")
    edges = boundaries(keys, shards, tolerance, task_bytes)
    pieces = docs.sparkSession.createDataFrame(
        [(i, shard, rows) for i, (_, shard, rows) in enumerate(edges)], "piece INT, shard INT, rows_before BIGINT")
    placed = keyed.withColumn("piece", piece_of([key for key, _, _ in edges[1:]])("high", "low")).join(F.broadcast(pieces), "piece")
    place = F.row_number().over(W.partitionBy("piece").orderBy("high", "low"))
    return placed.select("doc.*", "size", "shard", (F.col("rows_before") + place - 1).alias("slot"))


def order_columns(docs: DataFrame, text_col: str) -> list[Column]:
    """The two halves of a document's place in the order, and its size."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rest = [F.col(f"`{f.name}`") for f in docs.schema if f.name != text_col and not any(k in f.dataType.simpleString() for k in ("map<", "variant"))]
    size = F.octet_length(text).cast("long") + ROW_BYTES
    return [F.xxhash64(text).alias("high"), F.xxhash64(F.col(f"`{text_col}`").isNull(), *rest).alias("low"), size.alias("size")]


def boundaries(keys: DataFrame, shards: int, tolerance: float, task_bytes: int) -> list[tuple[int, int, int]]:
    """``(first key, shard, rows of the shard before it)`` of each piece, in order; a piece is a shard or a part of one.

    The driver holds the counts between candidates, never keys of the documents.
    """
    buckets = histogram(keys, [KEYS * i // FIRST_PROBES for i in range(1, FIRST_PROBES)])
    if not buckets:
        return [(0, 0, 0)]
    total = buckets[-1].bytes_below + buckets[-1].bytes
    parts = -(-total // (shards * task_bytes))
    # Boundaries inside a shard only share out the work, so a quarter of a piece is close enough.
    wanted = {i: (total * i // (shards * parts), total / shards * (tolerance if i % parts == 0 else 0.25 / parts)) for i in range(1, shards * parts)}
    found = {0: (0, 0)}
    while True:
        probes: set[int] = set()
        starts = np.array([b.bytes_below for b in buckets])
        each = max(2, PROBES // max(1, len(wanted)))
        for i, (target, slack) in list(wanted.items()):
            at = int(np.searchsorted(starts, target, "right")) - 1
            here, after = buckets[at], buckets[at + 1] if at + 1 < len(buckets) else None
            before, beyond = target - here.bytes_below, here.bytes_below + here.bytes - target
            if min(before, beyond) <= slack or here.first == here.last:
                nearest = here if before <= beyond else after
                found[i] = (nearest.first, nearest.rows_below) if nearest else (KEYS, 0)
                del wanted[i]
            else:
                # From the first document to just behind the last one, so that no other document joins them.
                width = here.last + 1 - here.first
                probes.update(here.first + width * k // each for k in range(each + 1))
        if not wanted:
            break
        buckets = histogram(keys, sorted(probes))
    pieces, shard_start = [], 0
    for i, (key, rows) in sorted(found.items()):
        if key == KEYS:
            continue
        if i % parts == 0:
            shard_start = rows
        if pieces and pieces[-1][0] == key:
            pieces.pop()
        pieces.append((key, i // parts, rows - shard_start))
    return pieces


def histogram(keys: DataFrame, probes: list[int]) -> list[Bucket]:
    """Exact counts between candidate boundaries, in order; stretches without documents are left out."""
    key = F.struct("high", "low")
    counted = keys.groupBy(piece_of(probes)("high", "low").alias("piece")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), F.min(key).alias("first"), F.max(key).alias("last"))
    buckets, rows, size = [], 0, 0
    for r in sorted(counted.collect(), key=lambda r: r.piece):
        buckets.append(Bucket(_number(*r["first"]), _number(*r["last"]), rows, size, r.bytes))
        rows, size = rows + r.rows, size + r.bytes
    return buckets


def piece_of(edges: list[int]) -> Callable[[str, str], Column]:
    """How many of the ordered ``edges`` lie at or below a document's key."""
    parts = np.array([(e >> 64, e & (1 << 64) - 1) for e in edges], np.uint64).reshape(-1, 2)
    known = _sortable(parts[:, 0], parts[:, 1])

    @F.pandas_udf("int")
    def piece(high: pd.Series, low: pd.Series) -> pd.Series:
        half = np.uint64(1 << 63)
        found = _sortable(high.to_numpy(np.int64).view(np.uint64) ^ half, low.to_numpy(np.int64).view(np.uint64) ^ half)
        return pd.Series(np.searchsorted(known, found, "right").astype(np.int32))

    return piece


def _sortable(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pairs of unsigned numbers as 16 bytes that compare like the pairs."""
    out = np.empty((len(high), 2), ">u8")
    out[:, 0], out[:, 1] = high, low
    return out.view("S16").ravel()


def _number(high: int, low: int) -> int:
    """A key's place among all ``KEYS``: its signed halves moved to start from 0."""
    return (high + (1 << 63) << 64) + low + (1 << 63)
