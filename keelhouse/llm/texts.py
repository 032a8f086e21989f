"""Helpers shared by the text operations: Arrow mapping over whole texts, word hashes, shingles and saved tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.session import work_path

# Rows handed to the cluster in one broadcast at most; larger tables are joined by a shuffle instead.
BROADCAST_ROWS = 1_000_000
# Bytes of texts or results that a task hands over at a time. Each batch is held several times, in Spark and in Python.
BATCH_BYTES = 4_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several steps read to the shared folder, and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """The saved narrow table, marked for broadcast only if its row count is within ``limit``."""
    # A saved table knows its row count; a limit would first move so many rows to one task.
    return F.broadcast(table) if table.count() <= limit else table


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, schema: T.StructType, rows: Callable[[Iterator[tuple]], Iterable[tuple]],
    extra: Iterable[str] = (),
) -> DataFrame:
    """Run ``rows`` over (id, UTF-8 bytes or None, *extra) tuples of each partition; it yields tuples of ``schema``.

    Only the named columns reach Python, so other columns may have any name or type. Texts come and output leaves in
    batches of bounded size, so a partition is never held whole. A batch size that the session sets itself is kept.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    names = [f.name for f in schema.fields]
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            columns = batch.columns
            for i in range(batch.num_rows):
                yield tuple(c[i].as_py() for c in columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for row in rows(records(batches)):
            held.append(row)
            size += 64 + sum(len(v) * 8 if isinstance(v, np.ndarray) else len(v) if isinstance(v, bytes) else 8 for v in row)
            if len(held) >= 20_000 or size > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], names)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], names)

    columns = [F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), *(F.col(c).alias(f"x{i}") for i, c in enumerate(extra))]
    return docs.select(*columns).mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    return {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(), T.FloatType: pa.float32(),
        T.BooleanType: pa.bool_(), T.StringType: pa.string(), T.BinaryType: pa.binary(),
    }[type(kind)]


def id_type(docs: DataFrame, id_col: str) -> T.DataType:
    return docs.schema[id_col].dataType


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered up to ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


# Random 64-bit values of the bytes, one for both cases of a letter, and the powers of an odd number that place them.
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
WHITE_SPACE = b" \t\n\v\f\r"
BASE = 0x9E3779B97F4A7C15 | 3
BLOCK_BYTES = 1 << 20


@lru_cache(8)
def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1), modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache
def is_one_of(chars: bytes) -> np.ndarray:
    """Per byte whether it is in ``chars``."""
    return np.isin(np.arange(256), list(chars))


def word_hashes(text: bytes | None, edges: bytes = b"") -> np.ndarray:
    """One 64-bit hash per word of a text: a run without ASCII white space, with A-Z in lower case.

    Characters in ``edges`` are left out at both ends of a word. All words of a block of text are hashed together, as
    differences of one running sum; a long text is cut into blocks at white space.
    """
    text = text or b""
    if len(text) <= BLOCK_BYTES:
        return _block_hashes(text, edges)
    starts, gap = [0], re.compile(b"[ \t-\r]")
    while cut := gap.search(text, starts[-1] + BLOCK_BYTES):
        starts.append(cut.start())
    return np.concatenate([_block_hashes(text[a:b], edges) for a, b in zip(starts, [*starts[1:], len(text)])])


def _block_hashes(text: bytes, edges: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(codes) + 2, bool)
    np.logical_not(is_one_of(WHITE_SPACE)[codes], out=inside[1:-1])
    bounds = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = bounds[::2], bounds[1::2]
    if edges and len(first):
        # Words that begin or end with an edge shrink to what lies between; a word of edges only becomes empty.
        at_edge = is_one_of(edges)[codes]
        cut = np.flatnonzero(at_edge[first] | at_edge[last - 1])
        kept = np.concatenate([[-1], np.flatnonzero(~at_edge), [len(codes)]])
        start = np.minimum(kept[np.searchsorted(kept, first[cut])], last[cut])
        last[cut] = np.maximum(kept[np.searchsorted(kept, last[cut]) - 1] + 1, start)
        first[cut] = start
    size = 1 << max(12, len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[codes] * powers(BASE, size)[: len(codes)], out=sums[1:])
    return mixed((sums[last] - sums[first]) * powers(pow(BASE, -1, 1 << 64), size)[first])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per window of ``width`` consecutive words; a shorter text is one window."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = words[:n] ^ np.uint64(width)
    for i in range(1, width):
        out = mixed(out) + words[i : i + n]
    return mixed(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """A reversible 64-bit mix, so that sums and neighbouring values do not line up."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def hash_bucket(id_col: str, divisor: int):
    """crc32 of the id as text, modulo ``divisor``: a split into folds that never changes."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def local_rows(spark: SparkSession, docs: DataFrame, order_by: str, limit: int) -> list:
    """At most ``limit`` rows, chosen evenly by a hash of ``order_by``, for fitting a model on the driver."""
    return docs.orderBy(F.xxhash64(F.col(order_by).cast("string")), order_by).limit(limit).collect()
