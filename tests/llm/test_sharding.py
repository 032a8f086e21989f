"""Shards of equal bytes on small made-up documents, with a large group of copies, long texts and odd rows."""

from collections import defaultdict

import numpy as np
import pytest

from keelhouse.llm import sharding

SCHEMA = "doc_id LONG, text STRING, size STRING, piece STRING, high INT"


def sharded(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "s", "p", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    rows = sharding.shard_documents(docs, **options).collect()
    assert sorted((r.doc_id, r.text or "", r.size, r.piece, r.high) for r in rows) == [
        (i, t or "", len((t or "").encode()) + 16, "p", 1) for i, t in enumerate(texts)]
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def shard_sizes(rows, shards):
    sizes = np.zeros(shards, int)
    for r in rows:
        sizes[r.shard] += r.size
    return sizes


@pytest.mark.parametrize("task_bytes", [1 << 28, 3000])
def test_shards_have_equal_bytes_despite_copies(spark, task_bytes):
    """A third of the documents are copies of one text; several tasks may order one shard."""
    random = np.random.default_rng(1)
    texts = ["é" * int(n) for n in random.integers(0, 60, 2000)] + ["a copied text"] * 1000 + [None, ""]
    sizes = shard_sizes(sharded(spark, texts, shards=7, task_bytes=task_bytes), 7)
    # No boundary is further from its place than the tolerance or half of the longest document.
    assert abs(sizes - sizes.mean()).max() <= 136 + 2 * 0.001 * sizes.mean()


def test_small_groups_of_copies_lie_side_by_side(spark):
    rows = sharded(spark, [f"text {i % 100}" for i in range(1000)], shards=4)
    shards_of = defaultdict(set)
    for r in rows:
        shards_of[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards_of.values()) <= 3


def test_a_text_longer_than_a_shard(spark):
    rows = sharded(spark, ["x" * 50_000, *("y" * i for i in range(50))], shards=10)
    assert {r.shard for r in rows} <= set(range(10))


def test_rows_equal_in_every_column_stay_together(spark):
    docs = spark.createDataFrame([(1, "same", "s", "p", 1)] * 20 + [(2, "other", "s", "p", 1)], SCHEMA)
    rows = sharding.shard_documents(docs, shards=5).collect()
    assert len(rows) == 21 and len({r.shard for r in rows if r.doc_id == 1}) == 1


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
