"""The prefix trie against a brute-force count over all beginnings of small made-up conversations."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from keelhouse.llm import prefix_trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
        ends[tuple(turns)].append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        children = sum(len(n) == len(node) + 1 for n in below)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, leaves, saved, digest))
    return out


def made_up(kind: str) -> dict[int, list[tuple[str, str]]]:
    """Made-up turns that often repeat, so that beginnings are shared."""
    random = np.random.default_rng(5)
    if kind == "copies":
        return {i: [("user", "é"), ("bot", "b")] for i in range(600)} | {1000: [("user", "é")], 1001: []}
    if kind == "long":
        return {i: [("user", str(t % 7)) for t in range(n)] for i, n in enumerate([30, 25, 30, 4])}
    return {int(i): [("ab"[random.integers(2)], "x" * int(random.integers(3))) for _ in range(random.integers(6))] for i in range(80)}


@pytest.mark.parametrize("kind", ["random", "copies", "long"])
def test_nodes_equal_brute_force(spark, kind, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TURNS", 7)
    conversations = made_up(kind)
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = prefix_trie.numbered_turns(spark.createDataFrame(rows, "conv_id LONG, turn LONG, role STRING, text STRING"))
    ids = spark.createDataFrame([(c,) for c in conversations], "id LONG")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(conversations)


def test_order_of_odd_turns(spark):
    """Null order values come first, tied turns follow by role and text, repeated rows count each, null text is empty."""
    rows = [(1, 5, "a", "last"), (1, None, "b", "first"), (1, 2, "b", "y"), (1, 2, "a", "z"), (1, 2, "a", "z"), (1, 3, None, None), (None, 1, "a", "lost")]
    turns = prefix_trie.numbered_turns(spark.createDataFrame(rows, "conv_id LONG, turn LONG, role STRING, text STRING"))
    got = sorted((r.depth, r.role, r.text) for r in turns.collect())
    assert got == [(1, "b", "first"), (2, "a", "z"), (3, "a", "z"), (4, "b", "y"), (5, "", ""), (6, "a", "last")]


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id LONG, turn LONG, role STRING, text STRING")
    assert prefix_trie.prefix_trie(prefix_trie.numbered_turns(empty)).count() == 0
