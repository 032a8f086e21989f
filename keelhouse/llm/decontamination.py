"""Benchmark passages in training texts, also paraphrased or edited ones.

A text is aligned with a benchmark item (Smith-Waterman over words) wherever it shares enough pairs of neighbouring words
with it, and the alignment's score decides. How many pairs are enough follows from the scores: every passage that reaches
the least score has them, however its edits are spread, so the search for pairs only saves work. The benchmark is
broadcast in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.llm.texts import id_type, map_texts, mixed, saved, small_side, window_hashes, word_hashes

# Punctuation that is no part of the word it stands next to.
EDGES = b".,;:!?\"'()[]"


@dataclass(frozen=True)
class Alignment:
    """The scores of the alignment, and the least share of an item's best possible score.

    Items of fewer than ``whole_below`` words must occur whole.
    """

    whole_below: int = 4
    match: int = 2
    mismatch: int = -1
    gap: int = 1
    least: float = 0.5


def best_alignment(item: np.ndarray, passage: np.ndarray, scores: Alignment) -> tuple[int, int]:
    """The best local alignment's score and the position in the passage at which it ends."""
    slope = np.arange(len(passage) + 1) * scores.gap
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        here = np.zeros(len(passage) + 1, np.int64)
        here[1:] = np.maximum(above[:-1] + np.where(passage == word, scores.match, scores.mismatch), above[1:] - scores.gap)
        above = np.maximum.accumulate(np.maximum(here, 0) + slope) - slope
        if above.max() > best:
            best, end = int(above.max()), int(above.argmax())
    return best, end


def pair_hashes(words: np.ndarray, apart: int = 1) -> np.ndarray:
    """One hash per two words that stand ``apart`` places from each other."""
    return mixed(mixed(words[:-apart]) + words[apart:])


def least_shared(words: int, scores: Alignment) -> tuple[int, int]:
    """What every passage that reaches the least score has: pairs shared with an item of so many words, and its length.

    A pair is two neighbouring words of the item that stand next to each other in the passage or around one more word.
    Between two matched words without such a pair lies a lost word of the item, or two errors at least.
    """
    cost, shared, longest = min(-scores.mismatch, scores.gap), words, words
    for matched in range(max(1, math.ceil(scores.least * words - 1e-9)), words + 1):
        errors = math.floor(scores.match * (matched - scores.least * words) / cost + 1e-9)
        lost = min(errors, words - matched)
        shared = min(shared, matched - 1 - lost - (errors - lost) // 2)
        longest = max(longest, matched + errors)
    return max(1, shared), longest


class Index:
    """The pairs of the items' words, and where texts may hold an item."""

    def __init__(self, words: list[np.ndarray], scores: Alignment):
        long = [i for i, w in enumerate(words) if len(w) >= scores.whole_below]
        pairs = [np.unique(pair_hashes(words[i]), return_counts=True) for i in long]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(p for p, _ in pairs)])
        order = np.argsort(hashes, kind="stable")
        self.names, self.first, self.held = np.unique(hashes[order], return_index=True, return_counts=True)
        self.items = np.repeat(np.array(long, np.int64), [len(p) for p, _ in pairs])[order]
        self.times = np.concatenate([np.zeros(0, np.int64), *(n for _, n in pairs)])[order]
        self.needed, self.longest = np.array([least_shared(len(w), scores) for w in words], np.int64).reshape(-1, 2).T
        self.whole: dict[int, dict[int, list[int]]] = {}
        for i, w in enumerate(words):
            if 0 < len(w) < scores.whole_below:
                self.whole.setdefault(len(w), {}).setdefault(int(window_hashes(w, len(w))[0]), []).append(i)

    def passages(self, text: np.ndarray) -> Iterator[tuple[int, list[list[int]]]]:
        """Items and the passages (first word, end) of a text that may hold them."""
        for width, known in self.whole.items():
            grams = window_hashes(text, width) if len(text) >= width else text[:0]
            for name in known.keys() & set(grams.tolist()):
                at = int(np.argmax(grams == np.uint64(name)))
                yield from ((item, [[at, at + width]]) for item in known[name])
        if not len(self.names):
            return
        grams = np.concatenate([pair_hashes(text), pair_hashes(text, 2)])
        names = np.minimum(np.searchsorted(self.names, grams), len(self.names) - 1)
        hits = np.flatnonzero(self.names[names] == grams)
        names = names[hits]
        # One entry per shared pair and item that has it.
        held = self.held[names]
        entries = np.repeat(self.first[names] - np.cumsum(held) + held, held) + np.arange(held.sum())
        items, times = self.items[entries], self.times[entries]
        places = np.repeat(np.where(hits < len(text) - 1, hits, hits - len(text) + 1), held)
        for item in np.flatnonzero(np.bincount(items, times, len(self.needed)) >= self.needed):
            own, needed, longest = items == item, self.needed[item], self.longest[item]
            at = np.sort(np.repeat(places[own], times[own]))
            near = np.flatnonzero(at[needed - 1 :] - at[: len(at) - needed + 1] <= longest)
            found: list[list[int]] = []
            for first, last in zip(at[near].tolist(), at[near + needed - 1].tolist()):
                if found and last - longest <= found[-1][1]:
                    found[-1][1] = first + int(longest)
                else:
                    found.append([max(0, last - int(longest)), first + int(longest)])
            if found:
                yield int(item), found


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, scores: Alignment = Alignment(), id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block_items: int = 20_000,
) -> DataFrame:
    """One row per text and benchmark item found in it: ids, score (1: a full copy), first_word and end_word.

    Items without a text or words match nothing, and neither do null or empty texts. Repeated rows repeat their
    findings. Items of a few words must occur whole.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text")).filter("item IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // block_items))
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        leaks = leaks_of([(r.item, bytes(r.text)) for r in part], docs, scores, id_col, text_col, items.schema["item"].dataType, item_col)
        found = leaks if found is None else found.union(leaks)
    return found


def leaks_of(items: list[tuple], docs: DataFrame, scores: Alignment, id_col: str, text_col: str, item_type: T.DataType, item_col: str) -> DataFrame:
    words = [word_hashes(text, EDGES) for _, text in items]
    shared = docs.sparkSession.sparkContext.broadcast(([item for item, _ in items], words, Index(words, scores)))

    def align(texts: Iterator[tuple]) -> Iterator[tuple]:
        ids, words, index = shared.value
        for key, text in texts:
            own = word_hashes(text, EDGES)
            for item, passages in index.passages(own):
                yield from ((key, ids[item], *leak) for leak in aligned(words[item], own, passages, scores))

    schema = T.StructType([
        T.StructField(id_col, id_type(docs, id_col)), T.StructField(item_col, item_type), T.StructField("score", T.DoubleType()),
        T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType()),
    ])
    return map_texts(docs, id_col, text_col, schema, align)


def aligned(item: np.ndarray, text: np.ndarray, passages: list[list[int]], scores: Alignment) -> Iterator[tuple[float, int, int]]:
    """The best alignment of an item among some passages of a text, if its score is enough."""
    best = 0, 0, 0
    for first, last in passages:
        score, end = best_alignment(item, text[first:last], scores)
        if score > best[0]:
            best = score, first, first + end
    score, first, end = best
    if score >= scores.least * scores.match * len(item):
        _, back = best_alignment(item[::-1], text[first:end][::-1], scores)
        yield score / (scores.match * len(item)), end - back, end


def without_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The texts in which no benchmark item was found."""
    return docs.join(small_side(saved(leaks.select(id_col).distinct(), "leaking-texts")), id_col, "left_anti").select(docs.columns)
