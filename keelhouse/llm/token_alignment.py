"""Alignment of two tokenizers over the same texts, and how firmly the corpus links their ids.

Both tokenizers cut a text's bytes into tokens. Places where a token of each ends cut them into groups; within a group
every A token is linked with every B token. To find these places, the ends of both are merged. Diagonal binary searches
divide the merge into pieces of equal work, whatever the lengths of the texts; each piece is merged on its own, and an
end that two pieces share is stitched afterwards.

No token reaches across the start of a word, so a worker aligns each word once, all new words of a batch of texts in one
merge. How many documents link a pair of ids is counted in a first pass, summed in the tasks before it is shuffled. The
second pass looks the counts up: those of frequent pairs in a table of bounded size that every worker has, those of the
others by a join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.llm.sequence_packing import byte_encoding, byte_ranks, encode_text
from keelhouse.llm.texts import id_type, saved

# A space between two visible characters: no token of either tokenizer reaches across its start.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
# White space next to a space or at an edge of the text. It starts with the one class, so a search skips all other characters.
ODD_SPACE = re.compile(r"\s(?: |\Z|(?<=\A\s)|(?<= \s))")
MARK = "▁"
# Bytes of text aligned together, and ends merged per piece.
BATCH_BYTES = 4_000_000
PIECE = 1 << 16
# Words that the piece model encodes at a time: its work per word grows with the length of the text.
ENCODED_AT_ONCE = 64
# Groups with more links are counted by their different ids.
LARGE_GROUP = 1 << 16


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(MARK, " ").encode() for i in range(model.vocab_size()) if (p := model.id_to_piece(i)) is not None]


@dataclass
class Aligned:
    """Tokens and groups of some words, one after the other; ``of_*`` say how many belong to each word."""

    a: np.ndarray
    b: np.ndarray
    of_a: np.ndarray
    of_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    of_groups: np.ndarray


class Tokenizers:
    """Both tokenizers, with the number of bytes that each of their tokens stands for."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], proto: bytes):
        self.encoding = byte_encoding(ranks, special)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.bytes_a, self.bytes_b = {i: b for b, i in ranks.items()}, piece_bytes(self.model)
        self.size_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.size_a[list(self.bytes_a)] = [len(b) for b in self.bytes_a.values()]
        self.size_b = np.array([len(b) for b in self.bytes_b])

    def align(self, words: list[str]) -> Aligned | None:
        """Encode words as one text and group their tokens; None if a tokenizer does not give its bytes back."""
        text = " ".join(words)
        a = encode_text(self.encoding, " " + text).astype(np.int64)
        b = [i for k in range(0, len(words), ENCODED_AT_ONCE) for i in self.model.encode(" ".join(words[k : k + ENCODED_AT_ONCE]))]
        if not b"".join(map(self.bytes_a.__getitem__, a.tolist())) == (" " + text).encode() == b"".join(map(self.bytes_b.__getitem__, b)):
            return None
        b = np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cut_a, cut_b = shared_ends(a_ends, b_ends)
        # Every word ends where tokens of both end, so no group spans two words.
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        of_a, of_b, of_groups = (np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (a_ends, b_ends, a_ends[cut_a - 1]))
        return Aligned(a, b, of_a, of_b, np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0), of_groups)


class Words(dict):
    """Places of the words met so far. A word that a tokenizer does not give back has the place -1."""

    def __init__(self, tokenizers: Tokenizers, limit: int):
        super().__init__()
        self.tokenizers, self.limit = tokenizers, limit
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.places, self.characters = 0, 0

    def full(self) -> bool:
        return self.places > self.limit or self.characters > 20 * self.limit

    def learn(self, texts: list[list[str]]) -> list[Aligned]:
        """Give each new word of some texts a place, and return what was aligned, in the order of the places."""
        new = set().union(*texts).difference(self)
        self.characters += sum(map(len, new))
        # Words with white space at an edge, or with the mark that stands for a space, are encoded on their own.
        apart = [w for w in new if MARK in w or w != w.strip()]
        return [*self._learn(list(new.difference(apart))), *(f for w in apart for f in self._learn([w]))]

    def _learn(self, words: list[str]) -> list[Aligned]:
        found = self.tokenizers.align(words) if words else None
        if found is None and len(words) > 1:
            half = len(words) // 2
            return self._learn(words[:half]) + self._learn(words[half:])
        if found is None:
            self.update(dict.fromkeys(words, -1))
            return []
        self.update(zip(words, range(self.places, self.places + len(words))))
        self.places += len(words)
        return [found]


def merge_pieces(a_ends: np.ndarray, b_ends: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of A and of B lie before each multiple of ``work`` in their merged order (A first if equal)."""
    n, m = len(a_ends), len(b_ends)
    before = np.minimum(np.arange(0, n + m + work, work), n + m)
    low, high = np.maximum(before - m, 0), np.minimum(before, n)
    while (search := np.flatnonzero(low < high)).size:
        middle = (low[search] + high[search]) // 2
        earlier = a_ends[middle] <= b_ends[before[search] - middle - 1]
        low[search[earlier]] = middle[earlier] + 1
        high[search[~earlier]] = middle[~earlier]
    return low, before - low


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of A and of B end up to each place where both end."""
    cut_a, cut_b = merge_pieces(a_ends, b_ends, work)
    found = []
    for a0, a1, b0, b1 in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        ours, theirs = a_ends[a0:a1], b_ends[b0:b1]
        at = np.searchsorted(theirs, ours)
        same = np.flatnonzero(at < np.searchsorted(theirs, ours, "right"))
        found.append((a0 + same + 1, b0 + at[same] + 1))
        if a1 > a0 and b1 < len(b_ends) and a_ends[a1 - 1] == b_ends[b1]:
            # The piece ends between two equal ends: stitch them.
            found.append((np.array([a1]), np.array([b1 + 1])))
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start : start + size]`` of all runs, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of so many values each, one after the other."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def linked_pairs(found: Aligned, b_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links as ``(word, a * b_ids + b, number of such links)``; a pair may occur several times in a word."""
    word = np.repeat(np.arange(len(found.of_groups)), found.of_groups)
    start_a, start_b = np.cumsum(found.group_a) - found.group_a, np.cumsum(found.group_b) - found.group_b
    small = found.group_a * found.group_b <= LARGE_GROUP
    # Every A token of a group meets the group's run of B tokens.
    ga, gb = found.group_a[small], found.group_b[small]
    partners = np.repeat(gb, ga)
    pairs = [np.repeat(take_runs(found.a, start_a[small], ga), partners) * b_ids + take_runs(found.b, np.repeat(start_b[small], ga), partners)]
    words, links = [np.repeat(word[small], ga * gb)], [np.ones(len(pairs[0]), np.int64)]
    for g in np.flatnonzero(~small):
        a, of_a = np.unique(found.a[start_a[g] : start_a[g] + found.group_a[g]], return_counts=True)
        b, of_b = np.unique(found.b[start_b[g] : start_b[g] + found.group_b[g]], return_counts=True)
        pairs.append((a[:, None] * b_ids + b).ravel())
        links.append((of_a[:, None] * of_b).ravel())
        words.append(np.full(len(pairs[-1]), word[g]))
    order = np.argsort(np.concatenate(words), kind="stable")
    return tuple(np.concatenate(x)[order] for x in (words, pairs, links))


def group_texts(found: Aligned) -> list[str]:
    """Per word its groups as ``a1,a2|b1;a3|b2,b3``."""
    a, b = list(map(str, found.a.tolist())), list(map(str, found.b.tolist()))
    groups, i, j = [], 0, 0
    for x, y in zip(found.group_a.tolist(), found.group_b.tolist()):
        groups.append(f"{a[i]}|{b[j]}" if x == y == 1 else f"{','.join(a[i:i + x])}|{','.join(b[j:j + y])}")
        i, j = i + x, j + y
    ends = np.cumsum(found.of_groups).tolist()
    return [";".join(groups[i:j]) for i, j in zip([0, *ends], ends)]


class PairCounts:
    """In how many texts each linked pair occurs, for the texts of one task."""

    def __init__(self, b_ids: int):
        self.b_ids, self.numbers = b_ids, {}
        self.texts = np.zeros(0, np.int64)
        self.forget_words()

    def forget_words(self) -> None:
        self.pairs, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, found: Aligned) -> None:
        """Number the pairs of new words."""
        word, pair, _ = linked_pairs(found, self.b_ids)
        known, place = np.unique(pair, return_inverse=True)
        number = np.array([self.numbers.setdefault(p, len(self.numbers)) for p in known.tolist()], np.int32)
        self.pairs = np.concatenate([self.pairs, number[place]])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(word, minlength=len(found.of_groups)))])
        self.texts = np.concatenate([self.texts, np.zeros(len(self.numbers) - len(self.texts), np.int64)])
        self.last = np.empty(len(self.numbers), np.int64)

    def add(self, words: np.ndarray) -> None:
        """Count a text by the places of its different words."""
        pairs = take_runs(self.pairs, self.ends[words], self.ends[words + 1] - self.ends[words])
        at = np.arange(len(pairs))
        self.last[pairs] = at
        self.texts[pairs[self.last[pairs] == at]] += 1


def align_documents(
    docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text", table_rows: int = 2_000_000,
    cached_words: int = 300_000,
) -> DataFrame:
    """Per row of ``docs``: its id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups (``a1,a2|b1;a3|b2,b3``, as ids).

    A is a byte-level tokenizer on the text after one space, B a sentence piece model, which adds that space itself. The
    count of a linked pair is the number of rows that hold it; ``count_sum`` adds it up over the links, and ``n_best`` are
    the links whose count is the highest that their A id has anywhere, ties included. Null and empty texts, and texts that
    a tokenizer does not give back byte for byte, have zeros and no groups. Repeated rows count each; a null id is kept.
    ``table_rows`` bounds the table of counts that every worker holds, ``cached_words`` its words; neither changes a result.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        ranks, special = byte_ranks(file.read())
    with open(piece_model, "rb") as file:
        proto = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.vocab_size())):
        raise ValueError(f"{piece_model} has entries that span words")
    b_ids = model.vocab_size()
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((ranks, special, proto))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))

    def pair_counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = Words(Tokenizers(*shared.value), cached_words), PairCounts(b_ids)
        for _, held in text_batches(rows):
            if words.full():
                words.forget()
                counts.forget_words()
            held = [list(set(t)) for t in held]
            for found in words.learn(held):
                counts.learn(found)
            for text in held:
                places = np.fromiter(map(words.__getitem__, text), np.int64, len(text))
                if len(places) and places.min() >= 0:
                    counts.add(places)
            if len(counts.numbers) > 1_000_000:
                yield counted(counts)
                words.forget()
                counts = PairCounts(b_ids)
        yield counted(counts)

    def counted(counts: PairCounts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts.numbers), pa.int64()), pa.array(counts.texts)], ["pair", "n"])

    counts = saved(texts.mapInArrow(pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    best = np.zeros(max(ranks.values()) + 1, np.int64)
    for a, n in counts.groupBy(F.floor(F.col("pair") / b_ids)).agg(F.max("n")).collect():
        best[a] = n
    least = table_threshold(counts, table_rows)
    frequent = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    table = context.broadcast((frequent["pair"].to_numpy(), frequent["n"].to_numpy(), best))

    def scores(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_n, best = table.value
        words = Words(Tokenizers(*shared.value), cached_words)
        totals, groups, rare = np.zeros((0, 6), np.int64), [], {}
        for ids, held in text_batches(rows):
            if words.full():
                words.forget()
                totals, groups, rare = totals[:0], [], {}
            for found in words.learn(held):
                word, pair, links = linked_pairs(found, b_ids)
                at = np.minimum(np.searchsorted(known, pair), max(0, len(known) - 1))
                hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
                # A pair outside the table counts 1 if only such pairs are left out; else a join brings its count.
                n = np.where(hit, known_n[at] if len(known) else 0, 1 if least == 2 else 0)
                for i in np.flatnonzero(n == 0):
                    rare.setdefault(len(groups) + int(word[i]), []).append({"pair": int(pair[i]), "links": int(links[i])})
                linked, certain, summed = (sums(x, np.bincount(word, minlength=len(found.of_a))) for x in (links, links * (n == best[pair // b_ids]), links * n))
                totals = np.concatenate([totals, np.stack([found.of_a, found.of_b, found.of_groups, linked, certain, summed], 1)])
                groups += group_texts(found)
            places = [list(map(words.__getitem__, text)) for text in held]
            places = [[] if -1 in p else p for p in places]
            counts = np.array([len(p) for p in places])
            every = totals[np.fromiter((i for p in places for i in p), np.int64, counts.sum())]
            joined = [";".join(map(groups.__getitem__, p)) for p in places]
            others = [[r for i in p for r in rare.get(i, ())] for p in places] if rare else [[]] * len(places)
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(sums(c, counts)) for c in every.T), pa.array(joined, pa.string()), pa.array(others, rare_type)], names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"]
    rare_type = pa.list_(pa.struct([("pair", pa.int64()), ("links", pa.int64())]))
    schema = T.StructType([
        T.StructField("id", id_type(docs, id_col)), *(T.StructField(c, T.LongType()) for c in names[1:7]), T.StructField("groups", T.StringType()),
        T.StructField("rare", T.ArrayType(T.StructType([T.StructField("pair", T.LongType()), T.StructField("links", T.LongType())]))),
    ])
    scored = texts.mapInArrow(scores, schema)
    if least > 2:
        scored = with_rare_pairs(scored, counts.where(F.col("n") < least), best, b_ids)
    return scored.drop("rare").withColumnRenamed("id", id_col)


def text_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[list[str]]]]:
    """Ids and words of texts, about ``BATCH_BYTES`` at a time. A null, empty or broken text has no words."""
    for batch in rows:
        size, start, held = 0, 0, []
        for i, value in enumerate(batch.column("text")):
            text = value.as_py() or b""
            held.append(text_words(text))
            size += len(text)
            if size > BATCH_BYTES or i + 1 == batch.num_rows:
                yield batch.column("id").slice(start, len(held)), held
                size, start, held = 0, i + 1, []


def text_words(text: bytes) -> list[str]:
    """The parts of a text between spaces that stand alone between two visible characters."""
    try:
        text = text.decode()
    except UnicodeDecodeError:
        return []
    if ODD_SPACE.search(text):
        return WORD_GAP.split(text)
    return text.split(" ") if text else []


def table_threshold(counts: DataFrame, table_rows: int) -> int:
    """The least count, 2 or more, from which on at most ``table_rows`` pairs remain."""
    bits = counts.where("n > 1").groupBy(F.floor(F.log2(F.col("n") + 0.5)).alias("bits")).agg(F.count(F.lit(1)).alias("pairs")).collect()
    held, least = 0, 2
    for r in sorted(bits, key=lambda r: -r.bits):
        held += r.pairs
        if held > table_rows:
            least = 1 << r.bits + 1
            break
    return least


def with_rare_pairs(scored: DataFrame, counts: DataFrame, best: np.ndarray, b_ids: int) -> DataFrame:
    """Adds the counts of pairs that the workers' table leaves out, by a join on the pair."""
    scored = saved(scored, "aligned-documents").withColumn("row", F.monotonically_increasing_id())
    highest = scored.sparkSession.createDataFrame([(int(a), int(best[a])) for a in np.flatnonzero(best)], "a long, best long")
    counts = counts.withColumn("a", F.floor(F.col("pair") / b_ids)).join(F.broadcast(highest), "a")
    more = scored.select("row", F.inline("rare")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum"))
    return scored.join(more, "row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
    }).drop("row", "more_best", "more_sum")
