"""Alignment of two tokenizers against a brute-force version on small made-up texts with odd rows."""

import os
from collections import Counter

import numpy as np
import pytest

from keelhouse.llm import token_alignment
from keelhouse.llm.token_alignment import merge_pieces, shared_ends


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force(texts):
    """Per text: ends of every token, groups between shared ends, and counts of linked pairs over all texts."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    byte_of = {chr(b) if b in printable else chr(next(others)): b for b in range(256)}
    found = []
    for text in texts:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append([])
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes)]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, at) if start < e <= end] for ids, at in zip((a.ids, b), ends)])
            start = end
        found.append(groups)
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in found]
    counts = Counter(p for text in links for p in set(text))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(k), sum(counts[p] == best[p[0]] for p in k), sum(counts[p] for p in k),
         ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g))
        for i, (g, k) in enumerate(zip(found, links))]


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(2)
    words = ["the", "naïve", "tokenizers", "日本語", "ไทย", "e-mail", "42", "don't", "x\ny", "\n", "", "\t", "🙂🙃", "aaaaaaaaa", "Straße,"]
    mixed = [" ".join(random.choice(words, int(random.integers(1, 30)))) for _ in range(80)]
    return [*mixed, mixed[0], None, "", " ", "  two", "end ", "mark ▁ inside", "<s> <|endoftext|> </s>", "a" * 3001, " " * 3001 + "x", "\xa0 \x1c y", "é" * 2000]


@pytest.mark.parametrize("options", [{}, {"table_rows": 5}, {"cached_words": 3}])
def test_equals_brute_force(spark, texts, options, monkeypatch):
    """Also with most counts brought by the join, and with a worker that keeps forgetting its words."""
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", 200)
    docs = spark.createDataFrame([(i, t, "r", "g") for i, t in enumerate(texts)], "doc_id LONG, text STRING, rare STRING, groups STRING").repartition(4)
    got = token_alignment.align_documents(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), **options)
    assert sorted(map(tuple, got.collect())) == brute_force(texts)


def test_pieces_share_the_work_and_lose_no_end():
    random = np.random.default_rng(4)
    for work in (1, 2, 7, 100):
        a = np.unique(random.integers(1, 300, 120))
        b = np.unique(random.integers(1, 300, 40))
        cut_a, cut_b = merge_pieces(a, b, work)
        assert set(np.diff(cut_a + cut_b)[:-1]) <= {work}
        both_a, both_b = shared_ends(a, b, work)
        assert a[both_a - 1].tolist() == b[both_b - 1].tolist() == sorted(set(a) & set(b))


def test_large_groups_are_counted_by_their_different_ids(monkeypatch):
    found = token_alignment.Aligned(*map(np.array, ([1, 1, 2, 3], [5, 6, 5, 9], [3, 1], [3, 1], [3, 1], [3, 1], [1, 1])))
    every = Counter(zip(*(x.tolist() for x in token_alignment.linked_pairs(found, 10)[:2])))
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 2)
    word, pair, links = token_alignment.linked_pairs(found, 10)
    assert dict(zip(zip(word.tolist(), pair.tolist()), links.tolist())) == every


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert token_alignment.align_documents(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).count() == 0


def test_the_piece_model_never_gets_all_words_as_one_text():
    """Made-up words: they are encoded a few at a time, with the tokens that they have in one long text."""
    import sentencepiece

    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        ranks, special = token_alignment.byte_ranks(file.read())
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        tokenizers = token_alignment.Tokenizers(ranks, special, file.read())
    words, lengths, model = [f"word{i}-é" for i in range(5000)], [], tokenizers.model

    class Watched:
        def encode(self, text):
            lengths.append(len(text))
            return model.encode(text)

    tokenizers.model = Watched()
    found = tokenizers.align(words)
    assert found.b.tolist() == sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model")).encode(" ".join(words))
    assert max(lengths) < 1000
