"""Language of texts by a linear-chain conditional random field over their words.

A word's features are its affixes, the letter triples in it, and its entry in a lexicon of frequent words.
Learned transitions between the languages of neighbouring words carry the label over words that say little, and let it
change inside a code-switched text. Forward-backward gives each word a probability per language; a text's language is
the one with the largest share over its words.

The model is fitted on the driver from a bounded sample of labelled texts; every text is then labelled whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.llm.texts import id_type, local_rows, map_texts

UNKNOWN = "und"
# Words per chain; longer texts are several chains.
CHAIN = 64


@dataclass
class Model:
    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(word: str) -> list[str]:
    """Names of a word's features."""
    marked = f"^{word}$"
    return ["w" + word, "p" + word[:2], "p" + word[:3], "s" + word[-2:], "s" + word[-3:], *[marked[i : i + 3] for i in range(len(word))]]


def word_scores(words: Sequence[bytes], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Per word its summed weights per language, and whether it holds a letter."""
    found, starts, letters = [], [], []
    get = model.features.get
    for word in words:
        text = word.decode("utf-8", "replace").lower()
        starts.append(len(found))
        letter = text.isalpha() or any(map(str.isalpha, text))
        letters.append(letter)
        found.append(0)
        if letter:
            found += filter(None, map(get, word_features(text)))
    return np.add.reduceat(model.weights[found], starts), np.array(letters)


def chains(words: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into rows of CHAIN words; gives each row's word positions, -1 past the end, and each row's text."""
    rows, texts, at = [], [], 0
    steps = np.arange(CHAIN)
    for i, n in enumerate(lengths):
        places = np.arange(0, n, CHAIN)[:, None] + steps
        rows.append(np.where(places < n, places + at, -1))
        texts.append(np.full(len(places), i))
        at += n
    return np.concatenate(rows), np.concatenate(texts)


def forward_backward(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Per row and step the probability of each language; with ``pairs`` also the expected transitions."""
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0]
    for t in range(1, emit.shape[1]):
        ahead[:, t] = (ahead[:, t - 1] / ahead[:, t - 1].sum(axis=1, keepdims=True)) @ move * emit[:, t]
    for t in range(emit.shape[1] - 2, -1, -1):
        back = (behind[:, t + 1] * emit[:, t + 1]) @ move.T
        behind[:, t] = np.where(real[:, t + 1, None], back / back.sum(axis=1, keepdims=True), 1)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    if not pairs:
        return both, None
    joint = ahead[:, :-1, :, None] * move * (behind * emit)[:, 1:, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    return both, (joint * real[:, 1:, None, None]).sum(axis=(0, 1))


def fit(texts: Sequence[tuple[str, str]], least_count: int = 5, passes: int = 20, seed: int = 7) -> Model:
    """Fit the field to (text, language) pairs by gradient steps on its likelihood.

    Labelled texts are in one language each, so half the chains are joined from the parts of two texts: without
    them, changing the language would never be worth it.
    """
    languages = sorted({lang for _, lang in texts})
    words = [(text or "").encode().split() for text, _ in texts]
    pairs = [(w, languages.index(lang)) for w, (_, lang) in zip(words, texts) if w]
    names: dict[bytes, int] = {}
    flat = np.array([names.setdefault(w, len(names)) for ws, _ in pairs for w in ws], np.int64)
    rows, owner = chains(flat, [len(ws) for ws, _ in pairs])
    label = np.where(rows >= 0, np.array([lang for _, lang in pairs])[owner][:, None], -1)
    rows = np.where(rows >= 0, flat[rows], -1)
    random = np.random.default_rng(seed)
    other, cut = random.permutation(len(rows)), random.integers(1, 2 * CHAIN, len(rows))
    after = np.arange(CHAIN) >= cut[:, None]
    rows, label = np.where(after, rows[other], rows), np.where(after, label[other], label)
    keep = np.cumsum(rows < 0, axis=1) == 0
    real, word = keep, np.where(keep, rows, 0)

    found = [word_features(w.decode("utf-8", "replace").lower()) if any(map(str.isalpha, w.decode("utf-8", "replace"))) else [] for w in names]
    counts = Counter(f for fs in found for f in fs)
    counts.update({"w" + w.decode("utf-8", "replace").lower(): int(n) - 1 for w, n in zip(names, np.bincount(flat))})
    features = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= least_count), 1)}
    index = [[0, *(i for i in map(features.get, fs) if i)] for fs in found]
    starts = np.cumsum([0, *map(len, index)])[:-1]
    of_word = np.repeat(np.arange(len(index)), [len(i) for i in index])
    index = np.concatenate(index)

    n = len(languages)
    weights, moves = np.zeros((len(features) + 1, n)), np.eye(n)
    truth = np.eye(n)[np.where(real, label, 0)] * real[:, :, None]
    true_moves = np.einsum("rta,rtb->ab", truth[:, :-1], truth[:, 1:])
    speed_w, speed_m = np.full(weights.shape, 1e-6), np.full(moves.shape, 1e-6)
    for _ in range(passes):
        scores = np.add.reduceat(weights[index], starts)[word] * real[:, :, None]
        guess, guess_moves = forward_backward(scores, real, moves, pairs=True)
        error = (truth - guess * real[:, :, None]).reshape(-1, n)
        by_word = np.stack([np.bincount(word.ravel(), error[:, k], len(starts)) for k in range(n)], axis=1)
        by_feature = np.stack([np.bincount(index, by_word[of_word, k], len(weights)) for k in range(n)], axis=1) - 0.1 * weights
        by_feature[0] = 0
        speed_w += by_feature**2
        weights += 0.3 * by_feature / np.sqrt(speed_w)
        change = true_moves - guess_moves - 0.1 * moves
        speed_m += change**2
        moves += 0.3 * change / np.sqrt(speed_m)
    return Model(languages, features, weights.astype(np.float32), moves)


class Labeller:
    """Labels groups of texts, remembering the scores of up to ``limit`` words."""

    def __init__(self, model: Model, limit: int = 400_000):
        self.model, self.limit, self.rows = model, limit, {}
        self.scores, self.letters = np.zeros((limit, len(model.languages)), np.float32), np.zeros(limit, bool)

    def places(self, words: list[bytes]) -> np.ndarray:
        new = [w for w in set(words) if w not in self.rows]
        if len(self.rows) + len(new) > self.limit:
            self.rows = {}
            new = list(set(words))
        if len(new) > self.limit:
            self.limit = len(new)
            self.scores, self.letters = np.zeros((self.limit, len(self.model.languages)), np.float32), np.zeros(self.limit, bool)
        if new:
            at = len(self.rows)
            self.scores[at : at + len(new)], self.letters[at : at + len(new)] = word_scores(new, self.model)
            self.rows.update(zip(new, range(at, at + len(new))))
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def label(self, texts: list[list[bytes]]) -> list[tuple[str, float]]:
        full = [i for i, words in enumerate(texts) if words]
        result = [(UNKNOWN, 0.0)] * len(texts)
        if not full:
            return result
        places = self.places([w for i in full for w in texts[i]])
        rows, owner = chains(places, [len(texts[i]) for i in full])
        real, word = rows >= 0, places[rows]
        guess, _ = forward_backward(self.scores[word] * real[:, :, None], real, self.model.transitions)
        guess = (guess * (real & self.letters[word])[:, :, None]).sum(axis=1)
        total = np.stack([np.bincount(owner, guess[:, k], len(full)) for k in range(guess.shape[1])], axis=1)
        for i, shares in zip(full, total):
            if shares.sum() > 0:
                result[i] = self.model.languages[int(shares.argmax())], float(min(1.0, shares.max() / shares.sum()))
        return result


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", sample: int = 400) -> Model:
    """Fit a model to at most ``sample`` texts with a label, chosen evenly by a hash of their id."""
    known = labelled.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    rows = local_rows(labelled.sparkSession, known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")), "id", sample)
    if not any((r.text or "").split() for r in rows):
        return Model([UNKNOWN], {}, np.zeros((1, 1), np.float32), np.zeros((1, 1)))
    return fit([(r.text, r.label) for r in rows])


def label_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, lang_pred and score, the share of its words' probability on that language.

    A null text or one without letters is ``und`` with score 0. Only the text decides, so equal texts get equal labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        labeller, held, size = Labeller(shared.value), [], 0
        for key, text in texts:
            held.append((key, (text or b"").split()))
            size += len(held[-1][1])
            if size > 100_000 or len(held) > 5000:
                yield from ((k, *found) for (k, _), found in zip(held, labeller.label([w for _, w in held])))
                held, size = [], 0
        yield from ((k, *found) for (k, _), found in zip(held, labeller.label([w for _, w in held])))

    schema = T.StructType([T.StructField(id_col, id_type(docs, id_col)), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return map_texts(docs, id_col, text_col, schema, rows)
