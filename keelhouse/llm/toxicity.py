"""Toxicity of texts by a support vector machine on a subsequence string kernel.

The kernel counts common letter subsequences of a word and a landmark word, each worth less the wider its gaps, so an
insult with inserted or doubled characters stays close to the plain one. Landmarks are picked from the training texts,
and the Nyström map turns kernel values into plain features. A text's kernel value to a landmark is that of its
closest word.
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

LENGTH, DECAY = 3, 0.6
# Powers of a kernel are kernels; a higher one sets a whole insult apart from words that share some letters with it.
POWER = 4
# Longer words are compared in overlapping parts of this many bytes.
PART = 32
# Kernel values that a worker remembers.
REMEMBERED = 30_000_000
EDGES = b".,;:!?\"'()[]{}<>|#*$%&"


def string_kernel(words: Sequence[bytes], landmarks: Sequence[bytes]) -> np.ndarray:
    """Gap-weighted common subsequences of LENGTH letters, for each word and landmark."""
    width, most = max(map(len, words)), max(map(len, landmarks))
    # Longest landmarks first: those that reach letter j are the first reach[j].
    order = sorted(range(len(landmarks)), key=lambda k: -len(landmarks[k]))
    reach = [sum(len(t) > j for t in landmarks) for j in range(most)]
    s = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width).T
    t = np.frombuffer(b"".join(landmarks[k].ljust(most, b"\1") for k in order), np.uint8).reshape(len(landmarks), most)
    total = np.zeros((len(landmarks), len(words)), np.float32)
    # part[i][j]: weighted common subsequences of i letters in the word so far and the landmark's first j letters.
    rows = [len(landmarks), *reach]
    part = [[np.full((n, len(words)), i == 0, np.float32) for n in rows] for i in range(LENGTH)]
    for a in range(width):
        same = [(t[:n, j, None] == s[a]).astype(np.float32) * np.float32(DECAY**2) for j, n in enumerate(reach)]
        for j, n in enumerate(reach):
            total[:n] += same[j] * part[LENGTH - 1][j][:n]
        for i in range(LENGTH - 1, 0, -1):
            run = np.zeros(total.shape, np.float32)
            for j, n in enumerate(reach):
                run = run[:n] * np.float32(DECAY) + same[j] * part[i - 1][j][:n]
                part[i][j + 1] = part[i][j + 1] * np.float32(DECAY) + run
    out = np.empty((len(words), len(landmarks)), np.float32)
    out[:, order] = total.T
    return out


@dataclass
class Model:
    landmarks: list[bytes]
    self_kernel: np.ndarray
    whitening: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, closeness: np.ndarray) -> np.ndarray:
        margin = closeness @ self.whitening @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


class Closeness:
    """How close words are to the landmarks (1: the landmark itself), remembered for up to ``limit`` words.

    With many landmarks fewer words are remembered, so that memory stays bounded.
    """

    def __init__(self, landmarks: list[bytes], self_kernel: np.ndarray, limit: int = 300_000):
        self.landmarks, self.self_kernel, self.limit = landmarks, self_kernel, min(limit, REMEMBERED // len(landmarks) + 1)
        self.rows: dict[bytes, int] = {}
        self.values = np.zeros((self.limit, len(landmarks)), np.float32)

    def of_new(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros((len(words), len(self.landmarks)), np.float32)
        # Parts of like length are compared together, then those of one word are brought together again.
        parts = sorted((len(w[i : i + PART]), k, w[i : i + PART]) for k, w in enumerate(words) for i in range(0, max(1, len(w) - PART // 2), PART // 2))
        block = max(64, 40_000 // len(self.landmarks))
        for start in range(0, len(parts), block):
            _, owners, some = zip(*parts[start : start + block])
            close = np.minimum(string_kernel([p or b"\0" for p in some], self.landmarks) / self.self_kernel, 1) ** POWER
            order = np.argsort(owners, kind="stable")
            owners, first = np.unique(np.array(owners)[order], return_index=True)
            out[owners] = np.maximum(out[owners], np.maximum.reduceat(close[order], first))
        return out

    def of_texts(self, texts: list[list[bytes]]) -> np.ndarray:
        """Per text the closeness of its closest word to each landmark."""
        words = {w for ws in texts for w in ws}
        new = [w for w in words if w not in self.rows]
        if len(self.rows) + len(new) > self.limit:
            self.rows, new = {}, list(words)
        if len(new) > len(self.values):
            self.values = np.zeros((len(new), len(self.landmarks)), np.float32)
        if new:
            at = len(self.rows)
            self.values[at : at + len(new)] = self.of_new(new)
            self.rows.update(zip(new, range(at, at + len(new))))
        out = np.zeros((len(texts), len(self.landmarks)), np.float32)
        full = [i for i, ws in enumerate(texts) if ws]
        if full:
            places = np.fromiter((self.rows[w] for i in full for w in texts[i]), np.int64)
            out[full] = np.maximum.reduceat(self.values[places], np.cumsum([0, *(len(texts[i]) for i in full[:-1])]))
        return out


def plain_words(text: bytes | None) -> list[bytes]:
    """Different words of a text in lower case, without punctuation around them."""
    return list({w.strip(EDGES) for w in set((text or b"").lower().split())} - {b""})


def telling_words(texts: Sequence[list[bytes]], toxic: np.ndarray, least: int = 3, chance: float = 0.1) -> list[bytes]:
    """Words found in toxic texts more often than chance explains, the most telling first.

    Copies of a text count once. ``chance`` is the share of the words returned that may be there by chance; the more
    telling words a sample has, the less often each of them must occur, down to ``least`` texts.
    """
    distinct: dict[frozenset[bytes], bool] = {}
    for words, label in zip(texts, toxic):
        key = frozenset(words)
        distinct[key] = distinct.get(key, False) or bool(label)
    inside, outside = Counter(), Counter()
    for words, label in distinct.items():
        (inside if label else outside).update(words)
    usual = sum(distinct.values()) / max(1, len(distinct))
    tried = [w for w, n in inside.items() if n >= least and len(w) >= LENGTH]
    if not tried or usual == 1:
        return sorted(tried, key=lambda w: (-inside[w], w))
    n_in, n_out = (np.array([count[w] for w in tried], float) for count in (inside, outside))
    share = n_in / (n_in + n_out)
    # Chernoff's bound on the chance of so many toxic texts among those with the word, as a negative logarithm.
    evidence = n_in * np.log(share / usual) + n_out * np.log(np.maximum(1 - share, 1e-300) / (1 - usual))
    evidence[share <= usual] = 0
    order = sorted(range(len(tried)), key=lambda k: (-evidence[k], tried[k]))
    enough = np.flatnonzero(evidence[order] >= np.log(len(tried) / (chance * np.arange(1, len(tried) + 1))))
    return [tried[k] for k in order[: enough[-1] + 1 if len(enough) else 0]]


def pick_landmarks(texts: Sequence[list[bytes]], toxic: np.ndarray, common: int = 4, near: float = 0.3) -> list[bytes]:
    """Words that cover all telling words of the texts, and some of the most common words.

    A telling word is covered by a landmark that it is closer to than ``near``, as forms of one word are.
    """
    telling = list(dict.fromkeys(w[:PART] for w in telling_words(texts, toxic)))
    chosen: list[bytes] = []
    if telling:
        own = np.array([string_kernel([w], [w])[0, 0] for w in telling])
        covered = np.zeros(len(telling), bool)
        for k, word in enumerate(telling):
            if not covered[k]:
                chosen.append(word)
                covered |= (string_kernel(telling, [word])[:, 0] / np.sqrt(own * own[k])) ** POWER > near
    outside = Counter(w for words, label in zip(texts, toxic) if not label for w in words if len(w) >= LENGTH)
    return sorted({*chosen, *(w[:PART] for w, _ in outside.most_common(common))}) or [b"\1\1\1"]


def logistic_scale(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities. Targets just short of 0 and 1 keep them finite."""
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    inputs, scale = np.stack([margin, np.ones(len(margin))]), np.zeros(2)
    loss = lambda scale: np.sum(np.logaddexp(0, scale @ inputs) - target * (scale @ inputs))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(scale @ inputs, -30, 30)))
        step = np.linalg.solve((inputs * (p * (1 - p))) @ inputs.T + 1e-6 * np.eye(2), inputs @ (target - p))
        while loss(scale + step) > loss(scale) and np.abs(step).max() > 1e-9:
            step /= 2
        scale = scale + step
        if np.abs(step).max() < 1e-7:
            break
    return float(scale[0]), float(scale[1])


def fit(texts: Sequence[tuple[bytes | None, int]], passes: int = 400) -> Model:
    """Fit landmarks, the Nyström map, a linear SVM and a logistic scale for its margin to (text, 0 or 1) pairs."""
    toxic = np.array([bool(label) for _, label in texts])
    words = [plain_words(text) for text, _ in texts]
    landmarks = pick_landmarks(words, toxic)
    kernel = string_kernel(landmarks, landmarks).astype(float)
    own = np.diag(kernel).astype(np.float32)
    scaled = (kernel / np.sqrt(np.outer(own, own))) ** POWER
    values, vectors = np.linalg.eigh(scaled)
    whitening = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    close = Closeness(landmarks, own, 50_000)
    x = np.concatenate([close.of_texts(words[i : i + 50]) for i in range(0, len(words), 50)]) @ whitening
    y = np.where(toxic, 1.0, -1.0)
    weights, bias = np.zeros(x.shape[1]), 0.0
    balance = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    for step in range(1, passes + 1):
        wrong = (y * (x @ weights + bias) < 1) * balance * y
        weights += 2 / np.sqrt(step) * (wrong @ x - 1e-3 * weights)
        bias += 2 / np.sqrt(step) * wrong.sum()
    margin = x @ weights + bias
    slope, offset = logistic_scale(margin, toxic)
    return Model(landmarks, own, whitening, weights, float(bias), float(max(slope, 0)), float(offset))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = 4000) -> Model:
    """Fit a model to at most ``sample`` labelled texts, chosen evenly by a hash of their id."""
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(chosen), "id")
    return fit([(None if r.text is None else bytes(r.text), r.label) for r in local_rows(docs.sparkSession, texts, "id", sample)] or [(None, 0)])


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id and score, 0 to 1. A null or empty text is scored like one without any insult."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        model = shared.value
        close, held, size = Closeness(model.landmarks, model.self_kernel), [], 0

        def scored() -> Iterator[tuple]:
            if held:
                yield from zip((k for k, _ in held), map(float, model.scores(close.of_texts([w for _, w in held]))))

        for key, text in texts:
            held.append((key, plain_words(text)))
            size += len(held[-1][1])
            if size > 50_000 or len(held) > 5000:
                yield from scored()
                held, size = [], 0
        yield from scored()

    schema = T.StructType([T.StructField(id_col, id_type(docs, id_col)), T.StructField("score", T.DoubleType())])
    return map_texts(docs, id_col, text_col, schema, rows)
