"""Score texts for toxicity with a small recurrent network over words and their letters.

A word enters as two vectors: one of its own, and the largest values over the vectors
of its letter sequences, which also speak for words never seen before. A gated
recurrent network reads each window of words in both directions, attention weighs its
states, and a text scores as high as its highest window. Windows overlap and cover the
whole text.

Labels belong to texts, not to places in them. So in each pass of training the window
that scores highest now stands for its text, whether toxic or not. The network is
trained in numpy, in one task, from a bounded sample of labelled texts, and then goes
to all executors.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import kept_on_worker
from ledgerline.llm.common import text_or_empty
from ledgerline.llm.shingles import mix

# Every run of 25 words lies whole in some window.
WINDOW, STRIDE = 48, 24
TEXTS_AT_A_TIME = 500
BUCKETS = 1 << 16
WORD_DIMS, LETTER_DIMS, STATES = 4, 4, 8
LETTER_RUNS = (3, 4, 5, 6)
SIGNS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, and the buckets of its letter sequences with its edges marked (-1: none)."""
    width = max(map(len, words)) + 2
    letters = np.array([f"\x02{w}\x03" for w in words], dtype=f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)
    # A word of signs alone may have no letter sequence at all.
    own, runs = np.zeros(len(words), dtype=np.uint64), [np.full((len(words), 1), -1)]
    for i in range(width):
        own = np.where(letters[:, i] > 0, mix(own ^ letters[:, i]), own)
    for n in LETTER_RUNS:
        if width >= n:
            hashed = np.full((len(words), width - n + 1), n, dtype=np.uint64)
            for i in range(n):
                hashed = hashed * np.uint64(0x100000001B3) + letters[:, i:width - n + 1 + i]
            inside = letters[:, n - 1:] > 0
            runs.append(np.where(inside, (mix(hashed) % np.uint64(BUCKETS)).astype(np.int64), -1))
    return (own % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(runs, axis=1)


class Words(dict):
    """Numbers words in the order in which they are met; 0 is no word. Keeps their input vectors."""

    KEPT = 500_000

    def __init__(self, network: Network) -> None:
        super().__init__()
        self.network, self.fresh = network, []
        self.vectors = np.zeros((1024, WORD_DIMS + LETTER_DIMS), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self) + 1
        self.fresh.append(word)
        return number

    def windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Windows of word numbers over all texts, and the text that each belongs to."""
        if len(self) > self.KEPT:
            self.clear()
        parts, owners = [], []
        for i, text in enumerate(texts):
            numbers = np.fromiter(map(self.__getitem__, text.lower().split()), dtype=np.int32)
            count = max(1, -(-(len(numbers) - WINDOW) // STRIDE) + 1)
            padded = np.zeros((count - 1) * STRIDE + WINDOW, dtype=np.int32)
            padded[:len(numbers)] = numbers
            parts.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
            owners.append(np.full(count, i))
        self._learn()
        return np.concatenate(parts), np.concatenate(owners)

    def _learn(self) -> None:
        """Input vectors of the words met since the last time."""
        first = len(self) + 1 - len(self.fresh)
        if len(self) >= len(self.vectors):
            self.vectors = np.resize(self.vectors, (2 * len(self) + 1, self.vectors.shape[1]))
            self.vectors[0] = 0
        bare = [w.strip(SIGNS) for w in self.fresh]
        order = sorted(range(len(bare)), key=lambda i: len(bare[i]))
        for at in range(0, len(order), 4096):
            part = order[at:at + 4096]
            self.vectors[first + np.array(part)] = self.network.inputs(*word_features([bare[i] for i in part]))[0]
        self.fresh = []


@dataclass
class Network:
    """The weights. Each direction has input weights, state weights and biases for the gates z, r and the candidate n."""

    words: np.ndarray
    letters: np.ndarray
    layers: list[dict[str, np.ndarray]] = field(default_factory=list)
    head: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, words: np.ndarray, letters: np.ndarray, seed: int) -> Network:
        """Random weights. The first value of a vector starts as the log odds of its bucket."""
        random = np.random.default_rng(seed)
        dims = WORD_DIMS + LETTER_DIMS

        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        tables = []
        for odds, width in ((words, WORD_DIMS), (letters, LETTER_DIMS)):
            values = 0.1 * random.standard_normal((BUCKETS, width)).astype(np.float32)
            values[:, 0] = odds
            tables.append(values)
        layers = [{"input": draw(dims, 3 * STATES), "state": draw(STATES, 3 * STATES), "bias": np.zeros(3 * STATES, np.float32)}
                  for _ in range(2)]
        return cls(*tables, layers, {"attention": draw(2 * STATES), "out": draw(2 * STATES), "bias": np.zeros(1, np.float32)})

    def inputs(self, own: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input vectors of words, and which letter sequence gave each of the largest values."""
        values = np.where(runs[:, :, None] >= 0, self.letters[runs], -np.inf)
        best = values.argmax(axis=1)
        largest = np.take_along_axis(values, best[:, None, :], axis=1)[:, 0]
        return np.concatenate([self.words[own], np.where(np.isfinite(largest), largest, 0)], axis=1).astype(np.float32), best

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple:
        """Logits of windows. ``x``: places by windows by dimensions; ``mask``: 1 where a word stands."""
        places, count, _ = x.shape
        states = np.zeros((places, count, 2 * STATES), dtype=np.float32)
        kept: list[list] = [[], []]
        for side, layer in enumerate(self.layers):
            h = np.zeros((count, STATES), dtype=np.float32)
            for t in range(places) if side == 0 else range(places - 1, -1, -1):
                a, b = x[t] @ layer["input"] + layer["bias"], h @ layer["state"]
                gates = _sigmoid(a[:, :2 * STATES] + b[:, :2 * STATES])
                z, r = gates[:, :STATES], gates[:, STATES:]
                n = np.tanh(a[:, 2 * STATES:] + r * b[:, 2 * STATES:])
                if keep:
                    kept[side].append((t, h, z, r, n, b[:, 2 * STATES:]))
                h = (n + z * (h - n)) * mask[t][:, None]
                states[t, :, side * STATES:(side + 1) * STATES] = h
        weights = states @ self.head["attention"] + (mask - 1) * 1e4
        weights = np.exp(weights - weights.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weights, states)
        return pooled @ self.head["out"] + self.head["bias"][0], states, weights, pooled, kept

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients of the mean log loss: of ``parameters()`` in order, and of the inputs."""
        logits, states, weights, pooled, kept = self.forward(x, mask, keep=True)
        d_logit = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_pooled = d_logit[:, None] * self.head["out"]
        along = np.einsum("tbh,bh->tb", states, d_pooled)
        d_weight = weights * (along - (weights * along).sum(axis=0))
        d_states = weights[:, :, None] * d_pooled + d_weight[:, :, None] * self.head["attention"]
        head = [np.einsum("tb,tbh->h", d_weight, states), d_logit @ pooled, d_logit.sum(keepdims=True)]
        d_x, layers = np.zeros_like(x), []
        for side, layer in enumerate(self.layers):
            d_in, d_state, d_bias = (np.zeros_like(layer[k]) for k in ("input", "state", "bias"))
            d_next = np.zeros((x.shape[1], STATES), dtype=np.float32)
            for t, h, z, r, n, b in reversed(kept[side]):
                d_h = (d_next + d_states[t, :, side * STATES:(side + 1) * STATES]) * mask[t][:, None]
                d_n = d_h * (1 - z) * (1 - n * n)
                d_a = np.concatenate([d_h * (h - n) * z * (1 - z), d_n * b * r * (1 - r), d_n], axis=1)
                d_b = np.concatenate([d_a[:, :2 * STATES], d_n * r], axis=1)
                d_in += x[t].T @ d_a
                d_state += h.T @ d_b
                d_bias += d_a.sum(axis=0)
                d_x[t] += d_a @ layer["input"].T
                d_next = d_h * z + d_b @ layer["state"].T
            layers += [d_in, d_state, d_bias]
        return [*layers, *head], d_x

    def parameters(self) -> list[np.ndarray]:
        return [*(layer[k] for layer in self.layers for k in ("input", "state", "bias")),
                *(self.head[k] for k in ("attention", "out", "bias"))]

    def score_windows(self, numbers: np.ndarray, vectors: np.ndarray, chunk: int = 2048) -> np.ndarray:
        parts = [numbers[at:at + chunk].T for at in range(0, len(numbers), chunk)]
        return np.concatenate([self.forward(vectors[p], (p > 0).astype(np.float32))[0] for p in parts])


def _log_odds(buckets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Smoothed log odds that a text with a bucket is toxic, against all texts; rare buckets stay near 0."""
    seen = np.full((2, BUCKETS), 0.0)
    for found, label in zip(buckets, labels):
        seen[int(label), found] += 1
    share = np.array([(labels == 0).sum(), (labels == 1).sum()])[:, None] + 2.0
    prior = 2.0 * seen.sum(axis=0) / share.sum() + 0.5
    return (np.log((seen[1] + prior) / share[1]) - np.log((seen[0] + prior) / share[0])).astype(np.float32)


def train(texts: list[str], labels: list[int], passes: int = 8, rate: float = 0.01, batch: int = 128, seed: int = 11) -> Network:
    """Learn from labelled texts. Without both labels the network tells nothing apart."""
    truth, random = np.array(labels, dtype=np.float32), np.random.default_rng(seed)
    numbered: dict[str, int] = {}
    own_words = [np.array([numbered.setdefault(w.strip(SIGNS), len(numbered)) for w in set(t.lower().split())], dtype=np.int64) for t in texts]
    if not numbered:
        return Network.start(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), seed)
    # Buckets fit into two bytes. Each word's letter sequences lie at its place in one long array.
    names = sorted(numbered, key=len)
    own_buckets, places = np.zeros(len(names), dtype=np.uint16), np.zeros((len(names), 2), dtype=np.int64)
    runs, used = [np.empty(0, dtype=np.uint16)], 0
    for at in range(0, len(names), 4096):
        part = np.array([numbered[w] for w in names[at:at + 4096]])
        own_buckets[part], found = word_features(names[at:at + 4096])
        ends = used + np.cumsum((found >= 0).sum(axis=1))
        places[part] = np.stack([np.concatenate([[used], ends[:-1]]), ends], axis=1)
        runs.append(found[found >= 0].astype(np.uint16))
        used = int(ends[-1])
    flat = np.concatenate(runs)
    odds = [_log_odds([np.unique(own_buckets[found]) for found in own_words], truth),
            _log_odds([np.unique(np.concatenate([flat[:0], *(flat[a:b] for a, b in places[found])])) for found in own_words], truth)]
    network = Network.start(*odds, seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    words = Words(network)
    windows, owners = words.windows(texts)
    # Before the first pass, the window with the most telling word stands for its text.
    scores = (words.vectors[:, 0] + words.vectors[:, WORD_DIMS])[windows].max(axis=1)
    steps = 0
    for _ in range(passes):
        order = np.lexsort((-scores, owners))
        chosen = order[np.diff(owners[order], prepend=-1) > 0]
        random.shuffle(chosen)
        for at in range(0, len(chosen), batch):
            part = windows[chosen[at:at + batch]].T
            found, _ = network.gradients(words.vectors[part], (part > 0).astype(np.float32), truth[owners[chosen[at:at + batch]]])
            steps += 1
            for p, g, (mean, square) in zip(network.parameters(), found, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
        scores = network.score_windows(windows, words.vectors)
    return network


def training_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """Texts and labels of up to ``rows`` labelled texts, at most half of them toxic, in an order set by their ids."""
    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col), (F.col(label_col) > 0).cast("int").alias("label"))
    order = [F.xxhash64(F.lit(5), F.col(id_col)), F.col(id_col)]
    toxic = known.filter("label = 1").orderBy(*order).limit(rows // 2)
    clean = known.filter("label = 0").orderBy(*order).limit(rows - rows // 2)
    return (docs.select(id_col, text_or_empty(text_col).alias("text")).join(F.broadcast(toxic.union(clean)), id_col)
            .select("text", "label"))


def train_on_executor(sample: DataFrame) -> Network:
    """Train on a bounded sample (``text``, ``label``) in one task, so the driver never holds the texts."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["text"], r["label"]) for batch in batches for r in batch.to_pylist())
        network = train([text for text, _ in rows], [label for _, label in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(vars(network))], pa.binary())], names=["network"])

    return Network(**pickle.loads(sample.repartition(1).mapInArrow(fit, "network binary").first().network))


def toxicity_score(spark: SparkSession, network: Network) -> Callable[[Column], Column]:
    """A function from a text column to its score, 0 to 1: that of the highest of all windows.

    A null text counts as empty; an empty text is one window without words.
    """
    shared = spark.sparkContext.broadcast({"data": vars(network)})

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        words = kept_on_worker(shared, lambda data: Words(Network(**data)))
        scores = np.full(len(texts), -np.inf)
        for at in range(0, len(texts), TEXTS_AT_A_TIME):
            windows, owners = words.windows([t or "" for t in texts[at:at + TEXTS_AT_A_TIME].to_pylist()])
            np.maximum.at(scores, owners + at, words.network.score_windows(windows, words.vectors))
        return pa.array(_sigmoid(scores))

    return score


def score_texts(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``score``, and ``predicted`` (1 from a score of 0.5).

    Repeated rows score alike. An empty table gives an empty result; other
    columns are ignored.
    """
    score = toxicity_score(docs.sparkSession, network)
    return (docs.select(F.col(id_col), score(F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
