"""Score the quality of documents with a small network over word vectors.

Word vectors come from random indexing: every word slot has a fixed sparse
vector of signs, and a word's own vector is the sum of those of its neighbours
over the whole corpus. A document is the mean of its words' vectors, and a
two-layer network turns that into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyrent.llm.tables import labelled_texts
from tidyrent.llm.tokens import byte_classes, hash_slices, text_blocks, token_bounds
from tidyrent.session import ship_package

# Runs of letters, runs of digits, and single punctuation marks are words.
WORD_BYTES = byte_classes(1, space=0, letters=2, high=2, digits=3)
SLOT_BITS, DIMENSIONS, SIGNS = 15, 32, 4
NEIGHBOURS = 2
HIDDEN, EPOCHS, BATCH, RATE = 32, 40, 128, 0.005
# Labelled documents that the network learns from, at most.
TRAINING_ROWS = 20_000


def index_vectors() -> np.ndarray:
    """The fixed vector of each slot: a few signs among zeros. One more slot,
    all zero, stands for the edges of a text."""
    rng = np.random.default_rng(7)
    vectors = np.zeros(((1 << SLOT_BITS) + 1, DIMENSIONS), np.float32)
    for _ in range(SIGNS):
        vectors[np.arange(1 << SLOT_BITS), rng.integers(0, DIMENSIONS, 1 << SLOT_BITS)] = rng.choice([-1, 1], 1 << SLOT_BITS)
    return vectors


def word_slots(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every word of a block, and each row's first word."""
    starts, ends, first = token_bounds(data, rows, WORD_BYTES)
    return (hash_slices(data, starts, ends) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), first


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors from all texts: per slot, the sum of the index vectors of
    the words up to NEIGHBOURS places away, scaled to length 1. Sums are of
    whole numbers, so they do not depend on the order of the work. Every task
    returns its sums by slot, and the driver gets one row per slot."""
    ship_package(docs.sparkSession)

    def contexts(batches):
        signs, total = np.ascontiguousarray(index_vectors().T), np.zeros((DIMENSIONS, 1 << SLOT_BITS))
        edge = 1 << SLOT_BITS
        for batch in batches:
            for _, data, rows in text_blocks(batch.column(0)):
                slots, first = word_slots(data, rows)
                place = np.arange(len(slots)) + NEIGHBOURS * np.repeat(np.arange(1, len(first)), np.diff(first))
                line = np.full(len(slots) + NEIGHBOURS * (len(first) + 1), edge, np.int64)
                line[place] = slots
                for d in range(DIMENSIONS):
                    own = signs[d][line]
                    near = sum(own[place + k] + own[place - k] for k in range(1, NEIGHBOURS + 1))
                    total[d] += np.bincount(slots, weights=near, minlength=edge)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch({"slot": used.astype(np.int32),
                               **{f"d{d}": total[d][used].astype(np.int64) for d in range(DIMENSIONS)}})

    columns = [f"d{d}" for d in range(DIMENSIONS)]
    sums = docs.select("text").mapInArrow(contexts, "slot int, " + ", ".join(f"{c} long" for c in columns))
    rows = sums.groupBy("slot").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    vectors = np.zeros((1 << SLOT_BITS, DIMENSIONS), np.float32)
    vectors[rows["slot"].to_numpy()] = rows[columns].to_numpy(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without words."""
    pooled = np.zeros((len(texts), vectors.shape[1]), np.float32)
    for row, data, rows in text_blocks(texts):
        slots, first = word_slots(data, rows)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        if len(full):
            pooled[row + full] = np.add.reduceat(vectors[slots], first[full], axis=0) / sizes[full, None]
    return pooled


@dataclass
class Network:
    """Two layers over standardised inputs; temperature softens the logits."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, labels: np.ndarray, temperature: float) -> float:
    z = logits / temperature
    return float(np.mean(np.logaddexp(0, z) - labels * z))


def train(x: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the network to four fifths of the rows, by Adam on batches, and the
    temperature to the others. Without rows every score is one half."""
    rng = np.random.default_rng(11)
    if not len(x):
        return Network(np.zeros(x.shape[1]), np.ones(x.shape[1]),
                       [np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), np.zeros(())])
    order = rng.permutation(len(x))
    x, labels = x[order].astype(np.float64), labels[order].astype(np.float64)
    held = len(x) // 5
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())])
    inputs, targets = (x[held:] - net.mean) / net.scale, labels[held:]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    step = 0
    for _ in range(max(EPOCHS, 2000 * BATCH // len(inputs))):
        shuffled = rng.permutation(len(inputs))
        for i in range(0, len(inputs), BATCH):
            rows = shuffled[i : i + BATCH]
            w1, b1, w2, b2 = net.weights
            hidden = np.tanh(inputs[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - targets[rows]) / len(rows)
            back = error[:, None] * w2 * (1 - hidden**2)
            slopes = [inputs[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum()]
            step += 1
            for k, (slope, (m, v)) in enumerate(zip(slopes, moments)):
                m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
                moments[k] = (m, v)
                net.weights[k] = net.weights[k] - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if held:
        logits = net.logits(x[:held])
        net.temperature = min(np.geomspace(0.5, 8, 60), key=lambda t: _loss(logits, labels[:held], t))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_ROWS) -> Column:
    """Learn from labelled documents; returns the score of a text column.

    Word vectors cover all of docs. The network learns from about `limit` of
    the labels at most. The score is the probability of label 1, also for null
    and empty texts.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(context_vectors(docs))

    @F.arrow_udf("array<float>")
    def pooled(texts: pa.Array) -> pa.Array:
        return pa.array(list(pool(texts, vectors.value)), pa.list_(pa.float32()))

    rows = labelled_texts(docs, labels, label, limit).select(
        "doc_id", pooled(F.col("text")).alias("vector"), "label").orderBy("doc_id").select("vector", "label").toArrow()
    x = np.array([v.values.to_numpy() for v in rows["vector"]]).reshape(-1, DIMENSIONS)
    net = context.broadcast(train(x, rows["label"].to_numpy()))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(net.value.probability(pool(texts, vectors.value)).astype(np.float64))

    return score(F.col("text"))
