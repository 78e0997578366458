"""Scores the quality of whole texts with a small convolutional network over their bytes.

Learned filters slide over all bytes. Their responses are max-pooled over chunks that overlap by half,
the strongest and the mean chunk responses of a text are combined into one probability. The network
is written in numpy, trained in the Spark driver on a bounded sample and applied in Spark tasks.

Defined results: null and empty texts count as one empty chunk and get a score like others; rows
without a label or without text are not used for training; if a class is missing from the sample,
every text gets about the share of label 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import map_texts
from fleetcast.llm.words import text_bytes

FILTERS = 16
WIDTH = 8
#: Chunks have twice this many bytes and begin at every multiple of it.
HALF_CHUNK = 256
#: Texts in the training sample, and bytes of text after which it ends.
SAMPLE_TEXTS = 3000
SAMPLE_BYTES = 32 << 20
EPOCHS = 8
BATCH_TEXTS = 50
RATE = 0.01


def _halves(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts laid out in half chunks, filled up with zero bytes, and where each text's begin.

    Zero bytes come before each text too, so that no filter reaches from one text into the next.
    """
    counts = (np.diff(at) + WIDTH - 1) // HALF_CHUNK + 1
    first = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros(first[-1] * HALF_CHUNK + WIDTH, np.uint8)
    shift = np.repeat(first[:-1] * HALF_CHUNK + WIDTH - 1 - at[:-1], np.diff(at))
    out[np.arange(len(data)) + shift] = data
    return out, first


class Network:
    """Weights, forward pass and gradient."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = random.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
        self.shift = np.zeros(1, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.out, self.shift]

    def _pooled(self, data: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The largest response of each filter in each half chunk and, on request, its position."""
        n = (len(data) - WIDTH) // HALF_CHUNK
        best, place = np.empty((n, FILTERS), np.float32), np.empty((n, FILTERS), np.int64) if where else None
        for a in range(0, n, 512):
            b = min(n, a + 512)
            size = (b - a) * HALF_CHUNK
            response = np.take(self.filters[0], data[a * HALF_CHUNK: a * HALF_CHUNK + size], axis=0)
            for k in range(1, WIDTH):
                response += np.take(self.filters[k], data[a * HALF_CHUNK + k: a * HALF_CHUNK + k + size], axis=0)
            response = response.reshape(b - a, HALF_CHUNK, FILTERS)
            best[a:b] = response.max(axis=1)
            if where:
                place[a:b] = response.argmax(axis=1) + np.arange(a, b)[:, None] * HALF_CHUNK
        return best, place

    def _chunks(self, best: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Responses of whole chunks, and which half of each had the largest."""
        after = np.minimum(np.arange(len(best)) + 1, np.repeat(first[1:] - 1, np.diff(first)))
        source = np.where(best[after] > best, after[:, None], np.arange(len(best))[:, None])
        return np.maximum(np.take_along_axis(best, source, axis=0) + self.bias, 0), source

    def predict(self, column: pa.Array) -> np.ndarray:
        data, first = _halves(*text_bytes(column))
        chunks, _ = self._chunks(self._pooled(data)[0], first)
        return self._probability(chunks, first)[0]

    def _probability(self, chunks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = np.add.reduceat(chunks, first[:-1]) / np.diff(first)[:, None]
        features = np.hstack((np.maximum.reduceat(chunks, first[:-1]), mean))
        return 1 / (1 + np.exp(-np.clip(features @ self.out + self.shift, -30, 30))), features

    def gradient(self, column: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log loss; each pooled response passes it to one position only."""
        data, first = _halves(*text_bytes(column))
        best, place = self._pooled(data, where=True)
        chunks, source = self._chunks(best, first)
        probability, features = self._probability(chunks, first)
        error = ((probability - labels) / len(labels)).astype(np.float32)
        text = np.repeat(np.arange(len(labels)), np.diff(first))
        to_chunks = (error / np.diff(first))[text][:, None] * self.out[FILTERS:]
        strongest = chunks == features[text, :FILTERS]
        ties = np.add.reduceat(strongest, first[:-1])[text]
        to_chunks = (to_chunks + strongest / ties * error[text][:, None] * self.out[:FILTERS]) * (chunks > 0)
        filters = np.zeros_like(self.filters)
        position = np.take_along_axis(place, source, axis=0)
        for k in range(WIDTH):
            np.add.at(filters[k], (data[position + k], np.arange(FILTERS)[None, :]), to_chunks)
        return [filters, to_chunks.sum(axis=0), features.T @ error, error.sum(keepdims=True)]


def train(texts: list[str], labels: list[int], seed: int = 5) -> Network:
    """Fit the network to labelled texts with Adam."""
    network, random = Network(seed), np.random.default_rng(seed)
    share = np.clip(np.mean(labels), 0.01, 0.99) if labels else 0.5
    network.shift[:] = np.log(share / (1 - share))
    if len(set(labels)) < 2:
        network.out[:] = 0
        return network
    column, labels = pa.array(texts, pa.large_string()), np.array(labels, np.float32)
    steps = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    turn = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for a in range(0, len(order), BATCH_TEXTS):
            rows = order[a: a + BATCH_TEXTS]
            turn += 1
            for w, g, (m, v) in zip(network.weights(), network.gradient(column.take(pa.array(rows)), labels[rows]), steps):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    return network


def train_on_sample(docs: DataFrame, labels: DataFrame, label: str) -> Network:
    """Fit to at most ``SAMPLE_TEXTS`` labelled texts, chosen by a hash of their ``doc_id``.

    The sample's ids are picked from the labels first, so only its texts reach the driver. They are whole
    texts of any length, and end with the one that fills ``SAMPLE_BYTES``.
    """
    picked = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    before = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.select("doc_id", F.octet_length("text").alias("size")).join(F.broadcast(picked), "doc_id") \
        .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))) \
        .where(F.col("before") < SAMPLE_BYTES).select("doc_id", "label").distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(sizes), "doc_id").where("text IS NOT NULL") \
        .orderBy("doc_id", "text").select("text", "label").collect()
    return train([r.text for r in rows], [r.label for r in rows])


def score_texts(docs: DataFrame, network: Network, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of label 1."""
    return map_texts(docs, lambda column: {"score": pa.array(network.predict(column).astype(float))}, "score double", keep=keep)
