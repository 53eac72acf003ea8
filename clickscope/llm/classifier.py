"""Score text quality with random-indexing word vectors and a small neural network.

Every token owns a random index vector, derived from its hash. A token's word
vector is the sum of the index vectors of its neighbours in the training texts,
so tokens used alike get alike vectors. A document is the mean of its word
vectors. A two-layer network, trained with numpy, turns it into a probability;
one temperature, fitted on texts that the network has not seen, calibrates it.

Training uses a bounded number of labelled documents and reads them whole, one after
the other, in one task; only the model reaches the driver.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

SAMPLE = 8000  # labelled documents to train on, at most
BUCKETS = 1 << 15  # word vectors; rarer tokens may share one
DIMENSIONS = 96
REACH = 2  # neighbours on either side
STRETCH = 100_000  # tokens whose neighbours are added up at once
HIDDEN = 32
SEED = 11
THRESHOLD = 0.3
FOLDS = 5

TOKENS = regex.compile(r"\w+|[^\w\s]+|\n")
# The bucket that stands for "the same token again".
AGAIN = 0
CAPITALS = 1


class Tokens(dict):
    """Token to bucket, remembered per worker up to a bound."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        if len(token) > 1 and token.isupper():
            bucket = CAPITALS
        else:
            bucket = 2 + zlib.crc32(token.encode("utf-8", "replace")) % (BUCKETS - 2)
        self[token] = bucket
        return bucket

    def of(self, text: str | None) -> np.ndarray:
        """The text's buckets; a token that repeats the one before becomes AGAIN."""
        found = TOKENS.findall(text or "")
        at = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        at[1:][at[1:] == at[:-1]] = AGAIN
        return at


@dataclass
class QualityModel:
    """Word vectors and network weights; a few megabytes, sent to every task."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def pooled(self, buckets: np.ndarray) -> np.ndarray:
        if not len(buckets):
            return np.zeros(self.vectors.shape[1], np.float32)
        if len(buckets) > BUCKETS:
            return (np.bincount(buckets, minlength=BUCKETS).astype(np.float32) @ self.vectors) / len(buckets)
        return self.vectors[buckets].mean(axis=0)

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of good quality for each pooled vector."""
        return _sigmoid(_forward(self.layers, pooled)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, (hidden @ w2 + b2)[:, 0]


class WordVectors:
    """Random indexing over token buckets: each word's vector sums its neighbours' index vectors."""

    def __init__(self) -> None:
        random = np.random.default_rng(SEED)
        # Sparse ternary index vectors: about one in ten components is set.
        self.index = random.choice(np.array([-1, 0, 1], np.float32), (BUCKETS, DIMENSIONS), p=[0.05, 0.9, 0.05])
        self.sums = self.index.copy()  # a token never seen in training keeps its own index vector

    def read(self, text: np.ndarray) -> None:
        """Add the neighbours in one text."""
        for step in range(1, REACH + 1):
            for start in range(0, len(text) - step, STRETCH):
                left, right = text[: len(text) - step][start : start + STRETCH], text[step:][start : start + STRETCH]
                np.add.at(self.sums, left, self.index[right])
                np.add.at(self.sums, right, self.index[left])

    def at_unit_length(self) -> np.ndarray:
        return self.sums / np.maximum(np.linalg.norm(self.sums, axis=1, keepdims=True), 1e-6)


def train(labelled: Iterable[tuple[str | None, int]]) -> QualityModel:
    """Train on texts labelled 0 or 1. With no texts every score is 0.5.

    Texts are read once. Of each, only the number of times it uses each bucket is kept.
    """
    tokens, words, used, labels = Tokens(), WordVectors(), [], []
    for text, label in labelled:
        buckets = tokens.of(text)
        words.read(buckets)
        used.append(np.unique(buckets, return_counts=True))
        labels.append(label)
    model = QualityModel(words.at_unit_length(), [], 1.0)
    random = np.random.default_rng(SEED)
    layers = [random.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN**-0.5, (HIDDEN, 1)), np.zeros(1)]
    if not used:
        model.layers = [np.zeros_like(w) for w in layers]
        return model
    x = np.stack([times @ model.vectors[at] / max(1, times.sum()) for at, times in used])
    y = np.asarray(labels, np.float64)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / spread
    held = np.arange(len(x)) % 10 == 9  # for the temperature
    seen = np.flatnonzero(~held)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in layers]
    step = 0
    for _ in range(30):
        for part in np.array_split(random.permutation(seen), max(1, len(seen) // 128)):
            hidden, logits = _forward(layers, x[part])
            error = ((_sigmoid(logits) - y[part]) / len(part))[:, None]
            back = (error @ layers[2].T) * (hidden > 0)
            slopes = [x[part].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum(0)]
            step += 1
            for w, g, (m, v) in zip(layers, slopes, moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if held.any():
        logits = _forward(layers, x[held])[1]

        def loss(t: float) -> float:
            p = np.clip(_sigmoid(logits / t), 1e-9, 1 - 1e-9)
            return -(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p)).mean()

        model.temperature = min(np.geomspace(0.5, 8, 60), key=loss)
    # The scaling of the inputs goes into the first layer.
    layers[1] = layers[1] - (mean / spread) @ layers[0]
    layers[0] = layers[0] / spread[:, None]
    model.layers = [w.astype(np.float32) for w in layers]
    return model


def fold(doc_id: str = "doc_id"):
    """The fold of a document, 0 to FOLDS - 1; fold 0 is held out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Train on at most ``sample`` labelled documents outside fold 0, chosen by a hash of their ids."""
    chosen = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & (fold() != 0)).select(
        "doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = train(pair for batch in batches for pair in zip(*(batch.column(c).to_pylist() for c in ("text", "quality"))))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "text", "quality")
    found = texts.select("text", "quality").mapInArrow(trained, "model binary").first()
    return pickle.loads(found.model) if found else train([])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every document; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tokens = shared.value, Tokens()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            pooled = np.stack([model.pooled(tokens.of(text)) for text in texts]) if texts else np.zeros((0, DIMENSIONS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(pooled).astype(np.float64))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def quality_score_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and predicted label of every document, and whether it was held out of training."""
    docs = read_table(spark, base_dir, "documents")
    model = fit(docs, read_table(spark, base_dir, "labels"))
    return score(docs, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
