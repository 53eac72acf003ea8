"""Compress vectors to one small code a part, with pivots that save distance computations.

Vectors become integers and are cut into equal parts. Every part position has a
codebook of a few entries, moved in rounds towards the parts nearest to them; a
vector's code is the number of the nearest entry for each of its parts.

The distances from each part to a few fixed pivots are computed once and stored with
the vectors. In each round, the pivots' distances to the moved entries give a lower
bound for every part and entry: a part can't be nearer to an entry than the two
differ in their distance to a pivot. Entries are tried in the order of their bounds,
and those whose bound exceeds the best distance so far are never computed. All
distances that decide are exact integers, so the result doesn't depend on how rows
are spread over tasks.

A round sends its totals to the driver, one number for each entry and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import staged
from .common import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4
SCALE = 4096
# Integers up to this size keep squared distances and totals within 64 bits.
LARGEST = 1 << 27
# Stored distances have single precision; bounds are lowered by more than its error.
SLACK = 1e-6


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part to the entry in its row; exact."""
    apart = parts - entries
    return np.einsum("ij,ij->i", apart, apart)


def distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every part to every point."""
    return np.stack([np.sqrt(squared(parts, point[None].astype(np.int64))) for point in points], axis=1)


def choose_pivots(entries: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` entries that lie far from each other."""
    chosen = [0]
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, ties to the lower number, and its squared distance."""
    between = distances(pivots, entries)
    bounds = np.zeros((len(parts), len(entries)))
    for own, other in zip(to_pivots.T[:, :, None], between[:, None]):
        np.maximum(bounds, np.abs(own - other) - SLACK * (own + other), out=bounds)
    order = np.argsort(bounds, axis=1, kind="stable")
    best = order[:, 0].copy()
    least = squared(parts, entries[best])
    rows = np.arange(len(parts))
    for entry in order.T[1:]:
        # Bounds only grow along the order, so a part that is done stays done.
        rows = rows[bounds[rows, entry[rows]] ** 2 <= least[rows]]
        if not len(rows):
            break
        tried = entry[rows]
        found = squared(parts[rows], entries[tried])
        better = (found < least[rows]) | ((found == least[rows]) & (tried < best[rows]))
        best[rows[better]], least[rows[better]] = tried[better], found[better]
    return best, least


def _matrix(batch: pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(batch), PARTS, -1)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``numbers`` (integers) of the vectors that hold only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    numbers = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE).cast("long"))
    return vectors.filter(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long"), "label", numbers.alias("numbers"))


def fit(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Fit the codebooks of a table from ``whole_vectors``.

    Returns the stored vectors with their pivot distances, the pivots and the
    codebooks, both of shape (parts, entries, components). Codebooks start as the
    parts of the vectors with the smallest ids. All vectors must have the length of
    the first, a multiple of PARTS.
    """
    first = vectors.orderBy("vec_id", "numbers").limit(ENTRIES).collect()
    if not first:
        return vectors, np.zeros(0), np.zeros(0)
    books = np.array([row.numbers for row in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)
    pivots = np.stack([choose_pivots(book, PIVOTS) for book in books])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _matrix(batch, "numbers", np.int64)
            if parts.size and np.abs(parts).max() > LARGEST:
                raise ValueError(f"a vector holds a component beyond {LARGEST // SCALE}")
            to_pivots = np.stack([distances(parts[:, p], pivots[p]) for p in range(PARTS)], axis=1).astype(np.float32)
            flat = to_pivots.reshape(len(parts), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("numbers").cast(pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(np.arange(0, flat.size + 1, max(1, flat.shape[1]), np.int32), flat.ravel())],
                ["vec_id", "label", "numbers", "to_pivots"])

    label = vectors.schema["label"].dataType.simpleString()
    stored = staged(vectors.mapInArrow(
        measured, f"vec_id long, label {label}, numbers array<int>, to_pivots array<float>"), "vectors")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each entry its parts' components added up, and behind them their number.
        added = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            parts, to_pivots = _matrix(batch, "numbers", np.int64), _matrix(batch, "to_pivots", np.float64)
            for p in range(PARTS):
                best, _ = nearest(parts[:, p], to_pivots[:, p], pivots[p], books[p])
                np.add.at(added[p], best, np.pad(parts[:, p], ((0, 0), (0, 1)), constant_values=1))
        at = np.flatnonzero(added)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(added.ravel()[at])], ["at", "total"])

    for _ in range(rounds):
        found = stored.select("numbers", "to_pivots").mapInArrow(totals, "at long, total long")
        added = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for row in found.groupBy("at").agg(F.sum("total").alias("total")).collect():
            added.ravel()[row["at"]] = row.total
        used = added[..., -1:] > 0
        books = np.where(used, added[..., :-1] // np.maximum(added[..., -1:], 1), books)
    return stored, pivots, books


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code every vector: ``vec_id``, ``label``, ``code`` and ``error``, and the codebooks.

    ``code`` has two hex digits a part, ``error`` is the squared distance between the
    vector and its code's entries. Vectors that are null or hold a null or a value
    that isn't finite are left out. With fewer vectors than ENTRIES, codebooks are as
    short. Repeated ids are coded row by row.
    """
    stored, pivots, books = fit(whole_vectors(vectors), rounds)
    label = stored.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, code string, error long"

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, to_pivots = _matrix(batch, "numbers", np.int64), _matrix(batch, "to_pivots", np.float64)
            found = [nearest(parts[:, p], to_pivots[:, p], pivots[p], books[p]) for p in range(PARTS)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(sum(least for _, least in found))], ["vec_id", "label", "code", "error"])

    if not books.size:
        return vectors.sparkSession.createDataFrame([], schema), books
    return stored.mapInArrow(coded, schema), books


def vector_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's code and error, its label's total error, and a hash of the codebooks."""
    coded, books = compress(read_table(spark, base_dir, "embeddings"))
    coded = staged(coded, "vector-codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
