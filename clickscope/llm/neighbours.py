"""Approximate nearest neighbours by counting collisions on single projections.

The index is a number of sorted arrays, each holding all vectors' projections on
one random direction. A query opens a window around its own projection in every
array. Widening all windows by one factor (virtual rehashing) is the same as
hashing anew for a larger radius, so one index serves every radius. A vector that
lies in at least ``COLLISIONS`` windows is verified with its exact cosine. The
search ends when enough verified vectors lie within the current radius; at the
largest radius the windows hold everything.

Vectors and queries are cut into blocks, and each pair of blocks is a unit of
work with an index of its own; the best of all blocks are the result. Nothing is
left out of the index. With unit vectors, the nearest in distance have the
largest cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, whole_cells

NEIGHBOURS = 5
QUERY_STEP = 50
DIRECTIONS = 48
# A vector at the current radius lies in a window with probability 0.68, so in 33 of 48; 25 are asked for.
COLLISIONS = 25
FIRST_RADIUS = 0.25
GROWTH = 1.3
VECTOR_BLOCK = 8192
QUERY_BLOCK = 4096


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        self.vectors, self.ids = vectors, ids
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.unit = (vectors / self.norms[:, None]).astype(np.float32)
        self.directions = np.random.default_rng(3).normal(size=(vectors.shape[1], DIRECTIONS))
        projected = (vectors / self.norms[:, None] @ self.directions).T
        order = np.argsort(projected, axis=1)
        # All sorted arrays in one, each moved beyond the one before, so that one search serves them all. Projections
        # of unit vectors stay far below a quarter of the distance.
        self.apart = np.arange(DIRECTIONS) * 1000.0
        self.sorted = (np.take_along_axis(projected, order, axis=1) + self.apart[:, None]).ravel()
        self.order = order.ravel()

    def nearest(self, query: np.ndarray, query_id: int, k: int) -> list[tuple[float, int]]:
        """The (score, id) of the ``k`` nearest found, ties to smaller ids."""
        norm = math.sqrt(float((query * query).sum()))
        centre = query / norm @ self.directions + self.apart
        n = len(self.ids)
        counts = np.zeros(n, np.int64)
        low = high = np.searchsorted(self.sorted, centre)
        rough = np.full(n, -np.inf, np.float32)
        direction = (query / norm).astype(np.float32)
        open_ = self.ids != query_id
        wanted = min(k, int(open_.sum()))
        radius = FIRST_RADIUS
        while wanted:
            everything = radius > 2
            reach = 250 if everything else radius
            wider_low = np.searchsorted(self.sorted, centre - reach)
            wider_high = np.searchsorted(self.sorted, centre + reach, "right")
            windows = zip(wider_low.tolist(), low.tolist(), high.tolist(), wider_high.tolist())
            new = [part for a, b, c, d in windows for part in (self.order[a:b], self.order[c:d])]
            counts += np.bincount(np.concatenate(new), minlength=n)
            low, high = wider_low, wider_high
            at = np.flatnonzero(open_ & (counts >= COLLISIONS))
            rough[at] = self.unit[at] @ direction
            open_[at] = False
            # On the unit sphere, a distance of r is a cosine of 1 - r * r / 2.
            if everything or np.count_nonzero(rough >= 1 - radius * radius / 2) >= wanted:
                break
            radius *= GROWTH
        if not wanted:
            return []
        # Single precision finds the vectors in question; their scores are exact.
        found = np.flatnonzero(rough >= np.partition(rough, n - wanted)[n - wanted] - 1e-5)
        scores = (self.vectors[found] * query).sum(axis=1) / (self.norms[found] * norm)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return list(zip(scores[best].tolist(), self.ids[found[best]].tolist()))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be compared.

    Null, empty and zero vectors, those that hold a null or a value that isn't
    finite, and rows without id are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each query, its ``k`` nearest vectors found: ``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine).

    Both tables have ``vec_id`` and ``embedding``. A vector with the query's id
    is no candidate; repeated ids count once; vectors are compared with those of
    their own length.
    """
    vectors, queries = usable(vectors), usable(queries)
    blocks = max(1, math.ceil(vectors.count() / VECTOR_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def in_cells(rows: DataFrame, own: int, others: int, asks: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        cell = F.xxhash64(F.size("embedding"), *(("other", "own") if asks else ("own", "other")))
        return rows.withColumn("own", block.cast("int")).withColumn("other", other).select(
            cell.alias("cell"), F.lit(asks).alias("asks"), "vec_id", "embedding")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cells = table.column("cell").to_numpy()
            bounds = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            for start, end in zip(bounds, bounds[1:]):
                part = table.slice(start, end - start).combine_chunks()
                asks, ids = part.column("asks").to_numpy(), part.column("vec_id").to_numpy()
                values = part.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                _, once = np.unique(np.column_stack([asks, ids]), axis=0, return_index=True)
                asking, held = once[asks[once]], once[~asks[once]]
                if not len(asking) or not len(held):
                    continue
                index = CollisionIndex(values[held], ids[held])
                rows = [(int(ids[q]), i, score) for q in asking for score, i in index.nearest(values[q], ids[q], k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64()))] if rows
                    else [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())],
                    ["query_id", "vec_id", "score"])

    cells = in_cells(vectors, blocks, query_blocks, False).unionAll(in_cells(queries, query_blocks, blocks, True))
    found = cells.repartition("cell").sortWithinPartitions("cell", "asks", "vec_id", "embedding").mapInArrow(
        searched, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest neighbours of every vector whose id is divisible by QUERY_STEP, among all vectors."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
