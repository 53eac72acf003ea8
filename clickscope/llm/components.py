"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import staged
from .common import join_summary


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the least node among a and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return join_summary(edges, least, "a").select("a", "b", F.least("a", "least").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """Give every node with an edge its component: columns ``node`` and ``root``, the component's least node.

    ``edges`` has the long columns ``node`` and ``root``, in either direction.
    Each round links larger neighbours, then smaller ones, to the least node
    around; the number of rounds grows with the logarithm of a component's size.
    """
    pairs = edges.filter("node <> root").select(F.greatest("node", "root").alias("a"), F.least("node", "root").alias("b"))
    pairs = staged(pairs.distinct(), "edges")
    before = None
    while True:
        both = pairs.select("a", "b").unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        linked = _with_least(large)
        small = linked.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            linked.select("a", F.col("least").alias("b")))
        pairs = staged(small.distinct(), "edges")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
        before = state
