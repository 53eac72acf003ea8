"""Mix sources to target weights along a curriculum that changes over training.

Every source has a total demand in words (its target) and a weight that drifts
linearly while training runs. The source's documents stand in a fixed shuffled
order; each stands at the number of words before it. Training reaches a document
when the integral of the source's weight equals the words before it, so its
position is that integral inverted. Sorting all documents by position gives the
training order.

A source's order is a hash of the document, cut into hash ranges that hold about
``BUCKET_ROWS`` documents each: words before a document are the totals of earlier
ranges plus a running sum in its own, so no source is ever sorted in one task. Only
DataFrame functions run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, words_of

WEIGHTS = (3, 1, 2)
# How far a source's weight moves over the run: +0.5 grows from half to one and
# a half times its mean, -0.5 shrinks likewise. Between -1 and 1, exclusive.
DRIFTS = (-0.5, 0.0, 0.5)
DEMAND = 1.5
MAX_REPEATS = 2
BUCKET_ROWS = 20_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, demand: float = DEMAND,
                   max_repeats: int = MAX_REPEATS, drifts=DRIFTS) -> DataFrame:
    """Give each source its target in words.

    ``sizes`` has ``source`` and ``source_size``, one row a source. Sources in
    code point order, null last, take ``weights`` in turn and share ``demand``
    times all words by weight. None gets more than ``max_repeats`` times its own
    words; what it can't take goes to the others by weight. Every source's share
    is then ``least(limit, level * weight)`` for one common level, found by
    walking the sources in the order in which they reach their limits.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (turn % len(values) + 1).cast("int"))
    weighed = sizes.select(
        "source", "source_size", pick([float(w) for w in weights]).alias("weight"), pick(drifts).alias("drift"),
        (F.col("source_size") * float(max_repeats)).alias("limit"),
        (F.sum("source_size").over(everything) * float(demand)).alias("wanted"),
    )
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighed.withColumn("level", level)
    # The first source in this order that stays below its limit sets the level; with none, all are at theirs.
    common = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), F.col("level")))).over(everything)["level"]
    return levels.select(
        "source", "source_size", "drift",
        F.coalesce(F.least("limit", common * F.col("weight")), F.col("limit")).alias("target"),
    )


def position(share: Column, drift: Column) -> Column:
    """The time in [0, 1] by which a source with this drift has supplied ``share`` of its words.

    Its weight at time t is its mean times 1 + drift * (2t - 1), whose integral
    is t + drift * (t * t - t).
    """
    rest = 1 - drift
    return 2 * share / (rest + F.sqrt(rest * rest + 4 * drift * share))


def planned(docs: DataFrame, columns: list[str] | None = None, **options) -> DataFrame:
    """Every document with its part in the mix.

    Returns ``doc`` (a struct of ``columns``, by default all of them), ``size`` (words),
    ``source_size``, ``target``, and ``positions``: the document's places in
    training, none, one or more. Null texts and texts without words have size 0
    and are never taken. Equal rows are taken one by one; reruns agree.
    """
    buckets = max(1, math.ceil(docs.count() / BUCKET_ROWS))
    order = F.xxhash64("doc_id", "text")
    # The upper half of the hash, scaled to the number of buckets. A text is measured here and not carried on
    # unless it is among the columns.
    bucket = F.floor(F.shiftrightunsigned(order, 32) * buckets / 2.0**32).cast("int")
    base = docs.select(
        F.struct(*(columns or ["*"])).alias("doc"), "source", F.size(words_of(F.col("text"))).cast("long").alias("size"),
        order.alias("order"), bucket.alias("bucket"))
    totals = base.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), **options)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = totals.withColumn("words_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    ranges = ranges.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source")).select(
        F.col("b.source").alias("bucket_source"), F.col("bucket").alias("bucket_no"), "words_before", "source_size",
        "target", "drift")
    in_bucket = Window.partitionBy("source", "bucket").orderBy("order", "doc.doc_id")
    placed = base.withColumn(
        "inside", F.coalesce(F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).join(ranges, F.expr("source <=> bucket_source AND bucket = bucket_no"))
    # A source is read from its start again when its target exceeds its size. A
    # document is taken whenever the middle of its words lies before the target.
    middle = lambda turn: F.col("words_before") + F.col("inside") + F.col("size") / 2 + turn * F.col("source_size")
    turns = F.sequence(F.lit(0), F.lit(options.get("max_repeats", MAX_REPEATS) - 1))
    taken = F.filter(F.transform(turns, middle), lambda at: (F.col("size") > 0) & (at <= F.col("target")))
    return placed.select(
        "doc", "size", "source_size", "target",
        F.transform(taken, lambda at: position(at / F.col("target"), F.col("drift"))).alias("positions"),
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The training mix: a row for each time a document is taken, in training order; columns as in ``docs``."""
    taken = planned(docs, **options).select("doc", F.explode("positions").alias("position"))
    return taken.orderBy("position", "doc.doc_id").select("doc.*")


def mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its size, its source's size and target, the words taken from it and its first position."""
    return planned(read_table(spark, base_dir, "documents"), ["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"),
        F.get("positions", F.lit(0)).alias("position"),
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")
