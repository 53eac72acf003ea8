"""How visitors move between pages, and which pages matter for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import text, times

DAMPING = 0.85
TOLERANCE = 1e-6


def transitions(actions: DataFrame) -> DataFrame:
    """How often sessions go from one page to another: from_page_id, to_page_id and transitions.

    A session's rows with a page and a valid time stand in order of time, then page; each
    two neighbours on different pages are a transition.
    """
    seen = actions.where(~text.is_empty("session_id") & F.col("page_id").isNotNull()).select(
        "session_id", "page_id", times.epoch_seconds("action_time").alias("t")).where("t IS NOT NULL")
    before = F.lag("page_id").over(Window.partitionBy("session_id").orderBy("t", "page_id"))
    return seen.select(before.alias("from_page_id"), F.col("page_id").alias("to_page_id")).where(
        "from_page_id <> to_page_id").groupBy("from_page_id", "to_page_id").agg(F.count("*").alias("transitions"))


def importance(moves: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Rank pages by where a visitor ends up who keeps following the others: page_id and importance.

    ``moves`` has from_page_id, to_page_id and transitions. The visitor takes a page's
    transitions in proportion to their number. With probability 1 - ``damping``, and always
    from a page that leads nowhere, they go to any page at random. The shares of all pages
    add up to 1. Steps are repeated until one moves less than ``tolerance`` of the visitors.
    """
    total = moves.groupBy("from_page_id").agg(F.sum("transitions").alias("total"))
    links = config.staged(moves.join(total, "from_page_id").select(
        "from_page_id", "to_page_id", (F.col("transitions") / F.col("total")).alias("share")), "page-links")
    pages = links.select(F.col("from_page_id").alias("page_id"), F.lit(True).alias("leads_on")).unionAll(
        links.select("to_page_id", F.lit(False))).groupBy("page_id").agg(F.max("leads_on").alias("leads_on"))
    pages = config.staged(pages, "pages")
    n = pages.count()
    ranks = pages.withColumn("importance", F.lit(1 / max(n, 1)))
    stuck = F.coalesce(F.sum(F.when(~F.col("leads_on"), F.col("importance"))), F.lit(0.0)).alias("stuck")
    lost = ranks.agg(stuck).first().stuck
    moved = 1.0 if n else 0.0
    while moved >= tolerance:
        arriving = links.join(ranks, F.col("from_page_id") == F.col("page_id")).groupBy(
            F.col("to_page_id").alias("page_id")).agg(F.sum(F.col("share") * F.col("importance")).alias("arriving"))
        at_random = (1 - damping + damping * lost) / n
        after = ranks.withColumnRenamed("importance", "before").join(arriving, "page_id", "left").select(
            "page_id", "leads_on", "before", (F.coalesce("arriving", F.lit(0.0)) * damping + at_random).alias("importance"))
        after = config.staged(after, "page-ranks")
        lost, moved = after.agg(stuck, F.sum(F.abs(F.col("importance") - F.col("before"))) / 2).first()
        ranks = after.drop("before")
    return ranks.select("page_id", "importance")
