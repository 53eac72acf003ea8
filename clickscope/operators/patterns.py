"""Patterns that many sessions share: products paid for together, and paths through the site."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import staged
from ..functions import text, times

MIN_SESSIONS = 5
MIN_PER_MILLE = 5  # of all sessions that could hold the pattern


def fewest(sessions: int) -> int:
    """How many of so many sessions a pattern needs, at least."""
    return max(MIN_SESSIONS, -(-sessions * MIN_PER_MILLE // 1000))


def bought_together(actions: DataFrame) -> DataFrame:
    """Sets of two or more products that sessions often pay for together.

    Returns products (ascending), baskets (sessions that paid for all of them) and
    lift: the set's share of all baskets over the product of its members' own shares.
    Rows without a session are left out, and so are list members that aren't whole numbers.
    """
    paid = actions.where(~text.is_empty("session_id") & F.col("pay_product_ids").isNotNull()).select(
        "session_id", F.explode(text.whole_numbers("pay_product_ids")).alias("product"))
    baskets = staged(paid.groupBy("session_id").agg(F.collect_set("product").alias("items")).select("items"), "baskets")
    n = baskets.count()
    if not n:
        return baskets.sparkSession.createDataFrame([], "products array<bigint>, baskets bigint, lift double")
    # Half a basket less, so that rounding can't move the limit.
    found = FPGrowth(itemsCol="items", minSupport=(fewest(n) - 0.5) / n).fit(baskets).freqItemsets
    sets = staged(found.select(F.sort_array("items").alias("products"), F.col("freq").alias("baskets")), "product-sets")
    # Few: a basket of k products supports k of them, and each needs its part of all baskets.
    single = sets.where(F.size("products") == 1).select(
        F.col("products")[0].alias("product"), (F.col("baskets") / n).alias("share"))
    members = sets.where(F.size("products") > 1).select("products", "baskets", F.explode("products").alias("product"))
    shares = members.join(single, "product").groupBy("products", "baskets").agg(F.sort_array(F.collect_list("share")).alias("shares"))
    apart = F.aggregate("shares", F.lit(1.0), lambda total, share: total * share)
    return shares.select("products", "baskets", (F.col("baskets") / n / apart).alias("lift"))


def page_steps(actions: DataFrame) -> DataFrame:
    """The pages of each session in order: session_id, step, page_id and next_page_id (null at the last step).

    Actions of one time stand by page; neighbours on the same page are one step, which
    also takes care of repeated rows.
    """
    seen = actions.where(~text.is_empty("session_id") & F.col("page_id").isNotNull()).select(
        "session_id", "page_id", times.epoch_seconds("action_time").alias("t")).where("t IS NOT NULL")
    in_order = Window.partitionBy("session_id").orderBy("t", "page_id")
    moved = ~F.col("page_id").eqNullSafe(F.lag("page_id").over(in_order))
    steps = seen.withColumn("moved", moved).withColumn("step", F.sum(F.col("moved").cast("int")).over(in_order))
    return steps.where("moved").select(
        "session_id", "step", "page_id", F.lead("page_id").over(in_order).alias("next_page_id"))


def common_paths(actions: DataFrame) -> DataFrame:
    """Paths of two or more steps that many sessions take without a detour: pages and sessions.

    Paths grow by a step a round. Both parts of a common path, without its last and
    without its first step, are common as well; so a round looks only at places where
    two common paths overlap, and the table shrinks from round to round.

    A common path also stands in at least as many places as sessions. Places are counted
    without session ids, so only paths with enough of them have their sessions counted.
    """
    pair = F.when(F.col("next_page_id").isNotNull(), F.array("page_id", "next_page_id"))
    paths = staged(page_steps(actions).select("session_id", "step", pair.alias("pages")), "paths")
    least = fewest(paths.where("step = 1").count())  # a session of one step has a row without pages
    common: list[DataFrame] = []
    following = Window.partitionBy("session_id").orderBy("step")
    while True:
        places = paths.where("pages IS NOT NULL").groupBy("pages").agg(F.count("*").alias("places"))
        frequent = staged(places.where(F.col("places") >= least).select("pages"), "frequent-paths")
        counts = paths.join(frequent, "pages", "left_semi").select("session_id", "pages").distinct().groupBy("pages").agg(
            F.count("*").alias("sessions"))
        often = staged(counts.where(F.col("sessions") >= least), "common-paths")
        if often.isEmpty():
            break
        common.append(often)
        steps = paths.join(often.select("pages"), "pages", "left_semi")
        overlapping = F.when(F.lead("step").over(following) == F.col("step") + 1, F.lead("pages").over(following))
        longer = steps.withColumn("next", overlapping).where("next IS NOT NULL").select(
            "session_id", "step", F.concat("pages", F.slice("next", -1, 1)).alias("pages"))
        paths = staged(longer, "paths")
    empty = actions.sparkSession.createDataFrame([], "pages array<bigint>, sessions bigint")
    return reduce(DataFrame.unionAll, common, empty)
