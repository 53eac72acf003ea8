"""What users do over time: visits, retention, profiles, and the clicks that follow searches.

One account can hold a large part of the log. So rows are first reduced to what a user
can have only a bounded number of (slots of time, days, weeks), and only that is put
in order per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import text, times
from . import reports

VISIT_GAP_SECONDS = 30 * 60


def whole_row(columns: list[str] = schemas.ACTION_COLUMNS) -> Column:
    """A 64-bit hash of all columns, which tells repeated rows from different ones.

    Spark's hash passes over nulls, so the hash also covers which columns are null.
    Together with the columns that a report needs, it replaces the wide row in a distinct.
    """
    return F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]))


def did(step: str) -> Column:
    """Whether an action is a ``click``, an ``order`` or a ``pay``."""
    ids = ("click_category_id", "click_product_id") if step == "click" else (f"{step}_category_ids", f"{step}_product_ids")
    return F.col(ids[0]).isNotNull() | F.col(ids[1]).isNotNull()


def visits(actions: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Cut each user's activity where more than ``gap_seconds`` lie between two actions.

    Returns user_id, visit_start, visit_end, actions, entry_page_id and exit_page_id.
    Rows without user or valid time are left out; repeated rows count once.

    Actions in one slot as long as the gap always belong together. Visits are
    therefore put together from slots, of which the busiest user has no more than others.
    """
    rows = actions.where("user_id IS NOT NULL").select(
        "user_id", times.epoch_seconds("action_time").alias("t"), "page_id", whole_row().alias("row")).where(
        "t IS NOT NULL").distinct()
    page = F.when(F.col("page_id").isNotNull(), F.struct("t", "page_id"))
    slots = rows.groupBy("user_id", F.floor(F.col("t") / gap_seconds).alias("slot")).agg(
        F.count("*").alias("n"), F.min("t").alias("first"), F.max("t").alias("last"),
        F.min(page).alias("entry"), F.max(page).alias("exit"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_seconds, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    return numbered.groupBy("user_id", "visit").agg(
        F.timestamp_seconds(F.min("first")).alias("visit_start"), F.timestamp_seconds(F.max("last")).alias("visit_end"),
        F.sum("n").alias("actions"), F.min("entry")["page_id"].alias("entry_page_id"),
        F.max("exit")["page_id"].alias("exit_page_id")).drop("visit")


def weekly_retention(actions: DataFrame) -> DataFrame:
    """How many users first seen in a week came back in each later one.

    Returns first_week (its Monday), weeks_later, users, cohort_users and retention.
    Weeks are those of valid action times, in UTC. After the first shuffle a user is
    one row with the weeks they were active in.
    """
    # 1970-01-01 was a Thursday, three days into its week.
    week = F.floor((F.floor(times.epoch_seconds("action_time") / 86400) + 3) / 7)
    seen = actions.where("user_id IS NOT NULL").select("user_id", week.alias("week")).where("week IS NOT NULL")
    users = seen.groupBy("user_id").agg(F.collect_set("week").alias("weeks")).select(
        F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
    counts = users.groupBy("first", (F.col("week") - F.col("first")).cast("int").alias("weeks_later")).agg(
        F.count("*").alias("users"))
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("first"))
    return counts.select(
        F.date_from_unix_date((F.col("first") * 7 - 3).cast("int")).alias("first_week"), "weeks_later", "users",
        cohort.alias("cohort_users"), (F.col("users") / cohort).alias("retention"))


def activity_profile(users: DataFrame, actions: DataFrame, ingested: DataFrame) -> DataFrame:
    """One row per registered user: sessions, active_days, last_active, clicks, orders, payments,
    favourite_category_id and ad_clicks.

    ``ingested`` has typed ad-click records. Repeated rows and replayed ad clicks count
    once. The favourite is the category with the most click rows, the lowest if several tie.

    Repeated rows can't change a user's sessions and days, which are reduced before they are
    shuffled. Only clicks, orders and payments are told apart row by row, without their session ids.
    """
    known = actions.where("user_id IS NOT NULL")
    seen = known.select(
        "user_id", F.nullif("session_id", F.lit("")).alias("session_id"), times.epoch_seconds("action_time").alias("t"))
    visited = seen.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct(F.floor(F.col("t") / 86400)).alias("active_days"),
        F.timestamp_seconds(F.max("t")).alias("last_active"))
    steps = {"clicks": did("click"), "orders": did("order"), "payments": did("pay")}
    rows = known.where(did("click") | did("order") | did("pay")).select(
        "user_id", "click_category_id", *[flag.cast("int").alias(name) for name, flag in steps.items()],
        whole_row().alias("row")).distinct()
    per_category = rows.groupBy("user_id", "click_category_id").agg(*[F.sum(name).alias(name) for name in steps])
    rank = F.when(F.col("click_category_id").isNotNull(), F.struct("clicks", -F.col("click_category_id")))
    done = per_category.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in steps], F.max_by("click_category_id", rank).alias("favourite_category_id"))
    ads = reports.distinct_clicks(ingested).groupBy("user_id").agg(F.count("*").alias("ad_clicks"))
    joined = users.select("user_id").join(visited, "user_id", "left").join(done, "user_id", "left").join(
        ads, "user_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.select("user_id", count("sessions"), count("active_days"), "last_active", *map(count, steps),
                         "favourite_category_id", count("ad_clicks"))


def clicks_after_searches(actions: DataFrame) -> DataFrame:
    """For each search term and product, the clicks made while the term was the session's latest search.

    Returns term, product_id, clicks and sessions. A click belongs to the latest search
    at or before its time; of several at that time, to the first term in code point
    order. Blank searches change nothing. Rows without session or valid time are left
    out; repeated rows count once.

    Searches and clicks are put in order together, so no search is paired with a click
    that it doesn't own.
    """
    rows = actions.where(~text.is_empty("session_id") & F.expr("search_keyword IS NOT NULL OR click_product_id IS NOT NULL"))
    rows = rows.select(
        "session_id", times.epoch_seconds("action_time").alias("t"), "search_keyword", "click_product_id",
        whole_row().alias("row")).where("t IS NOT NULL").distinct()
    term = F.nullif(reports.search_term(F.col("search_keyword")), F.lit(""))
    events = rows.select("session_id", "t", "click_product_id", term.alias("term"))
    at_once = Window.partitionBy("session_id", "t")
    so_far = Window.partitionBy("session_id").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    owned = events.withColumn("term", F.min("term").over(at_once)).withColumn(
        "term", F.last("term", ignorenulls=True).over(so_far)).where("term IS NOT NULL AND click_product_id IS NOT NULL")
    per_session = owned.groupBy("term", "click_product_id", "session_id").agg(F.count("*").alias("clicks"))
    return per_session.groupBy("term", F.col("click_product_id").alias("product_id")).agg(
        F.sum("clicks").alias("clicks"), F.count("*").alias("sessions"))
