"""Reports on products, ads and searches over whole logs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text, times

CONVERSION_HOURS = 24


def product_conversion(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product, the distinct users who clicked, ordered and paid for it.

    ``catalog`` has product_id, product_name and product_status. Products found
    only in the log are reported too, with ``in_catalog`` false. Members of id
    lists that are no whole number are ignored, and so are users without id.
    """
    tagged = lambda ids, step: F.transform(ids, lambda m: F.struct(m.alias("product_id"), F.lit(step).alias("step")))
    steps = F.concat(tagged(F.array_compact(F.array("click_product_id")), "click"),
                     tagged(text.whole_numbers("order_product_ids"), "order"),
                     tagged(text.whole_numbers("pay_product_ids"), "pay"))
    per_user = actions.select("user_id", F.inline(steps)).groupBy("product_id", "user_id").agg(
        *[F.max(F.col("step") == step).alias(step) for step in ("click", "order", "pay")])
    counts = per_user.groupBy("product_id").agg(
        *[F.count_if(F.col(step) & F.col("user_id").isNotNull()).alias(f"{step}_users") for step in ("click", "order", "pay")])
    known = catalog.select("product_id", F.lit(True).alias("in_catalog"), "product_name", "product_status")
    return known.join(counts, "product_id", "full").select(
        "product_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "product_name", "product_status",
        *[F.coalesce(f"{step}_users", F.lit(0)).cast("bigint").alias(f"{step}_users") for step in ("click", "order", "pay")])


def utc_day(ts: Column) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / 86_400_000).cast("int"))


def distinct_clicks(ingested: DataFrame) -> DataFrame:
    """The valid clicks of typed ad-click records, each once however often it was delivered.

    A replay repeats all fields of a click under a later log offset.
    """
    return ingested.filter("is_valid").select("ts", "province", "city", "user_id", "ad_id").distinct()


def daily_clicks_by_area(ingested: DataFrame) -> DataFrame:
    """Clicks per UTC day, province, city and ad, from typed ad-click records; replays count once."""
    return distinct_clicks(ingested).groupBy(utc_day(F.col("ts")).alias("click_date"), "province", "city", "ad_id").agg(
        F.count("*").alias("clicks"))


def area_clicks_with_subtotals(ingested: DataFrame) -> DataFrame:
    """Clicks and different users per UTC day, province and city, with subtotals; replays count once.

    ``level`` tells what a row sums up: a ``city``, a ``province``, a ``day`` or ``all``.
    Columns that a subtotal spans are null. Clicks are reduced per user first, so each
    level is summed from users, not from clicks.
    """
    per_user = distinct_clicks(ingested).groupBy(
        utc_day(F.col("ts")).alias("click_date"), "province", "city", "user_id").agg(F.count("*").alias("n"))
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "city", 1, "province", 3, "day", 7, "all")]),
                         F.grouping_id().cast("int"))
    return per_user.rollup("click_date", "province", "city").agg(
        level.alias("level"), F.sum("n").alias("clicks"), F.count_distinct("user_id").alias("users"))


def ad_conversions(ingested: DataFrame, actions: DataFrame, hours: int = CONVERSION_HOURS) -> DataFrame:
    """Per ad, its clicks and how many the same user followed with a payment within ``hours``.

    A payment at the click's own time counts, one exactly ``hours`` later doesn't.
    Payments have whole seconds, so a click can stand at its next whole second.
    Clicks and payments are reduced to a user's different seconds before they are
    put in order: even a very busy user has no more of them than the log's span.
    """
    second = F.ceil(F.unix_millis("ts") / 1000).alias("t")
    clicks = distinct_clicks(ingested).groupBy("user_id", "ad_id", second).agg(F.count("*").alias("clicks"))
    paid = actions.where(
        F.col("user_id").isNotNull() & (F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull())
    ).select("user_id", times.epoch_seconds("action_time").alias("t")).where("t IS NOT NULL")
    seconds = clicks.select("user_id", "t", F.lit(False).alias("pays")).unionAll(
        paid.select("user_id", "t", F.lit(True))).groupBy("user_id", "t").agg(F.max("pays").alias("pays"))
    onward = Window.partitionBy("user_id").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    followed = seconds.withColumn("next_pay", F.min(F.when(F.col("pays"), F.col("t"))).over(onward)).where(
        F.col("next_pay") < F.col("t") + hours * 3600).select("user_id", "t", F.lit(True).alias("converted"))
    return clicks.join(followed, ["user_id", "t"], "left").groupBy("ad_id").agg(
        F.sum("clicks").alias("clicks"), F.sum(F.when(F.col("converted"), F.col("clicks")).otherwise(0)).alias("converted_clicks"))


def search_term(keyword: Column) -> Column:
    """A search keyword in one spelling: NFKC, lower case, single blanks, none at the ends.

    Spark has no function for Unicode normal forms, so this one runs in Python,
    a batch of values at a time.
    """
    @F.pandas_udf("string")
    def spelled(keywords: pd.Series) -> pd.Series:
        return keywords.map(lambda k: " ".join(unicodedata.normalize("NFKC", k).lower().split()), na_action="ignore")

    return spelled(keyword)


def search_terms(actions: DataFrame) -> DataFrame:
    """Per search term, the sessions that searched it and those that then clicked.

    A click counts when it is no earlier than one of the session's searches for the
    term. Returns term, sessions and click_sessions.
    """
    at = times.epoch_seconds("action_time")
    clicked = F.col("click_category_id").isNotNull() | F.col("click_product_id").isNotNull()
    parts = actions.where(~text.is_empty("session_id") & (F.col("search_keyword").isNotNull() | clicked)).groupBy(
        "session_id", "search_keyword").agg(F.min(at).alias("first_search"), F.max(F.when(clicked, at)).alias("last_click"))
    last = F.max("last_click").over(Window.partitionBy("session_id"))
    # Keywords are spelled alike after equal ones of a session have become one row.
    searches = parts.withColumn("last_click", last).where("search_keyword IS NOT NULL").select(
        "session_id", search_term(F.col("search_keyword")).alias("term"), "first_search", "last_click")
    per_term = searches.where("term <> ''").groupBy("session_id", "term").agg(
        F.min("first_search").alias("first_search"), F.max("last_click").alias("last_click"))
    return per_term.groupBy("term").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("last_click") >= F.col("first_search")).alias("click_sessions"))
