"""Ready-made reports on what users and sessions do over time, and the stores behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import activity, patterns
from ..sources import history
from ..streaming import billing, conversions
from . import common, stream_queries

# DuckDB: each different action row once, with its valid time in epoch seconds as t, as CTE `rows_`.
_ROWS_CTE_SQL = f"WITH rows_ AS (SELECT *, {common.VALID_EPOCH_SQL} AS t FROM (SELECT DISTINCT * FROM user_visit_action))"


def user_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits, cut where they were inactive for over half an hour."""
    return activity.visits(common.actions(spark, base_dir))


USER_VISITS_SQL = _ROWS_CTE_SQL + """,
begun AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800, true)::INTEGER AS begins
  FROM rows_ WHERE user_id IS NOT NULL AND t IS NOT NULL
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM begun)
SELECT user_id, make_timestamp(min(t) * 1000000) AS visit_start, make_timestamp(max(t) * 1000000) AS visit_end,
       count(*) AS actions, first(page_id ORDER BY t, page_id) FILTER (page_id IS NOT NULL) AS entry_page_id,
       last(page_id ORDER BY t, page_id) FILTER (page_id IS NOT NULL) AS exit_page_id
FROM numbered GROUP BY user_id, visit
"""


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users first seen in each week, and how many of them came back in each later week."""
    return activity.weekly_retention(common.actions(spark, base_dir))


USER_RETENTION_SQL = _ROWS_CTE_SQL + """,
weeks AS (
  SELECT DISTINCT user_id, date_trunc('week', make_timestamp(t * 1000000))::DATE AS week
  FROM rows_ WHERE user_id IS NOT NULL AND t IS NOT NULL
),
seen AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS first_week FROM weeks),
cohorts AS (SELECT first_week, count(DISTINCT user_id) AS cohort_users FROM seen GROUP BY ALL)
SELECT first_week, ((week - first_week) // 7)::INTEGER AS weeks_later, count(*) AS users, cohort_users,
       count(*) / cohort_users AS retention
FROM seen JOIN cohorts USING (first_week) GROUP BY first_week, week, cohort_users
"""


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how lately each registered user came, what they did and what they prefer."""
    return activity.activity_profile(
        common.users(spark, base_dir), common.actions(spark, base_dir), stream_queries.ingested_clicks(spark, base_dir))


USER_PROFILES_SQL = _ROWS_CTE_SQL + """,
clicked AS (SELECT user_id, click_category_id AS c, count(*) AS n FROM rows_ WHERE click_category_id IS NOT NULL GROUP BY ALL),
liked AS (SELECT user_id, first(c ORDER BY n DESC, c) AS favourite FROM clicked GROUP BY ALL),
totals AS (
  SELECT user_id, count(DISTINCT nullif(session_id, '')) AS sessions, count(DISTINCT t // 86400) AS active_days, max(t) AS t,
         count(*) FILTER (click_category_id IS NOT NULL OR click_product_id IS NOT NULL) AS clicks,
         count(*) FILTER (order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL) AS orders,
         count(*) FILTER (pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL) AS payments
  FROM rows_ GROUP BY ALL
),
ads AS (
  SELECT user_id, count(*) AS ad_clicks FROM (
    SELECT DISTINCT ts, province, city, user_id, ad_id FROM (""" + stream_queries.INGESTED_CLICKS_SQL + """) WHERE is_valid)
  GROUP BY ALL
)
SELECT u.user_id, coalesce(sessions, 0), coalesce(active_days, 0), make_timestamp(t * 1000000), coalesce(clicks, 0),
       coalesce(orders, 0), coalesce(payments, 0), favourite, coalesce(ad_clicks, 0)
FROM user_info u LEFT JOIN totals USING (user_id) LEFT JOIN liked USING (user_id) LEFT JOIN ads USING (user_id)
"""


def search_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products clicked while each search term was the session's latest search."""
    return activity.clicks_after_searches(common.actions(spark, base_dir))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of products that sessions often pay for together."""
    return patterns.bought_together(common.actions(spark, base_dir))


def common_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page paths of any length that many sessions follow."""
    return patterns.common_paths(common.actions(spark, base_dir))


def session_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the log date by date to a session history, then write the session table and read it back."""
    actions = common.actions(spark, base_dir)
    work = config.fresh_dir(spark, "session-history")
    for row in actions.select("date").distinct().orderBy("date").collect():  # one row a day
        history.add_session_day(actions, row.date, f"{work}/days")
    return config.staged(history.session_table(spark, f"{work}/days"), "session-table")


SESSION_HISTORY_SQL = _ROWS_CTE_SQL + """
SELECT session_id, CASE WHEN count(DISTINCT user_id) = 1 THEN max(user_id) END AS user_id, count(*) AS actions,
       count(search_keyword) AS searches,
       count(*) FILTER (click_category_id IS NOT NULL OR click_product_id IS NOT NULL) AS clicks,
       count(*) FILTER (order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL) AS orders,
       count(*) FILTER (pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL) AS payments,
       make_timestamp(min(t) * 1000000) AS start_time, make_timestamp(max(t) * 1000000) AS end_time, max(date) AS last_date
FROM rows_ WHERE session_id <> '' GROUP BY session_id
"""


def active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users, from summaries to which the last date's rows were added apart."""
    actions = common.actions(spark, base_dir)
    store = config.fresh_dir(spark, "active-users")
    last = actions.agg(F.max("date")).first()[0]
    history.add_active_users(actions.where(F.col("date") < last), store)
    history.add_active_users(actions.where(F.col("date") == last), store)
    return history.active_users(spark, store)


ACTIVE_USERS_SQL = _ROWS_CTE_SQL + """,
active AS (SELECT DISTINCT make_timestamp(t * 1000000)::DATE AS d, user_id FROM rows_ WHERE t IS NOT NULL AND user_id IS NOT NULL)
SELECT e.d AS activity_date, count(DISTINCT a.user_id) FILTER (a.d = e.d)::DOUBLE AS users_1d,
       count(DISTINCT a.user_id) FILTER (a.d > e.d - 7)::DOUBLE AS users_7d, count(DISTINCT a.user_id)::DOUBLE AS users_30d
FROM (SELECT DISTINCT d FROM active) e JOIN active a ON a.d BETWEEN e.d - 29 AND e.d GROUP BY e.d
"""


def billable_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ad clicks to bill, kept by a checkpointed stream over the ad-click log."""
    work = config.fresh_dir(spark, "billing")
    billing.billing_stream(
        spark, stream_queries.stream_source(base_dir, "ad_real_time_log"), f"{work}/clicks", f"{work}/checkpoint").awaitTermination()
    return billing.read_billable(spark, f"{work}/clicks")


BILLABLE_CLICKS_SQL = "WITH c AS (" + stream_queries.INGEST_STREAM_RUN_SQL + """)
SELECT DISTINCT click_time, province, city, user_id, ad_id FROM c
WHERE is_valid AND epoch_us(publish_time) - epoch_us(click_time) <= 86400000000
"""


def paid_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The billable ad clicks that a payment followed within a day, found by joining both logs as streams."""
    work = config.fresh_dir(spark, "conversions")
    billing.billing_stream(
        spark, stream_queries.stream_source(base_dir, "ad_real_time_log"), f"{work}/clicks", f"{work}/billing").awaitTermination()
    conversions.conversion_stream(
        spark, f"{work}/clicks", stream_queries.stream_source(base_dir, "user_visit_action"), f"{work}/paid",
        f"{work}/conversions").awaitTermination()
    return conversions.read_paid_clicks(spark, f"{work}/paid")


PAID_CLICKS_SQL = "WITH billable AS (" + BILLABLE_CLICKS_SQL + f"""),
pays AS (
  SELECT DISTINCT user_id, make_timestamp(({common.VALID_EPOCH_SQL}) * 1000000) AS paid_at FROM user_visit_action
  WHERE pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL
)
SELECT * FROM billable b WHERE EXISTS (
  SELECT 1 FROM pays p WHERE p.user_id = b.user_id AND paid_at >= click_time AND paid_at < click_time + INTERVAL 24 HOURS)
"""
