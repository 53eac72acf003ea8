"""Tables that stay current as each day's log arrives, without reading earlier days again.

Both stores keep, for each arrival date, a small summary of that date's rows in a
partition of its own. Adding a date writes only its partition, and adding it again
replaces it. Readers put the summaries together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text, times
from ..operators.activity import did, whole_row

SESSION_PARTS = ("session_id string, least_user bigint, greatest_user bigint, actions bigint, searches bigint, clicks bigint, "
                 "orders bigint, payments bigint, first_s bigint, last_s bigint, date string")
COUNTS = ("actions", "searches", "clicks", "orders", "payments")


def add_session_day(actions: DataFrame, date: str, store: str) -> None:
    """Summarise the sessions of one arrival date's rows in ``store``; repeated rows count once."""
    rows = actions.where((F.col("date") == date) & ~text.is_empty("session_id")).select(
        "session_id", "user_id", times.epoch_seconds("action_time").alias("t"), F.col("search_keyword").isNotNull().alias("searches"),
        did("click").alias("clicks"), did("order").alias("orders"), did("pay").alias("payments"), whole_row().alias("row")).distinct()
    parts = rows.groupBy("session_id").agg(
        F.min("user_id").alias("least_user"), F.max("user_id").alias("greatest_user"), F.count("*").alias("actions"),
        *[F.count_if(name).alias(name) for name in COUNTS[1:]], F.min("t").alias("first_s"), F.max("t").alias("last_s"))
    parts.write.mode("overwrite").parquet(f"{store.rstrip('/')}/date={date}")


def session_table(spark: SparkSession, store: str) -> DataFrame:
    """All sessions of the dates added so far, one row each.

    Returns session_id, user_id (null if the session has none or several), the counts of
    its rows by kind, start_time, end_time and last_date.
    """
    parts = spark.read.schema(SESSION_PARTS).parquet(store)
    merged = parts.groupBy("session_id").agg(
        F.min("least_user").alias("least_user"), F.max("greatest_user").alias("greatest_user"),
        *[F.sum(name).alias(name) for name in COUNTS], F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s"),
        F.max("date").alias("last_date"))
    return merged.select(
        "session_id", F.when(F.col("least_user") == F.col("greatest_user"), F.col("least_user")).alias("user_id"), *COUNTS,
        F.timestamp_seconds("first_s").alias("start_time"), F.timestamp_seconds("last_s").alias("end_time"), "last_date")


USER_SKETCHES = "activity_date date, users binary, date string"
SKETCH_BITS = 14  # a standard error of 0.7 percent; a sketch takes up to 16 KB


def add_active_users(actions: DataFrame, store: str) -> None:
    """Summarise the users active on each day in ``store``, from the rows of whole arrival dates.

    A date's late rows belong to earlier days of activity; they are kept with the date
    they arrived on, so no earlier summary is touched.
    """
    day = F.date_from_unix_date(F.floor(times.epoch_seconds("action_time") / 86400).cast("int"))
    active = actions.where("user_id IS NOT NULL").select("date", day.alias("activity_date"), "user_id").where(
        "activity_date IS NOT NULL")
    sketches = active.groupBy("date", "activity_date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    (sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(store))


def active_users(spark: SparkSession, store: str, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct users in the spans of days that end with each active day, estimated from the summaries.

    Returns activity_date and a column ``users_<n>d`` for each span.
    """
    stored = spark.read.schema(USER_SKETCHES).parquet(store)
    days = stored.groupBy("activity_date").agg(F.hll_union_agg("users").alias("users"))
    # Each day's summary goes to all days whose spans reach back to it.
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago")
    reached = days.select("activity_date", "users", ago).select(
        F.date_add("activity_date", F.col("ago")).alias("activity_date"), "ago", "users")
    within = [F.hll_sketch_estimate(F.expr(f"hll_union_agg(users) FILTER (WHERE ago < {n})")).cast("double").alias(f"users_{n}d")
              for n in spans]
    return reached.groupBy("activity_date").agg(F.min("ago").alias("least"), *within).where("least = 0").drop("least")
