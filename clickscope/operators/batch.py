"""Profiles of many tasks, or of many days, in one pass over the action log.

A task's criteria only see a user's age, sex, profession and city: the user's
profile. Users whose profiles match the same tasks form an audience. Results are
first reduced per audience and only then given to the audience's tasks, so the log
is never multiplied by the number of tasks.

That holds for all that belongs to one audience. A session id shared by users of
several audiences (the null and the empty id above all) looks different to each
task; such sessions are few and are put together per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config, schemas
from ..functions import params, times
from ..sources import stores
from . import sessions, tasks

PROFILE_COLUMNS = ["age", "sex", "professional", "city"]


def profile_key() -> Column:
    """A 64-bit key of a user's profile; a null attribute differs from every value."""
    return F.xxhash64(*[part for c in PROFILE_COLUMNS for part in (F.isnull(c), F.col(c))])


def audiences(users: DataFrame, task_table: DataFrame) -> DataFrame:
    """Every profile that some runnable task selects: profile, audience and the audience's task_ids.

    An audience is named by its least profile. Each distinct set of criteria is
    compared once with each distinct profile. The result is stored: it is small,
    bounded by the attributes' values, and used several times.
    """
    criteria = tasks.runnable_tasks(task_table).groupBy("ages", "genders", "professionals", "cities").agg(
        F.collect_list("task_id").alias("task_ids"))
    profiles = users.select(*PROFILE_COLUMNS).distinct()
    matched = profiles.join(
        criteria, params.matches_criteria(F.col("ages"), F.col("genders"), F.col("professionals"), F.col("cities")))
    selected = matched.groupBy(profile_key().alias("profile")).agg(
        F.sort_array(F.flatten(F.collect_list("task_ids"))).alias("task_ids"))
    alike = Window.partitionBy("task_ids")
    return config.staged(selected.select("profile", F.min("profile").over(alike).alias("audience"), "task_ids"), "audiences")


def audience_tasks(groups: DataFrame) -> DataFrame:
    """(audience, task_id) from the result of ``audiences``."""
    return groups.where("profile = audience").select("audience", F.explode("task_ids").alias("task_id"))


def with_audience(actions: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """The actions of all users that some task selects, with their ``audience``."""
    members = users.select("user_id", profile_key().alias("profile")).join(groups, "profile").select("user_id", "audience")
    return actions.join(members, "user_id")


def with_owner(parts: DataFrame, key: str, groups: DataFrame) -> DataFrame:
    """Say who counts each row: its ``audience``, or each ``task_id`` of it where other audiences share its ``key``.

    The other one of the two columns is null.
    """
    same = Window.partitionBy(key)
    mixed = parts.withColumn("mixed", F.min("audience").over(same) != F.max("audience").over(same))
    lists = groups.where("profile = audience").select(F.col("audience").alias("selected"), "task_ids")
    return mixed.join(lists, F.col("mixed") & (F.col("audience") == F.col("selected")), "left").select(
        F.when(~F.col("mixed"), F.col("audience")).alias("audience"), F.explode_outer("task_ids").alias("task_id"),
        *[c for c in parts.columns if c != "audience"])


def sum_per_task(counts: DataFrame, groups: DataFrame, *by: str) -> DataFrame:
    """Sum the counts of owners (see ``with_owner``) per task and the columns ``by``."""
    lists = groups.where("profile = audience").select("audience", "task_ids")
    handed = counts.withColumnRenamed("task_id", "own").join(lists, "audience", "left").withColumn(
        "task_id", F.explode(F.coalesce("task_ids", F.array("own"))))
    sums = [c for c in counts.columns if c not in ("audience", "task_id", *by)]
    return handed.groupBy("task_id", *by).agg(*[F.sum(c).alias(c) for c in sums])


def per_task(parts: DataFrame, key: str, merge: list[Column], measure: list[Column], groups: DataFrame) -> DataFrame:
    """Sum measures of sessions (or users) per task.

    ``parts`` has one row per audience and ``key``; ``merge`` aggregates the parts of
    one key into a row with the same columns; ``measure`` aggregates such rows into
    counts, which add up over audiences.
    """
    merged = with_owner(parts, key, groups).groupBy("audience", "task_id", key).agg(*merge)
    return sum_per_task(merged.groupBy("audience", "task_id").agg(*measure), groups)


def all_task_stats(actions: DataFrame, users: DataFrame, task_table: DataFrame,
                   edges: str = "as_coded") -> DataFrame:
    """One row per stored task: status ("ok" or "invalid") and its statistics row.

    Invalid tasks keep their row with null statistics; tasks with empty cohorts
    get zeros.
    """
    runnable = tasks.runnable_tasks(task_table)
    groups = audiences(users, task_table)
    parts = with_audience(actions, users, groups).select(
        "audience", "session_id", times.epoch_seconds("action_time").alias("t")
    ).groupBy("audience", "session_id").agg(
        F.count(F.lit(1)).alias("step_len"), F.min("t").alias("first_s"), F.max("t").alias("last_s"))
    merge = [F.sum("step_len").alias("step_len"), F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s")]
    measure = sessions.stats_aggregates(edges, (F.col("last_s") - F.col("first_s")) * 1000)
    stats = per_task(parts, "session_id", merge, measure, groups)
    zero = [F.lit(0).cast("int")] + [F.lit(0.0) for _ in schemas.STATS_COLUMNS[2:]]
    ok = runnable.select("task_id").join(stats, "task_id", "left")
    ok = ok.select("task_id", *[F.coalesce(F.col(c), z).cast(schemas.STATS[c].dataType).alias(c)
                              for c, z in zip(schemas.STATS_COLUMNS[1:], zero)])
    report = tasks.validation_report(task_table)
    out = report.join(ok, "task_id", "left")
    status = F.when(F.col("is_valid"), F.lit("ok")).otherwise(F.lit("invalid"))
    return out.select(status.alias("status"), *schemas.STATS_COLUMNS)


def profile_all_tasks(actions: DataFrame, users: DataFrame, task_table: DataFrame, target: stores.Target,
                      edges: str = "as_coded") -> DataFrame:
    """Save one statistics row per runnable task and return every task's status and row.

    The rows are computed once and written to the statistics store (replacing
    those tasks' earlier rows); the report is then read from the saved rows, so
    invalid tasks are reported without stopping the batch.
    """
    report = all_task_stats(actions, users, task_table, edges)
    stores.write_stats(report.where(F.col("status") == "ok").select(*schemas.STATS_COLUMNS), target)
    saved = stores.read_stats(actions.sparkSession, target)
    status = tasks.validation_report(task_table).select(
        "task_id", F.when(F.col("is_valid"), F.lit("ok")).otherwise(F.lit("invalid")).alias("status"))
    # A task that ran before and is invalid now may still have a row in the store.
    current = saved.join(status.where(F.col("status") == "ok").select("task_id"), "task_id", "left_semi")
    return status.join(current, "task_id", "left").select("status", *schemas.STATS_COLUMNS)


def cohort_sizes(actions: DataFrame, users: DataFrame, task_table: DataFrame) -> DataFrame:
    """Per runnable task: cohort_users, actions, sessions and eligible_sessions (zeros when empty)."""
    runnable = tasks.runnable_tasks(task_table).select("task_id")
    groups = audiences(users, task_table)
    # One narrow row per user and session, from which both counts are made.
    activity = config.staged(with_audience(actions, users, groups).select(
        "audience", "user_id", "session_id", times.epoch_seconds("action_time").alias("t")
    ).groupBy("audience", "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("t").alias("last_s")), "user-sessions")
    merge = [F.sum("n").alias("n"), F.max("last_s").alias("last_s")]
    session_side = per_task(activity.groupBy("audience", "session_id").agg(*merge), "session_id", merge, [
        F.sum("n").alias("actions"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("session_id").isNotNull() & F.col("last_s").isNotNull()).alias("eligible_sessions"),
    ], groups)
    user_side = per_task(activity.select("audience", "user_id").distinct(), "user_id", [F.count(F.lit(1)).alias("audiences")],
                         [F.count(F.lit(1)).alias("cohort_users")], groups)
    out = runnable.join(user_side, "task_id", "left").join(session_side, "task_id", "left")
    return out.select(
        "task_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("cohort_users", "actions", "sessions", "eligible_sessions")])


def daily_stats(cohort_df: DataFrame, task_id: int, edges: str = "as_coded") -> DataFrame:
    """The statistics row of a task per arrival date; a session spanning dates counts in each."""
    metrics = sessions.session_metrics(cohort_df, keys=["date"])
    stats = sessions.grouped_stats(metrics, ["date"], edges)
    return stats.select("date", F.lit(task_id).cast("int").alias("task_id"), *schemas.STATS_COLUMNS[1:])
