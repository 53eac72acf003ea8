"""Samples of a cohort in proportion to hourly traffic, repeatable from a seed.

Draws are driven by MD5 hashes of (seed, hour, draw) or (seed, session), never by
``rand``, so a sample does not change when the input is repartitioned or a lost
task is recomputed.

Scale notes: hourly tables (one row per hour of the log) are bounded by the time
span, not by the data volume. No step ranks a whole hour of rows in one task:
row positions inside an hour are found from per-session counts and per-prefix
offsets and inside drawn sessions from distinct values with their counts, and
the session draw ranks an hour's sessions within hash groups before ranking the
few survivors of the hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import times
from . import sessions

# Session-id prefix length that splits an hour's sessions into ordered groups.
# Session ids are hex digests, so two characters give up to 256 evenly filled
# groups; any id format stays correct, only less evenly split.
SESSION_PREFIX = 2

# Hash groups an hour's sessions are split into before its top n are picked.
SALTS = 64


def hourly_counts(cohort_df: DataFrame) -> DataFrame:
    """time_period (first 13 characters of action_time, null as one group) and actions."""
    return (cohort_df.groupBy(times.time_period("action_time").alias("time_period"))
            .agg(F.count(F.lit(1)).alias("actions")))


def _with_total(per_hour: DataFrame, column: str) -> DataFrame:
    # The total is a scalar subquery over the small hourly table; Spark runs it
    # once and reuses the hourly aggregate's shuffle for it.
    return per_hour.withColumn("total", per_hour.select(F.sum(column)).scalar())


def hourly_share(cohort_df: DataFrame) -> DataFrame:
    """time_period, actions and rate = actions / all cohort actions (days kept apart)."""
    return (_with_total(hourly_counts(cohort_df), "actions")
            .select("time_period", "actions", (F.col("actions") / F.col("total")).alias("rate")))


def _quota(need: Column, part: Column, total: Column) -> Column:
    return F.call_function("div", need * part, total)


def hourly_quota(cohort_df: DataFrame, n: int = 1000) -> DataFrame:
    """time_period, actions, quota = floor(min(total, n) * actions / total) in integers."""
    need = F.least(F.col("total"), F.lit(n).cast("long"))
    return (_with_total(hourly_counts(cohort_df), "actions")
            .select("time_period", "actions", _quota(need, F.col("actions"), F.col("total")).alias("quota")))


def _draw_hash(*parts: Column) -> Column:
    """First 15 hex digits of the MD5 of the parts joined by '|', as a long."""
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _rows_by_hour(cohort_df: DataFrame) -> DataFrame:
    return cohort_df.select(times.time_period("action_time").alias("time_period"),
                            "session_id", "action_time", "search_keyword")


def drawn_positions(cohort_df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Where ``sample_actions`` draws: time_period, session_id, draw and local, the row's number in its session.

    One aggregate of the cohort, rows per (hour, session), yields the hourly
    totals, the quotas and every session's range of row numbers. An hour's sessions
    are ordered by id, nulls first. Ranges are built in two levels: for groups of
    ids with the same beginning (a small table), then for sessions within a group.
    As a string's order follows its beginning's, the two levels add up exactly, and
    neither a window nor a join key ever holds a whole hour of sessions.
    """
    # The null id sorts before the empty one: "" against "=".
    prefix = F.coalesce(F.concat(F.lit("="), F.substring("session_id", 1, SESSION_PREFIX)), F.lit(""))
    per_session = _rows_by_hour(cohort_df).groupBy("time_period", "session_id").agg(
        F.count(F.lit(1)).alias("c")).withColumn("prefix", prefix)
    per_prefix = per_session.groupBy("time_period", "prefix").agg(F.sum("c").alias("c"))
    hourly = per_prefix.groupBy("time_period").agg(F.sum("c").alias("actions"))
    need = F.least(F.col("total"), F.lit(n).cast("long"))
    quotas = (_with_total(hourly, "actions")
              .select("time_period", "actions", _quota(need, F.col("actions"), F.col("total")).alias("quota"))
              .where(F.col("time_period").isNotNull() & (F.col("quota") > 0)))
    draws = quotas.withColumn("draw", F.explode(F.sequence(F.lit(1).cast("long"), F.col("quota")))).select(
        "time_period", F.col("draw").cast("int").alias("draw"),
        (F.pmod(_draw_hash(F.lit(str(seed)), F.col("time_period"), F.col("draw").cast("string")),
                F.col("actions")) + 1).alias("target"))

    def before(*keys: str, order: Column) -> Column:
        rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("c").over(rows), F.lit(0))

    inside = (F.col("target") > F.col("before")) & (F.col("target") <= F.col("before") + F.col("c"))
    local = (F.col("target") - F.col("before")).alias("target")
    groups = per_prefix.withColumn("before", before("time_period", order=F.col("prefix").asc()))
    in_group = draws.join(groups, "time_period").where(inside).select("time_period", "prefix", "draw", local)
    sessions_in_group = per_session.withColumn(
        "before", before("time_period", "prefix", order=F.col("session_id").asc_nulls_first()))
    return sessions_in_group.join(in_group, ["time_period", "prefix"]).where(inside).select(
        "time_period", "session_id", "draw", local.alias("local"))


def sample_actions(cohort_df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Draw exactly each hour's quota of action rows, with replacement.

    Rows of an hour are numbered 1..a by (session_id, action_time, search_keyword),
    nulls first. Draw i of hour h takes row 1 + H mod a, H being the first 15 hex
    digits of md5("seed|h|i"). The null hour counts in the total but draws nothing.
    Output: time_period, draw, session_id, action_time, search_keyword.

    The drawn positions (at most n rows) are stored, which ends the first pass over
    the cohort; the second fetches the drawn sessions' rows. Inside these, rows
    equal in all three output columns are interchangeable, so numbers are given to
    distinct (time, keyword) values with their counts, never to rows one by one.
    """
    hits = config.staged(drawn_positions(cohort_df, n, seed), "draws").select(
        F.col("time_period").alias("h_hour"), F.col("session_id").alias("h_session"), "draw", "local")
    rows = _rows_by_hour(cohort_df)
    in_hit = rows.join(
        hits, (rows["time_period"] == hits["h_hour"]) & rows["session_id"].eqNullSafe(hits["h_session"]), "left_semi",
    ).groupBy("time_period", "session_id", "action_time", "search_keyword").agg(F.count(F.lit(1)).alias("c"))
    w = (Window.partitionBy("time_period", "session_id")
         .orderBy(F.col("action_time").asc_nulls_first(), F.col("search_keyword").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranged = in_hit.withColumn("before", F.coalesce(F.sum("c").over(w), F.lit(0)))
    out = ranged.join(
        hits,
        (ranged["time_period"] == hits["h_hour"])
        & ranged["session_id"].eqNullSafe(hits["h_session"])
        & (hits["local"] > ranged["before"]) & (hits["local"] <= ranged["before"] + ranged["c"]),
        "inner",
    )
    return out.select("time_period", "draw", "session_id", "action_time", "search_keyword")


def eligible_sessions(cohort_df: DataFrame) -> DataFrame:
    """Sessions with a non-null id and a valid time: session_id, time_period (start hour)."""
    m = sessions.session_metrics(cohort_df)
    return (m.where(F.col("session_id").isNotNull() & F.col("start_time").isNotNull())
            .select("session_id", F.col("start_hour").alias("time_period")))


def session_quota(cohort_df: DataFrame, n: int = 1000) -> DataFrame:
    """How a sample of min(n, sessions) sessions is divided over start hours.

    Hour h with s_h of the total sessions gets floor(need * s_h / total); the
    remaining draws go one each to the hours with the largest remainder
    (need * s_h mod total), ties to the earlier hour. The ranking window runs over
    the hourly table only (one row per hour).
    Output: time_period, sessions, quota.
    """
    per_hour = eligible_sessions(cohort_df).groupBy("time_period").agg(F.count(F.lit(1)).alias("sessions"))
    t = _with_total(per_hour, "sessions")
    need = F.least(F.col("total"), F.lit(n).cast("long"))
    t = t.select("time_period", "sessions", "total",
                 _quota(need, F.col("sessions"), F.col("total")).alias("base"),
                 ((need * F.col("sessions")) % F.col("total")).alias("rem"),
                 need.alias("need"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("rem").desc(), F.col("time_period").asc())
    t = t.withColumn("left", F.col("need") - F.sum("base").over(everything))
    t = t.withColumn("r", F.row_number().over(order))
    quota = F.col("base") + F.when(F.col("r") <= F.col("left"), 1).otherwise(0)
    return t.select("time_period", "sessions", quota.cast("long").alias("quota"))


def sample_sessions(cohort_df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Draw min(n, sessions) distinct sessions spread over start hours in proportion.

    Within an hour the quota's sessions with the smallest (md5("seed|session_id"),
    session_id) are kept. The top n of an hour are found in two steps: first
    within (hour, salt) groups, the salt being a hash of the session id, then
    among the at most n * SALTS survivors of the hour. A hot hour is thus spread
    over SALTS tasks, and each rank filter ``<= n`` also lets Spark keep at most
    n candidates per group in every map task before its shuffle.
    Output: time_period, session_id.
    """
    eligible = eligible_sessions(cohort_df)
    key = F.md5(F.concat(F.lit(f"{seed}|"), F.col("session_id")))
    keyed = eligible.select("time_period", "session_id", key.alias("k"),
                            F.pmod(F.hash("session_id"), F.lit(SALTS)).alias("salt"))
    within_salt = Window.partitionBy("time_period", "salt").orderBy("k", "session_id")
    survivors = keyed.withColumn("r", F.row_number().over(within_salt)).where(F.col("r") <= n)
    within_hour = Window.partitionBy("time_period").orderBy("k", "session_id")
    ranked = survivors.withColumn("rank", F.row_number().over(within_hour)).where(F.col("rank") <= n)
    quotas = session_quota(cohort_df, n).select("time_period", "quota")
    return (ranked.join(quotas, "time_period", "inner")
            .where(F.col("rank") <= F.col("quota"))
            .select("time_period", "session_id"))


def sample_detail(cohort_df: DataFrame, sampled: DataFrame) -> DataFrame:
    """Every cohort row of the sampled sessions, repeats kept, never multiplied by the draw.

    Pass a stored sample: Spark then knows its size, and only shuffles the cohort
    for one too large to broadcast.
    """
    return cohort_df.join(sampled, "session_id", "left_semi").select(*cohort_df.columns)


def sample_summary(drawn: DataFrame) -> DataFrame:
    """Per (time_period, session_id) of drawn rows: sorted distinct keywords, first and last time.

    Only the drawn rows count. Keywords are compared exactly and joined with ","
    ("" when none); times are the smallest and largest strings.
    """
    return drawn.groupBy("time_period", "session_id").agg(
        F.concat_ws(",", F.array_sort(F.collect_set("search_keyword"))).alias("search_keywords"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
    )


def sampled_session_summary(cohort_df: DataFrame, sampled: DataFrame) -> DataFrame:
    """Per sampled session over all its cohort rows: time_period, session_id,
    search_keywords (sorted distinct, "," joined), start_time and end_time (valid times)."""
    detail = sample_detail(cohort_df, sampled)
    t = times.epoch_seconds("action_time")
    per = detail.groupBy("session_id").agg(
        F.concat_ws(",", F.array_sort(F.collect_set("search_keyword"))).alias("search_keywords"),
        F.min(t).alias("first_s"), F.max(t).alias("last_s"))
    return (sampled.join(per, "session_id", "inner")
            .select("time_period", "session_id", "search_keywords",
                    times.format_epoch(F.col("first_s")).alias("start_time"),
                    times.format_epoch(F.col("last_s")).alias("end_time")))
