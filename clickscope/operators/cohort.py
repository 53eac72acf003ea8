"""The cohort of a task: actions of the users who meet its criteria."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config, schemas
from ..functions import times
from .tasks import Criteria


COHORT_SCHEMA = T.StructType(
    list(schemas.ACTIONS.fields) + [f for f in schemas.USERS.fields if f.name != "user_id"])


def with_users(actions: DataFrame, users: DataFrame, many_users: bool = False) -> DataFrame:
    """Inner join of actions to user profiles on ``user_id``; 18 columns, user_id once.

    Actions with a null or unknown user drop out; repeated action rows stay.
    By default Spark picks broadcast or sort-merge from the (filtered) size of the
    users at run time. ``many_users`` is for profiles that grow with the log and are
    too many to broadcast: each task then holds its share of the profiles and streams
    the actions past them, where a sort would hold all actions of a busy account.
    """
    if many_users:
        users = users.hint("shuffle_hash")
    return actions.join(users, "user_id", "inner").select(*schemas.COHORT_COLUMNS)


def age_predicate(ages: list[int] | None) -> Column:
    """``ages[0] <= age <= ages[1]``; later elements are ignored; empty or None keeps all."""
    if not ages:
        return F.lit(True)
    if len(ages) < 2:
        raise ValueError("an age range needs two bounds")
    return F.col("age").between(F.lit(ages[0]), F.lit(ages[1]))


def _in_list(column: str, values: list[str] | None) -> Column:
    # A bare IN reaches the Parquet scan as a pushed filter; a null attribute
    # makes it null, which a filter treats as false.
    if not values:
        return F.lit(True)
    return F.col(column).isin(list(values))


def by_age(df: DataFrame, ages: list[int] | None) -> DataFrame:
    """Rows whose user's age lies in the inclusive range; a null age is never kept."""
    return df.where(age_predicate(ages))


def by_gender(df: DataFrame, genders: list[str] | None) -> DataFrame:
    """Rows whose ``sex`` equals a listed value exactly (case, blanks, Unicode form matter)."""
    return df.where(_in_list("sex", genders))


def by_profession(df: DataFrame, professionals: list[str] | None) -> DataFrame:
    """Rows whose ``professional`` equals a listed value exactly."""
    return df.where(_in_list("professional", professionals))


def by_city(df: DataFrame, cities: list[str] | None) -> DataFrame:
    """Rows whose ``city`` equals a listed value exactly, apostrophes and brackets included."""
    return df.where(_in_list("city", cities))


def user_predicate(criteria: Criteria) -> Column:
    """All four criteria of a task over user columns, ANDed."""
    return (age_predicate(criteria.ages) & _in_list("sex", criteria.genders)
            & _in_list("professional", criteria.professionals) & _in_list("city", criteria.cities))


def cohort(actions: DataFrame, users: DataFrame, criteria: Criteria, many_users: bool = False) -> DataFrame:
    """Actions of the users who meet every imposed criterion, 18 columns.

    The criteria are literals applied to the users side before the join, so they
    reach the user scan as pushed filters and shrink the join's build side.
    ``many_users`` is as in ``with_users``.
    """
    return with_users(actions, users.where(user_predicate(criteria)), many_users)


def publish_cohort(cohort_df: DataFrame, name: str, location: str | None = None, write: bool = True) -> DataFrame:
    """Materialize the cohort and name it for later stages of the run.

    By default the cohort is written as a Parquet table to ``location`` or to a
    fresh folder under the session's shared checkpoint folder. Later stages read
    the columns they need from there, so a lost executor never forces the scan
    and join to be recomputed. With ``write=False`` it is only cached (memory,
    then local disk), which saves the copy for very large cohorts; lost blocks are
    then recomputed. The caller unpersists it when the run ends.
    """
    spark = cohort_df.sparkSession
    if write:
        path = location or config.fresh_dir(spark, name)
        cohort_df.write.parquet(path)
        kept = spark.read.schema(COHORT_SCHEMA).parquet(path).select(*schemas.COHORT_COLUMNS)
    else:
        kept = cohort_df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.createOrReplaceTempView(name)
    return kept


# Prefix lengths of action_time used to narrow the preview: hour, minute, second.
PREVIEW_PREFIXES = (13, 16, 19)


def preview(cohort_df: DataFrame, n: int = 1000, max_candidates: int | None = None) -> DataFrame:
    """The first ``n`` cohort rows by action_time, session_id, then every other column.

    Sorting on all columns makes the result repeatable: rows tied on every column
    are identical. Before the top-n, the rows are cut down exactly: rows are
    counted per hour prefix of action_time (a table bounded by the time span),
    and only rows up to the first prefix whose running count reaches n are kept,
    since a string's order follows its prefix's order. While more than
    ``max_candidates`` rows remain (default 16 n, at least 100,000), the cut is
    repeated on minute and then second prefixes, so a hot hour does not reach
    the final merge whole.
    """
    others = [c for c in schemas.COHORT_COLUMNS if c not in ("action_time", "session_id")]
    order = [F.col(c).asc_nulls_first() for c in ["action_time", "session_id", *others]]
    bound = max(16 * n, 100_000) if max_candidates is None else max_candidates
    kept = cohort_df
    for width in PREVIEW_PREFIXES:
        prefix = F.substring("action_time", 1, width)
        per_prefix = kept.groupBy(prefix.alias("p")).agg(F.count(F.lit(1)).alias("c"))
        running = Window.orderBy(F.col("p").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
        reached = (per_prefix.withColumn("running", F.sum("c").over(running))
                   .where(F.col("running") >= n).orderBy(F.col("p").asc_nulls_first()).limit(1).collect())
        if not reached:
            break  # fewer than n rows in all: every row is kept
        cutoff, candidates = reached[0]["p"], reached[0]["running"]
        if cutoff is None:
            kept = kept.where(F.col("action_time").isNull())
            break
        # The same as prefix <= cutoff, in a form that reaches the Parquet scan.
        upto = F.col("action_time") <= cutoff
        if len(cutoff) == width:
            upto = upto | F.col("action_time").startswith(cutoff)
        kept = kept.where(F.col("action_time").isNull() | upto)
        if candidates <= bound:
            break
    return kept.orderBy(*order).limit(n)


def hour_slice(cohort_df: DataFrame, time_period: str) -> DataFrame:
    """One hour's cohort rows (``action_time`` starting with ``yyyy-MM-dd HH``), 3 columns."""
    if len(time_period) == 13:
        # A prefix test reaches the Parquet scan as a pushed filter.
        in_hour = F.col("action_time").startswith(time_period)
    else:
        in_hour = times.time_period("action_time") == F.lit(time_period)
    return cohort_df.where(in_hour).select("session_id", "action_time", "search_keyword")


def action_count(cohort_df: DataFrame) -> DataFrame:
    """Number of cohort action rows, repeats and invalid times included."""
    return cohort_df.agg(F.count(F.lit(1)).alias("actions"))
