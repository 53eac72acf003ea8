"""End-to-end jobs for one stored task: cohort, session profile, hourly sample."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import cohort as cohort_ops
from ..operators import sampling, sessions
from ..operators import tasks as task_ops
from ..sources import stores


@dataclass(frozen=True)
class Targets:
    """Where a run saves its three tables."""

    stats: stores.Target
    summary: stores.Target
    detail: stores.Target


def cohort_view_name(task_id: int) -> str:
    """Session-wide name under which a task's cohort is published."""
    return f"cohort_task_{task_id}"


def task_cohort_job(actions: DataFrame, users: DataFrame, task_table: DataFrame, task_id: int,
                    write: bool = True) -> DataFrame:
    """Decode the task, select its cohort and publish it under the name ``cohort_task_<id>``.

    The cohort is written as a table (or only cached, ``write=False``).
    An unknown task or parameters that cannot run raise before anything is published.
    """
    criteria = task_ops.load_criteria(task_table, task_id)
    selected = cohort_ops.cohort(actions, users, criteria, many_users=True)
    return cohort_ops.publish_cohort(selected, cohort_view_name(task_id), write=write)


def session_profile_job(cohort_df: DataFrame, task_id: int, target: stores.Target,
                        edges: str = "as_coded") -> DataFrame:
    """Compute the task's statistics row and save it, replacing the task's earlier row."""
    stats = sessions.session_stats(cohort_df, task_id, edges)
    stores.write_stats(stats, target, [task_id])
    return stats


def hourly_sample_job(cohort_df: DataFrame, task_id: int, summary_target: stores.Target,
                      detail_target: stores.Target, n: int = 1000, seed: int = 42) -> DataFrame:
    """Draw up to n sessions by start hour and save their summaries and their actions.

    The drawn ids are computed once and written as the summary first; the detail
    is then selected against the saved summary, so both tables hold the same
    sessions even if a lost task has to be recomputed.
    """
    spark = cohort_df.sparkSession
    sampled = config.staged(sampling.sample_sessions(cohort_df, n, seed), "sampled-sessions")
    summary = sampling.sampled_session_summary(cohort_df, sampled)
    stores.write_sample_summary(summary, task_id, summary_target)
    saved = stores.read_sample_summary(spark, summary_target).where(F.col("task_id") == task_id)
    detail = sampling.sample_detail(cohort_df, saved)
    stores.write_sample_detail(detail, task_id, detail_target)
    return saved


def run_task(spark: SparkSession, actions: DataFrame, users: DataFrame, task_table: DataFrame,
             task_id: int, targets: Targets, n: int = 1000, seed: int = 42, write_cohort: bool = True) -> DataFrame:
    """Run one task end to end and return (table_name, row_count) of what each table holds for it.

    The task is validated before anything is written; the cohort is written once
    as a table, from which the profile and sample stages read their columns.
    ``write_cohort=False`` only caches it, saving the copy of a very large cohort.
    """
    cohort_df = task_cohort_job(actions, users, task_table, task_id, write=write_cohort)
    try:
        session_profile_job(cohort_df, task_id, targets.stats)
        hourly_sample_job(cohort_df, task_id, targets.summary, targets.detail, n, seed)
    finally:
        cohort_df.unpersist()
        spark.catalog.dropTempView(cohort_view_name(task_id))
    counts = [
        ("session_aggr_stat", stores.read_stats(spark, targets.stats)),
        ("session_sample_summary", stores.read_sample_summary(spark, targets.summary)),
        ("session_sample_detail", stores.read_sample_detail(spark, targets.detail)),
    ]
    parts = [df.where(F.col("task_id") == task_id).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in counts]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
