"""Job runs of the default task against fresh stores, and batch profiles of every task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..operators import batch, sampling, sessions
from ..operators import tasks as task_ops
from ..sources import stores
from . import common, jobs
from .sampling_queries import SAMPLED_DETAIL_SQL, SAMPLED_SESSIONS_SQL
from .session_queries import STATS_ROW_SQL, stats_select

_N = common.SAMPLE_SIZE
_SEED = common.SEED


def _targets(spark: SparkSession, name: str) -> jobs.Targets:
    root = config.fresh_dir(spark, name)
    return jobs.Targets(f"{root}/session_aggr_stat", f"{root}/session_sample_summary", f"{root}/session_sample_detail")


def _inputs(spark: SparkSession, base_dir: str):
    return common.actions(spark, base_dir), common.users(spark, base_dir), common.tasks(spark, base_dir)


def full_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the default task end to end into fresh stores; rows held per saved table."""
    task = common.default_task(spark, base_dir)
    return jobs.run_task(spark, *_inputs(spark, base_dir), task, _targets(spark, "run"), _N, _SEED)


def cohort_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn the default task into its published cohort and read it by name."""
    task = common.default_task(spark, base_dir)
    jobs.task_cohort_job(*_inputs(spark, base_dir), task)
    return spark.table(jobs.cohort_view_name(task))


def profile_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile the default task into a fresh statistics store and read the store back."""
    target, task = _targets(spark, "profile").stats, common.default_task(spark, base_dir)
    jobs.session_profile_job(common.task_cohort(spark, base_dir, task), task, target)
    return stores.read_stats(spark, target)


def sample_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample the default task into fresh summary and detail stores; the summary read back."""
    t, task = _targets(spark, "sample"), common.default_task(spark, base_dir)
    return jobs.hourly_sample_job(common.task_cohort(spark, base_dir, task), task, t.summary, t.detail, _N, _SEED)


def stats_sink_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the default task's statistics row to an empty store and read the store back."""
    target, task = _targets(spark, "stats-sink").stats, common.default_task(spark, base_dir)
    stores.write_stats(sessions.session_stats(common.task_cohort(spark, base_dir, task), task), target, [task])
    return stores.read_stats(spark, target)


STATS_SINK_RUN_SQL = STATS_ROW_SQL


def summary_sink_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the default task's sampled-session summaries to an empty store and read them back."""
    t, task = _targets(spark, "summary-sink"), common.default_task(spark, base_dir)
    cohort_df = common.task_cohort(spark, base_dir, task)
    sampled = config.staged(sampling.sample_sessions(cohort_df, _N, _SEED), "sampled-sessions")
    stores.write_sample_summary(sampling.sampled_session_summary(cohort_df, sampled), task, t.summary)
    return stores.read_sample_summary(spark, t.summary)


def detail_sink_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the default task's sampled sessions' rows in its task_id partition and read them back."""
    t, task = _targets(spark, "detail-sink"), common.default_task(spark, base_dir)
    cohort_df = common.task_cohort(spark, base_dir, task)
    sampled = config.staged(sampling.sample_sessions(cohort_df, _N, _SEED), "sampled-sessions")
    stores.write_sample_detail(sampling.sample_detail(cohort_df, sampled), task, t.detail)
    return stores.read_sample_detail(spark, t.detail)


def task_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stored tasks can run, and why the others cannot."""
    return task_ops.validation_report(common.tasks(spark, base_dir))


def all_tasks_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and statistics row of every stored task, in one pass over the log; ok rows saved to a fresh store."""
    return batch.profile_all_tasks(*_inputs(spark, base_dir), _targets(spark, "all-tasks").stats)


def all_cohort_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, actions, sessions and eligible sessions of every runnable task's cohort."""
    return batch.cohort_sizes(*_inputs(spark, base_dir))


def daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default task's statistics row per arrival date."""
    task = common.default_task(spark, base_dir)
    return batch.daily_stats(common.task_cohort(spark, base_dir, task), task)


TASK_VALIDATION_SQL = common.TASK_REASONS_CTE_SQL + "SELECT task_id, reason IS NULL AS is_valid, reason FROM reasons"

# DuckDB: the criteria of every runnable task, as CTE `crit`.
TASK_CRITERIA_CTE_SQL = common.TASK_REASONS_CTE_SQL + """,
crit AS (
  SELECT task_id,
         CAST(json_extract(task_param, '$.ages') AS INTEGER[]) AS ages,
         CAST(json_extract(task_param, '$.genders') AS VARCHAR[]) AS genders,
         CAST(json_extract(task_param, '$.professionals') AS VARCHAR[]) AS professionals,
         CAST(json_extract(task_param, '$.cities') AS VARCHAR[]) AS cities
  FROM reasons WHERE reason IS NULL
)
"""

# DuckDB: whether user `u` meets criteria `c`.
MEETS_CRITERIA_SQL = """
    (c.ages IS NULL OR len(c.ages) = 0 OR coalesce(u.age BETWEEN c.ages[1] AND c.ages[2], false))
    AND (c.genders IS NULL OR len(c.genders) = 0 OR coalesce(list_contains(c.genders, u.sex), false))
    AND (c.professionals IS NULL OR len(c.professionals) = 0
         OR coalesce(list_contains(c.professionals, u.professional), false))
    AND (c.cities IS NULL OR len(c.cities) = 0 OR coalesce(list_contains(c.cities, u.city), false))
"""

# DuckDB: every runnable task's cohort with per-session metrics, as CTEs `crit`, `tcohort`, `metrics`, `tstats`.
TASK_METRICS_CTE_SQL = TASK_CRITERIA_CTE_SQL + f""",
tcohort AS (
  SELECT c.task_id, a.user_id, a.session_id, a.action_time, {common.VALID_EPOCH_SQL} AS t
  FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id JOIN crit c ON {MEETS_CRITERIA_SQL}
),
metrics AS (
  SELECT task_id, session_id, count(*)::BIGINT AS step_len, max(t) - min(t) AS secs, max(t) AS last_t
  FROM tcohort GROUP BY task_id, session_id
),
tstats AS ({stats_select(sessions.schemas.DURATION_BUCKETS_AS_CODED, "task_id")} FROM metrics GROUP BY task_id)
"""

ALL_TASKS_PROFILE_SQL = TASK_METRICS_CTE_SQL + """
SELECT CASE WHEN r.reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, r.task_id,
       CASE WHEN r.reason IS NULL THEN coalesce(s.session_count, 0) END AS session_count, """ + ", ".join(
    f"CASE WHEN r.reason IS NULL THEN coalesce(s.{c}, 0.0) END AS {c}" for c in sessions.schemas.STATS_COLUMNS[2:]) + """
FROM reasons r LEFT JOIN tstats s ON r.task_id = s.task_id
"""

ALL_COHORT_SIZES_SQL = TASK_METRICS_CTE_SQL + """,
sizes AS (
  SELECT task_id, count(DISTINCT user_id) AS cohort_users, count(*) AS actions FROM tcohort GROUP BY task_id
),
sess AS (
  SELECT task_id, count(*) AS sessions,
         count(*) FILTER (WHERE session_id IS NOT NULL AND last_t IS NOT NULL) AS eligible_sessions
  FROM metrics GROUP BY task_id
)
SELECT c.task_id, coalesce(z.cohort_users, 0)::BIGINT AS cohort_users, coalesce(z.actions, 0)::BIGINT AS actions,
       coalesce(s.sessions, 0)::BIGINT AS sessions, coalesce(s.eligible_sessions, 0)::BIGINT AS eligible_sessions
FROM crit c LEFT JOIN sizes z ON c.task_id = z.task_id LEFT JOIN sess s ON c.task_id = s.task_id
"""

DAILY_PROFILE_SQL = common.COHORT_CTE_SQL + f""",
timed AS (SELECT date, session_id, {common.VALID_EPOCH_SQL} AS t FROM cohort),
metrics AS (
  SELECT date, session_id, count(*)::BIGINT AS step_len, max(t) - min(t) AS secs FROM timed GROUP BY date, session_id
)
{stats_select(sessions.schemas.DURATION_BUCKETS_AS_CODED).replace("SELECT ", "SELECT date, ", 1)} FROM metrics GROUP BY date
"""


# DuckDB: the sampled sessions of the default task with keywords and valid first and last times.
SAMPLE_RUN_SQL = "WITH s AS (" + SAMPLED_SESSIONS_SQL + "), " + common.COHORT_CTE_SQL.strip()[len("WITH"):] + f""",
kw AS (
  SELECT session_id,
         coalesce(array_to_string(list_sort(list_distinct(list(search_keyword))), ','), '') AS search_keywords,
         min({common.VALID_EPOCH_SQL}) AS first_t, max({common.VALID_EPOCH_SQL}) AS last_t
  FROM cohort WHERE session_id IN (SELECT session_id FROM s) GROUP BY session_id
)
SELECT {common.DEFAULT_TASK_SQL}::INTEGER AS task_id, s.time_period, s.session_id, kw.search_keywords,
       strftime(make_timestamp(first_t * 1000000), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp(last_t * 1000000), '%Y-%m-%d %H:%M:%S') AS end_time
FROM s JOIN kw ON s.session_id = kw.session_id
"""

SUMMARY_SINK_RUN_SQL = SAMPLE_RUN_SQL

DETAIL_SINK_RUN_SQL = f"SELECT {common.DEFAULT_TASK_SQL}::INTEGER AS task_id, * FROM (" + SAMPLED_DETAIL_SQL + ")"

FULL_RUN_SQL = f"""
SELECT 'session_aggr_stat' AS table_name, 1::BIGINT AS row_count
UNION ALL SELECT 'session_sample_summary', (SELECT count(*) FROM ({SAMPLED_SESSIONS_SQL}))::BIGINT
UNION ALL SELECT 'session_sample_detail', (SELECT count(*) FROM ({SAMPLED_DETAIL_SQL}))::BIGINT
"""
