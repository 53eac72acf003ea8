"""Session profile queries of the default task: metrics, histograms and statistics rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sessions
from . import common


def step_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """session_id, step_len per session of the default task's cohort."""
    return sessions.step_lengths(common.task_cohort(spark, base_dir))


# DuckDB: per-session metrics of the default task's cohort.
SESSION_METRICS_CTE_SQL = common.COHORT_CTE_SQL + f""",
timed AS (SELECT *, {common.VALID_EPOCH_SQL} AS t FROM cohort),
metrics AS (
  SELECT session_id, count(*)::BIGINT AS step_len,
         strftime(make_timestamp(min(t) * 1000000), '%Y-%m-%d %H:%M:%S') AS start_time,
         strftime(make_timestamp(max(t) * 1000000), '%Y-%m-%d %H:%M:%S') AS end_time,
         ((max(t) - min(t)) * 1000)::BIGINT AS time_len_ms,
         (max(t) - min(t)) AS secs
  FROM timed GROUP BY session_id
)
"""

STEP_LENGTHS_SQL = SESSION_METRICS_CTE_SQL + "SELECT session_id, step_len FROM metrics"


def durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """session_id, time_len_ms per session of the default task's cohort."""
    return sessions.durations(common.task_cohort(spark, base_dir))


DURATIONS_SQL = SESSION_METRICS_CTE_SQL + "SELECT session_id, time_len_ms FROM metrics"


def metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """All per-session metrics of the default task's cohort."""
    return sessions.session_metrics(common.task_cohort(spark, base_dir))


METRICS_SQL = SESSION_METRICS_CTE_SQL + """
SELECT session_id, step_len, start_time, end_time, time_len_ms, substr(start_time, 1, 13) AS start_hour FROM metrics
"""


def session_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of sessions of the default task's cohort."""
    return sessions.session_count(common.task_cohort(spark, base_dir))


SESSION_COUNT_SQL = SESSION_METRICS_CTE_SQL + "SELECT count(*)::BIGINT AS session_count FROM metrics"


def step_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six step-length buckets of the default task's sessions."""
    return sessions.step_histogram(common.task_cohort(spark, base_dir))


def _bucket_rows(value: str, buckets) -> str:
    rows = []
    for label, lo, hi in buckets:
        cond = f"{value} >= {lo}" if hi is None else f"{value} BETWEEN {lo} AND {hi}"
        rows.append(f"SELECT '{label}' AS bucket, (SELECT count(*) FROM metrics WHERE {cond})::BIGINT AS sessions")
    return " UNION ALL ".join(rows)


STEP_HISTOGRAM_SQL = SESSION_METRICS_CTE_SQL + _bucket_rows("step_len", sessions.schemas.STEP_BUCKETS)


def duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine duration buckets of the default task's sessions, edges as the original code has them."""
    return sessions.duration_histogram(common.task_cohort(spark, base_dir), "as_coded")


DURATION_HISTOGRAM_SQL = SESSION_METRICS_CTE_SQL + _bucket_rows("secs", sessions.schemas.DURATION_BUCKETS_AS_CODED)


def duration_histogram_contiguous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine duration buckets with 3m_10m covering 180 to 599 seconds."""
    return sessions.duration_histogram(common.task_cohort(spark, base_dir), "contiguous")


DURATION_HISTOGRAM_CONTIGUOUS_SQL = SESSION_METRICS_CTE_SQL + _bucket_rows(
    "secs", sessions.schemas.DURATION_BUCKETS_CONTIGUOUS)


def stats_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """The statistics row of the default task."""
    task = common.default_task(spark, base_dir)
    return sessions.session_stats(common.task_cohort(spark, base_dir, task), task, "as_coded")


def stats_select(buckets, task_expr: str = common.DEFAULT_TASK_SQL) -> str:
    """DuckDB select list of the statistics row over a `metrics` relation (secs, step_len)."""
    cols = [f"{task_expr}::INTEGER AS task_id", "count(*)::INTEGER AS session_count"]
    for label, lo, hi in buckets:
        cond = f"secs >= {lo}" if hi is None else f"secs BETWEEN {lo} AND {hi}"
        cols.append(f"coalesce(sum(CASE WHEN {cond} THEN 1 ELSE 0 END), 0)::DOUBLE AS period_{label}")
    for label, lo, hi in sessions.schemas.STEP_BUCKETS:
        cond = f"step_len >= {lo}" if hi is None else f"step_len BETWEEN {lo} AND {hi}"
        cols.append(f"coalesce(sum(CASE WHEN {cond} THEN 1 ELSE 0 END), 0)::DOUBLE AS step_{label}")
    return "SELECT " + ", ".join(cols)


STATS_ROW_SQL = SESSION_METRICS_CTE_SQL + stats_select(sessions.schemas.DURATION_BUCKETS_AS_CODED) + " FROM metrics"


def stats_row_contiguous(spark: SparkSession, base_dir: str) -> DataFrame:
    """The statistics row of the default task with contiguous duration buckets."""
    task = common.default_task(spark, base_dir)
    return sessions.session_stats(common.task_cohort(spark, base_dir, task), task, "contiguous")


STATS_ROW_CONTIGUOUS_SQL = (SESSION_METRICS_CTE_SQL
                            + stats_select(sessions.schemas.DURATION_BUCKETS_CONTIGUOUS) + " FROM metrics")


def bucket_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default task's statistics row as fractions of its sessions, 4 decimals."""
    return sessions.bucket_shares(stats_row(spark, base_dir), 4)


def _shares_select() -> str:
    cols = ["task_id", "session_count"]
    for c in sessions.schemas.STATS_COLUMNS[2:]:
        cols.append(f"CASE WHEN session_count > 0 THEN "
                    f"((({c})::BIGINT * 20000 + session_count) // (2 * session_count)) / 10000.0 END AS {c}")
    return "SELECT " + ", ".join(cols)


BUCKET_SHARES_SQL = "WITH s AS (" + STATS_ROW_SQL + ") " + _shares_select() + " FROM s"


def packed_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default task's statistics row as the legacy packed key=value string."""
    return sessions.packed_stats(stats_row(spark, base_dir))


def _packed_select() -> str:
    parts = [f"'{key}=' || ({col})::BIGINT" for key, col in
             zip(sessions.PACKED_KEYS, sessions.schemas.STATS_COLUMNS[1:])]
    return "SELECT task_id, " + " || '|' || ".join(parts) + " AS aggr_result"


PACKED_STATS_SQL = "WITH s AS (" + STATS_ROW_SQL + ") " + _packed_select() + " FROM s"
