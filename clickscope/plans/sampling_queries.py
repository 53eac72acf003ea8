"""Hourly sampling queries of the default task (n = 1000, seed = 42)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..operators import sampling
from . import common
from .session_queries import SESSION_METRICS_CTE_SQL

_N = common.SAMPLE_SIZE
_SEED = common.SEED


def hourly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hour's share of the default task's cohort actions."""
    return sampling.hourly_share(common.task_cohort(spark, base_dir))


HOURLY_CTE_SQL = common.COHORT_CTE_SQL + """,
hours AS (SELECT substr(action_time, 1, 13) AS time_period, count(*)::BIGINT AS actions FROM cohort GROUP BY 1),
tot AS (SELECT sum(actions)::BIGINT AS total FROM hours)
"""

HOURLY_SHARE_SQL = HOURLY_CTE_SQL + "SELECT time_period, actions, actions / total AS rate FROM hours, tot"


def hourly_quota(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-hour sample sizes for a sample of at most 1,000 actions."""
    return sampling.hourly_quota(common.task_cohort(spark, base_dir), _N)


HOURLY_QUOTA_SQL = HOURLY_CTE_SQL + """
SELECT time_period, actions, (least(total, 1000) * actions) // total AS quota FROM hours, tot
"""


def sampled_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hour's quota of action rows drawn with replacement."""
    return sampling.sample_actions(common.task_cohort(spark, base_dir), _N, _SEED)


SAMPLED_ACTIONS_SQL = HOURLY_CTE_SQL + """,
quotas AS (SELECT time_period, actions, (least(total, 1000) * actions) // total AS quota FROM hours, tot
           WHERE time_period IS NOT NULL),
draws AS (
  SELECT time_period, actions, d AS draw,
         1 + (CAST('0x' || substr(md5('42|' || time_period || '|' || d::VARCHAR), 1, 15) AS BIGINT) % actions) AS target
  FROM quotas, range(1, quota + 1) r(d) WHERE quota > 0
),
numbered AS (
  SELECT substr(action_time, 1, 13) AS time_period, session_id, action_time, search_keyword,
         row_number() OVER (PARTITION BY substr(action_time, 1, 13)
                            ORDER BY session_id NULLS FIRST, action_time NULLS FIRST, search_keyword NULLS FIRST) AS rn
  FROM cohort WHERE action_time IS NOT NULL
)
SELECT d.time_period, d.draw::INTEGER AS draw, n.session_id, n.action_time, n.search_keyword
FROM draws d JOIN numbered n ON n.time_period = d.time_period AND n.rn = d.target
"""


def sampled_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and session, keywords and first and last time among the drawn rows only."""
    return sampling.sample_summary(sampled_actions(spark, base_dir))


SAMPLED_SUMMARY_SQL = "WITH s AS (" + SAMPLED_ACTIONS_SQL + """)
SELECT time_period, session_id,
       coalesce(array_to_string(list_sort(list_distinct(list(search_keyword))), ','), '') AS search_keywords,
       min(action_time) AS start_time, max(action_time) AS end_time
FROM s GROUP BY time_period, session_id
"""


def session_quota(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a 1,000-session sample is divided over start hours."""
    return sampling.session_quota(common.task_cohort(spark, base_dir), _N)


SESSION_QUOTA_CTE_SQL = SESSION_METRICS_CTE_SQL + """,
eligible AS (SELECT session_id, substr(start_time, 1, 13) AS time_period FROM metrics
             WHERE session_id IS NOT NULL AND start_time IS NOT NULL),
per_hour AS (SELECT time_period, count(*)::BIGINT AS sessions FROM eligible GROUP BY 1),
t AS (SELECT sum(sessions)::BIGINT AS total, least(sum(sessions), 1000)::BIGINT AS need FROM per_hour),
b AS (SELECT time_period, sessions, (need * sessions) // total AS base, (need * sessions) % total AS rem, need
      FROM per_hour, t),
r AS (SELECT *, need - sum(base) OVER () AS leftover,
             row_number() OVER (ORDER BY rem DESC, time_period) AS r FROM b),
quota AS (SELECT time_period, sessions, (base + CASE WHEN r <= leftover THEN 1 ELSE 0 END)::BIGINT AS quota FROM r)
"""

SESSION_QUOTA_SQL = SESSION_QUOTA_CTE_SQL + "SELECT * FROM quota"


def sampled_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """1,000 (or all, if fewer) distinct sessions spread over start hours in proportion."""
    return sampling.sample_sessions(common.task_cohort(spark, base_dir), _N, _SEED)


SAMPLED_SESSIONS_SQL = SESSION_QUOTA_CTE_SQL + """,
ranked AS (SELECT time_period, session_id,
                  row_number() OVER (PARTITION BY time_period ORDER BY md5('42|' || session_id), session_id) AS rk
           FROM eligible)
SELECT k.time_period, k.session_id FROM ranked k JOIN quota q ON k.time_period = q.time_period WHERE k.rk <= q.quota
"""


def sampled_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cohort row of the sampled sessions."""
    cohort_df = common.task_cohort(spark, base_dir)
    sampled = config.staged(sampling.sample_sessions(cohort_df, _N, _SEED), "sampled-sessions")
    return sampling.sample_detail(cohort_df, sampled)


SAMPLED_DETAIL_SQL = "WITH s AS (" + SAMPLED_SESSIONS_SQL + ") , " + common.COHORT_CTE_SQL.strip()[len("WITH"):] + """
SELECT * FROM cohort WHERE session_id IN (SELECT session_id FROM s)
"""
