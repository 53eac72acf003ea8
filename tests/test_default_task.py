"""Single-task queries find their task in the stored ones, whatever ids these have."""

import pyarrow.parquet
import pytest

from clickscope.operators import tasks as task_ops
from clickscope.plans import cohort_queries as cq, job_queries as jq, sampling_queries as spq, session_queries as sq
from tests import builders
from tests.duckdb_check import assert_same_rows

# Task parameters made up for the test.
PARAMS = {
    3: '{"ages": [20], "genders": ["female"], "professionals": ["nurse"], "cities": ["Arlenford"]}',
    5: '{"ages": [20, 60], "genders": [], "professionals": ["nurse"], "cities": ["Arlenford"]}',
    8: '{"ages": [25, 60], "genders": ["female"], "professionals": ["nurse"], "cities": ["Arlenford"]}',
    9: '{"ages": [20, 30], "genders": ["male"], "professionals": ["nurse"], "cities": ["Arlenford"]}',
}

QUERIES = [
    (cq.default_cohort_action_count, cq.DEFAULT_COHORT_ACTION_COUNT_SQL),
    (cq.published_cohort, cq.DEFAULT_COHORT_SQL),
    (cq.default_hour_slice, cq.DEFAULT_HOUR_SLICE_SQL),
    (cq.default_cohort, cq.DEFAULT_COHORT_SQL),
    (cq.default_cohort_preview, cq.DEFAULT_COHORT_PREVIEW_SQL),
    (spq.hourly_quota, spq.HOURLY_QUOTA_SQL),
    (sq.duration_histogram_contiguous, sq.DURATION_HISTOGRAM_CONTIGUOUS_SQL),
    (jq.daily_profile, jq.DAILY_PROFILE_SQL),
    (jq.sample_run, jq.SAMPLE_RUN_SQL),
    (sq.duration_histogram, sq.DURATION_HISTOGRAM_SQL),
    (sq.packed_stats, sq.PACKED_STATS_SQL),
    (spq.hourly_share, spq.HOURLY_SHARE_SQL),
    (spq.sampled_actions, spq.SAMPLED_ACTIONS_SQL),
    (spq.sampled_detail, spq.SAMPLED_DETAIL_SQL),
    (spq.sampled_sessions, spq.SAMPLED_SESSIONS_SQL),
    (spq.sampled_summary, spq.SAMPLED_SUMMARY_SQL),
    (sq.stats_row, sq.STATS_ROW_SQL),
    (jq.full_run, jq.FULL_RUN_SQL),
    (sq.stats_row_contiguous, sq.STATS_ROW_CONTIGUOUS_SQL),
    (sq.bucket_shares, sq.BUCKET_SHARES_SQL),
    (sq.session_count, sq.SESSION_COUNT_SQL),
    (sq.metrics, sq.METRICS_SQL),
    (sq.durations, sq.DURATIONS_SQL),
    (jq.profile_run, sq.STATS_ROW_SQL),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    users = [{"user_id": u, "age": 20 + u, "professional": "nurse", "city": "Arlenford",
              "sex": "female" if u % 2 else "male"} for u in range(12)]
    actions = [row | {"user_id": u, "search_keyword": f"word {u}"} for u in range(12)
               for row in builders.session_of(60 * u, f"s{u}", "2026-03-14", 20)]
    for name, df in (("user_info", builders.users(spark, users)), ("task", builders.tasks(spark, PARAMS)),
                     ("user_visit_action", builders.actions(spark, actions))):
        pyarrow.parquet.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def test_the_first_runnable_task_with_most_criteria_is_the_default(spark):
    assert task_ops.default_task(builders.tasks(spark, PARAMS)) == 8
    with pytest.raises(task_ops.InvalidTask):
        task_ops.default_task(builders.tasks(spark, {3: PARAMS[3]}))


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_runs_without_a_fixed_task_id(spark, base, query, sql):
    assert assert_same_rows(query(spark, base), base, sql) > 0
