"""Plan shape: built-in expressions only, filters at the scan, bounded per-hour ranking."""

import os
import re

import pytest

from clickscope.operators import sampling
from clickscope.plans import (
    common,
    cohort_queries as cq,
    job_queries as jq,
    logprep_queries as lq,
    packed_queries as pq,
    report_queries as rq,
    sampling_queries as spq,
    session_queries as sq,
    stream_queries as stq,
)
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_QUERIES = [
    cq.default_cohort, cq.default_cohort_preview, cq.default_hour_slice, sq.metrics, sq.stats_row,
    sq.bucket_shares, sq.packed_stats, spq.sampled_actions, spq.sampled_sessions, spq.sampled_detail,
    spq.sampled_summary, jq.all_tasks_profile, jq.all_cohort_sizes, jq.daily_profile, jq.task_validation,
    lq.normalized_times, lq.activity_by_key, lq.cleaned_actions, lq.late_rows, lq.time_quality,
    lq.product_attributes, pq.unpacked_stats, pq.updated_field, pq.matching_reported_count,
    stq.ingested_clicks, stq.published_lines,
]


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_evaluation(spark, base, query):
    plan = _plan(query(spark, base))
    assert not any(node in plan for node in PYTHON_NODES)


def test_cohort_criteria_reach_the_user_scan(spark, base):
    plan = _plan(cq.default_cohort(spark, base))
    assert "GreaterThanOrEqual(age,25)" in plan and "LessThanOrEqual(age,60)" in plan
    assert "In(professional," in plan and "In(city," in plan and "EqualTo(sex,female)" in plan


def test_hour_slice_is_pushed_as_a_prefix(spark, base):
    assert "StringStartsWith(action_time,2026-03-14 20)" in _plan(cq.default_hour_slice(spark, base))


def test_session_sample_limits_candidates_before_the_shuffle(spark, base):
    plan = spq.sampled_sessions(spark, base)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_session_metrics_use_hash_aggregation(spark, base):
    plan = _plan(sq.metrics(spark, base))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_scan_reads_only_needed_columns(spark, base):
    plan = _plan(sq.stats_row(spark, base))
    assert "ReadSchema: struct<user_id:bigint,session_id:string,action_time:string>" in plan


def test_time_range_bounds_reach_the_scan(spark, base):
    plan = _plan(lq.actions_in_range(spark, base))
    assert "GreaterThan(action_time,2026-03-10 00:00:00)" in plan and "LessThan(action_time,2026-03-11 00:00:00)" in plan


def test_session_draw_ranks_within_hash_groups_first(spark, base):
    plan = _plan(spq.sampled_sessions(spark, base))
    assert re.search(r"WindowGroupLimit \[time_period#\d+, salt#\d+\], .*Partial", plan)


def test_row_draw_never_ranks_an_hour_of_rows(spark, base):
    plan = _plan(sampling.drawn_positions(common.task_cohort(spark, base)))
    # Windows keyed by the hour alone run over the per-prefix table only.
    hour_only = re.findall(r"windowspecdefinition\(time_period#\d+, (\w+)#\d+ ASC", plan)
    assert hour_only and set(hour_only) == {"prefix"}


def test_stored_samples_are_broadcast_for_their_size(spark, base):
    for query in (spq.sampled_actions, spq.sampled_detail):
        plan = query(spark, base)._jdf.queryExecution().sparkPlan().toString()
        assert re.search(r"BroadcastHashJoin .*LeftSemi, BuildRight", plan)


def test_preview_cut_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # else filters are cut short
    plan = cq.default_cohort_preview(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThanOrEqual(action_time" in plan and "StringStartsWith(action_time" in plan


@pytest.mark.parametrize("query", [
    rq.page_flow, rq.purchase_funnel, rq.search_terms,
], ids=lambda q: q.__name__)
def test_reports_scan_the_log_once(spark, base, query):
    plan = query(spark, base)._jdf.queryExecution().sparkPlan().toString()
    assert len(re.findall(r"FileScan parquet .*session_id", plan)) == 1


WHOLE_JOINS = [
    cq.actions_with_users, cq.default_cohort,
    cq.actions_of_age_range,
    cq.actions_of_cities,
    cq.actions_of_genders,
    cq.actions_of_professions,
]


@pytest.mark.parametrize("query", WHOLE_JOINS, ids=lambda q: q.__name__)
def test_actions_are_streamed_past_the_profiles(spark, base, query):
    plan = _plan(query(spark, base))
    assert re.search(r"ShuffledHashJoin .*Inner, BuildRight", plan) and "SortMergeJoin" not in plan
