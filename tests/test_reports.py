import os
import unicodedata
from datetime import date, datetime, timedelta

import pytest

from clickscope.operators import batch, reports, task_reports
from clickscope.plans import common, report_queries
from tests import builders
from tests.conftest import data_root
from tests.duckdb_check import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (report_queries.product_conversion, report_queries.PRODUCT_CONVERSION_SQL),
    (report_queries.ad_clicks_by_area, report_queries.AD_CLICKS_BY_AREA_SQL),
    (report_queries.ad_click_conversions, report_queries.AD_CLICK_CONVERSIONS_SQL),
    (report_queries.ad_clicks_with_subtotals, report_queries.AD_CLICKS_WITH_SUBTOTALS_SQL),
    (report_queries.page_flow, report_queries.PAGE_FLOW_SQL),
    (report_queries.top_categories, report_queries.TOP_CATEGORIES_SQL),
    (report_queries.purchase_funnel, report_queries.PURCHASE_FUNNEL_SQL),
])
def test_report_matches_its_sql(spark, folder, query, sql):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), base, sql)


def test_product_users_are_counted_once(spark):
    # Rows made up for the test: stray commas, a word among the ids, a repeated row and a user without id.
    rows = [{"user_id": 1, "click_product_id": 5}] * 2 + [
        {"user_id": 1, "order_product_ids": ",5,5,x,99999999999999999999,"}, {"user_id": None, "pay_product_ids": "8"}]
    catalog = spark.createDataFrame([(5, "pen", "1"), (6, "cup", None)], "product_id long, product_name string, product_status string")
    found = reports.product_conversion(builders.actions(spark, rows), catalog).orderBy("product_id").collect()
    assert [tuple(r) for r in found] == [
        (5, True, "pen", "1", 1, 1, 0), (6, True, "cup", None, 0, 0, 0), (8, False, None, None, 0, 0, 0)]


def test_replayed_ad_clicks_count_once(spark):
    # Clicks made up for the test; the second row replays the first.
    at = datetime(2026, 3, 1, 23, 59)
    rows = [(1, at, "p", "c", 1, 7, True), (2, at, "p", "c", 1, 7, True), (3, at, "p", "c", 2, 7, True), (4, None, None, None, None, None, False)]
    clicks = spark.createDataFrame(
        rows, "log_offset long, ts timestamp, province string, city string, user_id long, ad_id long, is_valid boolean")
    found = reports.daily_clicks_by_area(clicks).collect()
    assert len(found) == 1 and found[0].clicks == 2 and isinstance(found[0].click_date, date)


CLICKS = "log_offset long, ts timestamp, province string, city string, user_id long, ad_id long, is_valid boolean"


def test_a_click_converts_by_a_payment_of_its_user_within_a_day(spark):
    # Clicks and payments made up for the test.
    noon = datetime(2026, 3, 1, 12)
    late = timedelta(milliseconds=1)
    clicks = [(1, noon, "p", "c", 1, 7, True), (2, noon + late, "p", "c", 1, 7, True),
              (3, noon - timedelta(days=1), "p", "c", 1, 8, True), (4, noon - timedelta(days=1) + late, "p", "c", 1, 9, True),
              (5, noon, "p", "c", 2, 7, True)]
    paid = [{"user_id": 1, "action_time": "2026-03-01 12:00:00", "pay_product_ids": "5"}] * 2
    found = reports.ad_conversions(spark.createDataFrame(clicks, CLICKS), builders.actions(spark, paid))
    assert sorted(map(tuple, found.collect())) == [(7, 3, 1), (8, 1, 0), (9, 1, 1)]


def test_search_terms_equal_a_plain_count(spark, sf001):
    sessions: dict[str, dict[str, list]] = {}
    clicks: dict[str, list] = {}
    table = common.actions(spark, sf001)
    odd = builders.actions(spark, [  # spellings of one term, made up for the test
        {"session_id": "s1", "action_time": "2026-03-01 10:00:00", "search_keyword": "  Caf\u00e9\u3000LAMP "},
        {"session_id": "s1", "action_time": "2026-03-01 10:00:00", "click_product_id": 1},
        {"session_id": "s2", "action_time": "2026-03-01 10:00:01", "search_keyword": "cafe\u0301 \uff4camp"},
        {"session_id": "s2", "action_time": "2026-03-01 10:00:00", "click_product_id": 1},
        {"session_id": "s3", "action_time": "bad", "search_keyword": "caf\u00e9 lamp"},
        {"session_id": "", "search_keyword": "caf\u00e9 lamp"}, {"session_id": "s4", "search_keyword": " "}])
    both = table.unionByName(odd)
    for r in both.collect():
        if not r.session_id:
            continue
        try:
            at = datetime.strptime(r.action_time or "", "%Y-%m-%d %H:%M:%S") if len(r.action_time or "") == 19 else None
        except ValueError:
            at = None
        if r.search_keyword is not None:
            term = " ".join(unicodedata.normalize("NFKC", r.search_keyword).lower().split())
            sessions.setdefault(term, {}).setdefault(r.session_id, []).append(at)
        if at and (r.click_category_id is not None or r.click_product_id is not None):
            clicks.setdefault(r.session_id, []).append(at)
    sessions.pop("", None)
    followed = lambda s, times: any(c >= t for c in clicks.get(s, []) for t in times if t)
    expected = {t: (len(by), sum(followed(s, times) for s, times in by.items())) for t, by in sessions.items()}
    found = {r.term: (r.sessions, r.click_sessions) for r in reports.search_terms(both).collect()}
    assert found == expected and found["caf\u00e9 lamp"] == (3, 1)


@pytest.fixture
def shared_session(spark):
    """Session s belongs to users of two profiles; task 1 takes both, task 2 only the first, task 3 nobody."""
    def row(user, clock, **rest):
        return {"user_id": user, "session_id": "s", "action_time": f"2026-03-01 10:00:{clock}", **rest}

    rows = [row(1, "00", page_id=1, click_product_id=5), row(2, "01", page_id=2, order_category_ids=",4,4,x"),
            row(1, "02", page_id=3, pay_category_ids="4"), row(1, "02", page_id=3, pay_category_ids="4")]
    users = builders.users(spark, [{"user_id": 1, "age": 30, "sex": "female"}, {"user_id": 2, "age": 30, "sex": "male"}])
    tasks = builders.tasks(spark, {1: "{}", 2: '{"genders": ["female"]}', 3: '{"ages": [1, 2]}', 4: "broken"})
    return builders.actions(spark, rows), users, tasks


def test_task_reports_see_only_the_cohorts_part_of_a_shared_session(shared_session):
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(task_reports.page_flow(*shared_session)) == [(1, 1, 2, 1), (1, 2, 3, 1), (2, 1, 3, 1)]
    assert rows(task_reports.purchase_funnel(*shared_session)) == [(1, 1, 1, 1, 1), (2, 1, 1, 0, 0), (3, 0, 0, 0, 0)]
    assert rows(task_reports.top_categories(*shared_session)) == [
        (1, "order", 1, 4, 2), (1, "pay", 1, 4, 2), (2, "pay", 1, 4, 2)]


def test_all_task_batches_see_only_the_cohorts_part_of_a_shared_session(shared_session):
    assert sorted(map(tuple, batch.cohort_sizes(*shared_session).collect())) == [(1, 2, 4, 1, 1), (2, 1, 3, 1, 1), (3, 0, 0, 0, 0)]
    stats = {r.task_id: r for r in batch.all_task_stats(*shared_session).collect()}
    assert [(stats[t].session_count, stats[t].step_1_3, stats[t].step_4_6) for t in (1, 2, 3)] == [(1, 0, 1), (1, 1, 0), (0, 0, 0)]
    assert stats[4].status == "invalid" and stats[4].session_count is None
