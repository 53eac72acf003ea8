import os
import unicodedata
from collections import defaultdict
from datetime import date, datetime

import pytest

from clickscope.operators import activity
from clickscope.plans import activity_queries, common
from tests import builders
from tests.conftest import data_root
from tests.duckdb_check import assert_same_rows

DAY = "2026-03-02"


def at(clock, **rest):
    return {"date": DAY, "user_id": 1, "session_id": "s", "action_time": f"{DAY} {clock}", **rest}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (activity_queries.user_visits, activity_queries.USER_VISITS_SQL),
    (activity_queries.user_retention, activity_queries.USER_RETENTION_SQL),
    (activity_queries.user_profiles, activity_queries.USER_PROFILES_SQL),
    (activity_queries.session_history, activity_queries.SESSION_HISTORY_SQL),
    (activity_queries.billable_clicks, activity_queries.BILLABLE_CLICKS_SQL),
    (activity_queries.paid_clicks, activity_queries.PAID_CLICKS_SQL),
])
def test_query_matches_its_sql(spark, folder, query, sql):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), base, sql)


def test_visits_end_after_more_than_the_gap(spark):
    rows = [at("10:00:00", page_id=None), at("10:00:00", page_id=7), at("10:00:00", page_id=5), at("10:30:00", page_id=9),
            at("10:30:00", page_id=9), at("10:30:00", page_id=9, session_id=None), at("11:00:01"), at("23:59:59", page_id=3),
            {**at("x"), "action_time": "2026-03-03 00:10:00", "page_id": 4}, at("bad"), {**at("10:00:00"), "user_id": None}]
    when = lambda text: datetime.fromisoformat(text)
    assert rows_of(activity.visits(builders.actions(spark, rows))) == [
        (1, when("2026-03-02 10:00:00"), when("2026-03-02 10:30:00"), 5, 5, 9),
        (1, when("2026-03-02 11:00:01"), when("2026-03-02 11:00:01"), 1, None, None),
        (1, when("2026-03-02 23:59:59"), when("2026-03-03 00:10:00"), 2, 3, 4)]


def test_rows_that_differ_only_in_the_column_that_is_set_are_different(spark):
    rows = [at("10:00:00", order_category_ids="5"), at("10:00:00", order_product_ids="5"), at("10:00:00", order_product_ids="5")]
    assert activity.visits(builders.actions(spark, rows)).first().actions == 2


def test_users_may_skip_weeks_and_return(spark):
    # 1 March 2026 is a Sunday.
    days = {1: ["2026-03-01", "2026-03-02", "2026-03-16"], 2: ["2026-03-01", "2026-03-01"], 3: ["2026-03-08"]}
    rows = [{"user_id": user, "action_time": f"{day} 23:59:59"} for user, seen in days.items() for day in seen]
    assert rows_of(activity.weekly_retention(builders.actions(spark, rows))) == sorted([
        (date(2026, 2, 23), 0, 2, 2, 1.0), (date(2026, 2, 23), 1, 1, 2, 0.5), (date(2026, 2, 23), 3, 1, 2, 0.5),
        (date(2026, 3, 2), 0, 1, 1, 1.0)], key=repr)


def no_ads(spark):
    return spark.createDataFrame([], "ts timestamp, province string, city string, user_id bigint, ad_id bigint, is_valid boolean")


def test_profiles_count_repeated_rows_once(spark):
    rows = [at("10:00:00", click_category_id=7), at("10:00:00", click_category_id=7), at("10:00:01", click_category_id=5),
            at("10:00:01", click_product_id=3, session_id=None), at("bad", order_product_ids="3", session_id=""),
            at("10:00:02", pay_category_ids="5", pay_product_ids="3", session_id="t"), at("23:00:00", session_id="u"),
            at("23:00:00", session_id="u"), {**at("x"), "action_time": "2026-03-03 00:00:00"},
            at("bad", user_id=2, session_id=None), at("11:00:00", user_id=None, click_category_id=1), at("11:00:00", user_id=9)]
    users = builders.users(spark, [{"user_id": user} for user in (1, 2, 3)])
    assert rows_of(activity.activity_profile(users, builders.actions(spark, rows), no_ads(spark))) == [
        (1, 3, 2, datetime(2026, 3, 3), 3, 1, 1, 5, 0), (2, 0, 0, None, 0, 0, 0, None, 0), (3, 0, 0, None, 0, 0, 0, None, 0)]


def test_profiles_shuffle_no_session_id_with_each_row(spark):
    plan = activity.activity_profile(builders.users(spark, []), builders.actions(spark, []), no_ads(spark))
    shuffles = [line for line in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in line]
    assert any("row#" in line for line in shuffles) and not any("row#" in line and "session_id#" in line for line in shuffles)


def test_a_click_belongs_to_the_latest_search(spark):
    rows = [at("10:00:00", click_product_id=1), at("10:00:01", search_keyword=" Lamp "), at("10:00:01", click_product_id=1),
            at("10:00:02", search_keyword="  "), at("10:00:02", click_product_id=1), at("10:00:02", click_product_id=1),
            at("10:00:03", search_keyword="pen"), at("10:00:03", search_keyword="cup"), at("10:00:09", click_product_id=1),
            at("10:00:09", click_product_id=1, session_id="t"), at("bad", click_product_id=1)]
    assert rows_of(activity.clicks_after_searches(builders.actions(spark, rows))) == [("cup", 1, 1, 1), ("lamp", 1, 2, 1)]


def test_search_clicks_equal_a_plain_walk_through_each_session(spark, sf001):
    sessions = defaultdict(list)
    for r in set(common.actions(spark, sf001).collect()):
        try:
            t = datetime.strptime(r.action_time, "%Y-%m-%d %H:%M:%S") if len(r.action_time or "") == 19 else None
        except ValueError:
            t = None
        if t and r.session_id:
            term = " ".join(unicodedata.normalize("NFKC", r.search_keyword or "").lower().split())
            sessions[r.session_id].append((t, term, r.click_product_id))
    expected = defaultdict(list)
    for session, events in sessions.items():
        for t, _, product in events:
            searches = [(s, term) for s, term, _ in events if term and s <= t]
            if product is not None and searches:
                latest = max(searches)[0]
                expected[min(term for s, term in searches if s == latest), product].append(session)
    found = {(r.term, r.product_id): (r.clicks, r.sessions) for r in activity_queries.search_clicks(spark, sf001).collect()}
    assert found == {key: (len(held), len(set(held))) for key, held in expected.items()}


def test_no_actions_give_no_visits_weeks_or_clicks(spark):
    none = builders.actions(spark, [])
    for report in (activity.visits, activity.weekly_retention, activity.clicks_after_searches):
        assert report(none).count() == 0
