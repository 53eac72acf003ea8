import os

import pytest

from clickscope.config import fresh_dir
from clickscope.plans import activity_queries, common
from clickscope.sources import history
from tests import builders
from tests.conftest import data_root
from tests.duckdb_check import duckdb_rows


def test_a_session_collects_its_rows_from_all_dates(spark):
    first, late = "2026-03-02", "2026-03-04"
    row = lambda day, clock, user, **rest: {"date": day, "session_id": "s", "user_id": user, "action_time": f"{first} {clock}", **rest}
    rows = [row(first, "10:00:00", 1, click_product_id=3), row(first, "10:00:00", 1, click_product_id=3),
            row(late, "09:00:00", None, search_keyword=""), row(late, "bad", 1, pay_category_ids="")]
    store = fresh_dir(spark, "history")
    history.add_session_day(builders.actions(spark, rows), first, store)
    history.add_session_day(builders.actions(spark, rows), late, store)
    history.add_session_day(builders.actions(spark, rows), late, store)  # changes nothing
    found = history.session_table(spark, store).collect()
    assert len(found) == 1 and found[0].user_id == 1 and found[0].last_date == late
    assert tuple(found[0][2:7]) == (3, 1, 1, 0, 1) and [found[0].start_time.hour, found[0].end_time.hour] == [9, 10]
    # The date comes again with other rows: they replace what it gave, also where none are left.
    history.add_session_day(builders.actions(spark, [row(late, "11:00:00", 2)]), late, store)
    again = history.session_table(spark, store).first()
    assert again.user_id is None and again.actions == 2 and again.payments == 0
    history.add_session_day(builders.actions(spark, []), late, store)
    assert history.session_table(spark, store).first().last_date == first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_users_lie_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    exact = {row[0]: row[1:] for row in duckdb_rows(base, activity_queries.ACTIVE_USERS_SQL)}
    found = {r.activity_date: tuple(r)[1:] for r in activity_queries.active_users(spark, base).collect()}
    assert found.keys() == exact.keys()
    for day, numbers in exact.items():
        assert found[day] == pytest.approx(numbers, rel=0.05)


def test_many_users_are_counted_once_over_days_and_loads(spark):
    users = spark.range(40_000).selectExpr("id AS user_id", "id % 3 AS k")
    day = lambda d: f"2026-03-0{d}"
    rows = users.selectExpr("user_id", f"'{day(3)}' AS date", f"concat('2026-03-0', 1 + k, ' 08:00:00') AS action_time")
    store = fresh_dir(spark, "active")
    history.add_active_users(rows, store)
    history.add_active_users(rows.selectExpr("user_id", f"'{day(4)}' AS date", f"'{day(3)} 09:00:00' AS action_time"), store)
    found = {r.activity_date.day: tuple(r)[1:] for r in history.active_users(spark, store).collect()}
    assert found[1] == pytest.approx((13_334,) * 3, rel=0.05) and found[2] == pytest.approx((13_333, 26_667, 26_667), rel=0.05)
    assert found[3] == pytest.approx((40_000,) * 3, rel=0.05)
