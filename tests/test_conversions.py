from datetime import datetime, timedelta

from clickscope import schemas
from clickscope.config import fresh_dir
from clickscope.streaming import billing, conversions
from tests import builders

NOON = datetime(2026, 3, 2, 12)


def click(ad, hours, published=None, user=1):
    """A record of the ad-click log, made up for the test; times are hours after noon."""
    millis = int((NOON + timedelta(hours=hours) - datetime(1970, 1, 1)).total_seconds() * 1000)
    return 0, ad, NOON + timedelta(hours=hours if published is None else published), f"{millis} p c {user} {ad}"


def payment(hours, user=1, arrived=None, **rest):
    at = NOON + timedelta(hours=hours)
    return {"date": arrived or f"{at:%Y-%m-%d}", "user_id": user, "action_time": f"{at:%Y-%m-%d %H:%M:%S}",
            "pay_product_ids": "5", **rest}


def test_a_click_is_paid_once_however_the_logs_arrive(spark):
    work = fresh_dir(spark, "conversions")

    def arrive(clicks, payments):
        spark.createDataFrame(clicks, schemas.AD_LOG).coalesce(1).write.mode("append").parquet(f"{work}/log")
        builders.actions(spark, payments).coalesce(1).write.mode("append").parquet(f"{work}/actions")
        billing.billing_stream(spark, f"{work}/log", f"{work}/clicks", f"{work}/billing").awaitTermination()
        conversions.conversion_stream(spark, f"{work}/clicks", f"{work}/actions", f"{work}/paid", f"{work}/checkpoint").awaitTermination()
        return sorted(r.ad_id for r in conversions.read_paid_clicks(spark, f"{work}/paid").collect())

    # Payments at the click's own time, a day later to the second, before it, by somebody else and without a user.
    clicks = [click(1, 0), click(2, -24), click(3, 1), click(4, 0, user=2), click(5, -23.999)]
    assert arrive(clicks, [payment(0), payment(0), payment(0, user=3), payment(0, user=None)]) == [1, 5]
    # The payment arrives after the click, and the other way round; a click is delivered again.
    assert arrive([click(1, 0, 1), click(6, 5, user=4)], [payment(20), payment(6, user=4), payment(30, user=5)]) == [1, 3, 5, 6]
    assert arrive([click(7, 29, user=5)], [payment(21)]) == [1, 3, 5, 6, 7]


def test_wrong_clocks_and_bad_times_stop_nothing(spark):
    work = fresh_dir(spark, "conversions")
    log = [click(1, 0), (0, 2, NOON, "9223372036854775 p c 1 2"), (0, 3, NOON, None)]
    paid = [payment(1), {**payment(1), "action_time": "9999-12-31 23:59:59"}, {**payment(1), "action_time": None},
            {**payment(1), "action_time": "2026-02-30 10:00:00"}]
    kinds = billing.sorted_out(spark.createDataFrame(log, schemas.AD_LOG))
    found = conversions.paid_clicks(kinds, builders.actions(spark, paid))
    assert [r.ad_id for r in found.collect()] == [1]
    found.limit(0).write.parquet(f"{work}/none")
    assert conversions.read_paid_clicks(spark, f"{work}/none").count() == 0


def test_a_busy_users_clicks_meet_two_payments_of_a_day(spark):
    work = fresh_dir(spark, "conversions")
    clicked = range(-48, 96, 5)
    paid = [day + minute / 60 for day in (0, 50) for minute in range(0, 600, 2)]
    spark.createDataFrame([click(100 + h, h) for h in clicked], schemas.AD_LOG).write.parquet(f"{work}/log")
    builders.actions(spark, [payment(h) for h in paid]).write.parquet(f"{work}/actions")
    billing.billing_stream(spark, f"{work}/log", f"{work}/clicks", f"{work}/billing").awaitTermination()
    query = conversions.conversion_stream(spark, f"{work}/clicks", f"{work}/actions", f"{work}/paid", f"{work}/checkpoint")
    query.awaitTermination()
    followed = [100 + h for h in clicked if any(h <= p < h + 24 for p in paid)]
    assert sorted(r.ad_id for r in conversions.read_paid_clicks(spark, f"{work}/paid").collect()) == followed
    remembered = max(op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"])
    assert remembered <= len(clicked) + 2 * 3  # 600 payments on three days
