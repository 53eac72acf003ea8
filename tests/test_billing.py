from datetime import datetime, timedelta

from clickscope import schemas
from clickscope.config import fresh_dir
from clickscope.streaming import billing

NOON = datetime(2026, 3, 2, 12)


def record(offset, published, clicked=NOON, ad=7):
    """A delivery of a made-up click; times are hours after noon."""
    millis = int((clicked - datetime(1970, 1, 1)).total_seconds() * 1000)
    return 0, offset, NOON + timedelta(hours=published), f"{millis} p c 1 {ad}"


def test_each_click_is_billed_once_across_restarts(spark):
    work = fresh_dir(spark, "billing")

    def deliver(*rows):
        spark.createDataFrame(rows, schemas.AD_LOG).coalesce(1).write.mode("append").parquet(f"{work}/log")
        billing.billing_stream(spark, f"{work}/log", f"{work}/clicks", f"{work}/checkpoint").awaitTermination()
        return sorted(r.ad_id for r in billing.read_billable(spark, f"{work}/clicks").collect())

    ahead = NOON + timedelta(hours=3)
    # Twice in one batch, a click stamped ahead of its delivery, and malformed text twice.
    assert deliver(record(1, 0), record(2, 1), record(3, 0, ahead, ad=8), (0, 4, NOON, "x"), (0, 5, NOON, "x")) == [7, 8]
    # Just within the delay, a day later; another click comes late only.
    assert deliver(record(6, 24), record(7, 24, ahead, ad=8), record(8, 24.001, ad=9)) == [7, 8]
    assert deliver(record(9, 30), record(10, 30, NOON + timedelta(hours=29), ad=10)) == [7, 8, 10]
    # The same part of the log once more, long after.
    assert deliver(record(11, 90, NOON + timedelta(hours=90), ad=11)) == [7, 8, 10, 11]
    assert deliver(record(1, 0), record(10, 30, NOON + timedelta(hours=29), ad=10)) == [7, 8, 10, 11]
    assert sorted(r.log_offset for r in billing.read_late(spark, f"{work}/clicks").collect()) == [8, 9]
    assert [r.value for r in billing.read_malformed(spark, f"{work}/clicks").collect()] == ["x", "x"]


def test_click_times_at_the_end_of_the_range_are_billable(spark):
    rows = [(0, 1, NOON, "9223372036854775 p c 1 2"), (0, 2, NOON, "0 p c 1 2"), (0, 3, NOON, None)]
    found = billing.sorted_out(spark.createDataFrame(rows, schemas.AD_LOG)).selectExpr("kind", "log_offset").collect()
    assert list(map(tuple, found)) == [("billable", None), ("late", 2), ("malformed", 3)]
