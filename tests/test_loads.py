import os
import tempfile

from pyspark.sql import functions as F

from clickscope.sources import loads
from tests import builders


def test_action_load_quarantines_and_replaces_one_date(spark):
    work = tempfile.mkdtemp(prefix="load-")
    raw = os.path.join(work, "raw")
    # Rows made up for the test: missing session ids and stray commas on purpose.
    rows = [
        {"date": "2026-03-01", "session_id": "a", "action_time": "2026-03-01 10:00:00", "pay_product_ids": ",,3,5,"},
        {"date": "2026-03-01", "session_id": "", "action_time": "2026-03-01 10:00:00"},
        {"date": "2026-03-02", "session_id": None, "action_time": "2026-03-02 10:00:00"},
        {"date": "2026-03-02", "session_id": "b", "action_time": "2026-03-01 23:59:59"},
        {"date": "2026-03-02", "session_id": "b", "action_time": "bad"},
    ]
    builders.actions(spark, rows).write.parquet(raw)
    target, quarantine = os.path.join(work, "table"), os.path.join(work, "quarantine")
    loads.load_actions(spark, raw, target, quarantine)
    loaded = loads.read_loaded_actions(spark, target)
    assert loaded.count() + loads.read_quarantined_actions(spark, quarantine).count() == len(rows)
    first = loaded.where("session_id = 'a'").collect()[0]
    assert first.pay_product_ids == "3,5" and first.is_valid is True
    assert loaded.where("date = '2026-03-02'").count() == 2
    assert loaded.where("not is_valid").count() == 1

    raw2 = os.path.join(work, "raw2")
    builders.actions(spark, [{"date": "2026-03-02", "session_id": "c", "action_time": "2026-03-02 11:00:00"}]) \
        .write.parquet(raw2)
    loads.load_actions(spark, raw2, target, os.path.join(work, "quarantine2"))
    again = loads.read_loaded_actions(spark, target)
    assert sorted(r.session_id for r in again.collect()) == ["a", "c"]
    assert again.where(F.col("date") == "2026-03-01").count() == 1


def test_user_load_strips_commas_only_at_the_ends(spark):
    work = tempfile.mkdtemp(prefix="users-")
    # Usernames made up for the test.
    builders.users(spark, [{"user_id": 1, "username": ",,ann7,"}, {"user_id": 2, "username": ","},
                           {"user_id": 3, "username": "b,o b"}, {"user_id": 4}]).write.parquet(f"{work}/raw")
    loads.load_users(spark, f"{work}/raw", f"{work}/users")
    got = {r.user_id: r.username for r in loads.read_loaded_users(spark, f"{work}/users").collect()}
    assert got == {1: "ann7", 2: "", 3: "b,o b", 4: None}


def test_daily_slice_prunes_date_partitions_of_the_loaded_table(spark):
    from clickscope.operators import logprep
    work = tempfile.mkdtemp(prefix="prune-")
    raw = os.path.join(work, "raw")
    rows = [{"date": f"2026-03-0{d}", "session_id": "s", "action_time": f"2026-03-0{d} 10:00:00"} for d in (1, 2, 3)]
    builders.actions(spark, rows).write.parquet(raw)
    loads.load_actions(spark, raw, f"{work}/table", f"{work}/quarantine")
    sliced = logprep.daily_slice(loads.read_loaded_actions(spark, f"{work}/table"), days_ago=1, as_of="2026-03-03")
    assert [r.date for r in sliced.collect()] == ["2026-03-02"]
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "(date#" in plan and "= 2026-03-02)" in plan


def test_reloading_a_date_replaces_both_outputs(spark):
    work = tempfile.mkdtemp(prefix="reload-")
    good = {"session_id": "a", "action_time": "2026-03-01 10:00:00"}
    bad = {"session_id": "", "action_time": "2026-03-01 11:00:00"}  # made up for the test

    def load(name, rows):
        builders.actions(spark, rows).repartition(4).write.parquet(f"{work}/{name}")
        loads.load_actions(spark, f"{work}/{name}", f"{work}/table", f"{work}/quarantine")
        count = lambda df: {r.date: r["count"] for r in df.groupBy("date").count().collect()}
        return (count(loads.read_loaded_actions(spark, f"{work}/table")),
                count(loads.read_quarantined_actions(spark, f"{work}/quarantine")))

    first, second = {"date": "2026-03-01"}, {"date": "2026-03-02"}
    assert load("one", [first | good, first | bad, second | good, second | bad]) == (
        {"2026-03-01": 1, "2026-03-02": 1}, {"2026-03-01": 1, "2026-03-02": 1})
    assert load("only-good", [first | good]) == ({"2026-03-01": 1, "2026-03-02": 1}, {"2026-03-02": 1})
    assert load("only-bad", [second | bad]) == ({"2026-03-01": 1}, {"2026-03-02": 1})
    files = [f for f in os.listdir(f"{work}/table/date=2026-03-01") if f.endswith(".parquet")]
    assert len(files) == 1
