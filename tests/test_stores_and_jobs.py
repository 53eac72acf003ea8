import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickscope.operators import batch, sessions
from clickscope.operators import tasks as task_ops
from clickscope.plans import common, jobs
from clickscope.sources import stores
from tests.conftest import data_root


def _fresh():
    return tempfile.mkdtemp(prefix="store-")


def _inputs(spark, folder="sf0.01"):
    base = os.path.join(data_root(), folder)
    return common.actions(spark, base), common.users(spark, base), common.tasks(spark, base)


def test_stats_store_replaces_a_rerun_and_keeps_other_tasks(spark):
    path = os.path.join(_fresh(), "stats")
    row = spark.createDataFrame([(1, 5) + (1.0,) * 15], stores.schemas.STATS)
    stores.write_stats(row, path)
    stores.write_stats(row.withColumn("task_id", F.lit(2)), path)
    stores.write_stats(row.withColumn("session_count", F.lit(9)), path)
    got = {r.task_id: r.session_count for r in stores.read_stats(spark, path).collect()}
    assert got == {1: 9, 2: 5}


def test_stats_store_maps_columns_by_position(spark):
    path = os.path.join(_fresh(), "stats")
    renamed = spark.createDataFrame([(3, 4) + (2.0,) * 15], ",".join(f"c{i} {t}" for i, t in
                                                                     enumerate(["int", "int"] + ["double"] * 15)))
    stores.write_stats(renamed, path)
    r = stores.read_stats(spark, path).collect()[0]
    assert (r.task_id, r.session_count, r.step_60) == (3, 4, 2.0)
    with pytest.raises(ValueError):
        stores.write_stats(renamed.drop("c16"), path)


@pytest.mark.parametrize("table", ["session_aggr_stat", "app.qualified_stat"])
def test_stats_store_over_jdbc(spark, table):
    target = stores.JdbcTable("jdbc:derby:memory:clickscope_stats;create=true", table,
                              {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    except Exception:
        pytest.skip("no embedded Derby driver on this classpath")
    row = spark.createDataFrame([(1, 5) + (1.0,) * 15], stores.schemas.STATS)
    stores.write_stats(row, target, [1])
    stores.write_stats(row.withColumn("task_id", F.lit(2)), target, [2])
    stores.write_stats(row.withColumn("session_count", F.lit(8)), target, [1])
    got = {r.task_id: r.session_count for r in stores.read_stats(spark, target).collect()}
    assert got == {1: 8, 2: 5}
    # A write that fails half-way leaves the earlier rows.
    broken = row.withColumn("session_count", F.raise_error(F.lit("made up for the test")).cast("int"))
    with pytest.raises(Exception, match="made up for the test"):
        stores.write_stats(broken, target, [1])
    got = {r.task_id: r.session_count for r in stores.read_stats(spark, target).collect()}
    assert got == {1: 8, 2: 5}
    stores.write_stats(row.limit(0), target, [1])
    assert [r.task_id for r in stores.read_stats(spark, target).collect()] == [2]


def test_full_run_twice_replaces_rows(spark):
    actions, users, tasks = _inputs(spark)
    root = _fresh()
    targets = jobs.Targets(f"{root}/stats", f"{root}/summary", f"{root}/detail")
    first = {r.table_name: r.row_count for r in jobs.run_task(spark, actions, users, tasks, 104, targets).collect()}
    jobs.run_task(spark, actions, users, tasks, 106, targets)
    again = {r.table_name: r.row_count for r in jobs.run_task(spark, actions, users, tasks, 104, targets).collect()}
    assert first == again and first["session_aggr_stat"] == 1
    cohort = task_ops.load_criteria(tasks, 104)
    from clickscope.operators import cohort as cohort_ops
    c = cohort_ops.cohort(actions, users, cohort)
    eligible = sessions.session_metrics(c).where("session_id is not null and start_time is not null").count()
    assert first["session_sample_summary"] == min(1000, eligible)
    detail = stores.read_sample_detail(spark, targets.detail).where("task_id = 104")
    summary = stores.read_sample_summary(spark, targets.summary).where("task_id = 104")
    assert detail.select("session_id").distinct().count() == summary.count()
    assert stores.read_stats(spark, targets.stats).count() == 2
    assert not spark.catalog.tableExists(jobs.cohort_view_name(104))


def test_invalid_task_fails_before_any_write(spark):
    actions, users, tasks = _inputs(spark)
    root = _fresh()
    targets = jobs.Targets(f"{root}/stats", f"{root}/summary", f"{root}/detail")
    with pytest.raises(task_ops.InvalidTask):
        jobs.run_task(spark, actions, users, tasks, 110, targets)
    assert os.listdir(root) == []


def test_all_task_profile_equals_single_task_rows(spark):
    actions, users, tasks = _inputs(spark, "odd")
    from clickscope.operators import cohort as cohort_ops
    everything = {r.task_id: r for r in batch.all_task_stats(actions, users, tasks).collect()}
    report = {r.task_id: r.is_valid for r in task_ops.validation_report(tasks).collect()}
    assert set(everything) == set(report)
    for task_id in (102, 104, 108, 114, 117, 123, 127):
        single = sessions.session_stats(
            cohort_ops.cohort(actions, users, task_ops.load_criteria(tasks, task_id)), task_id).collect()[0]
        assert tuple(everything[task_id])[1:] == tuple(single) and everything[task_id].status == "ok"
    for task_id, ok in report.items():
        if not ok:
            assert everything[task_id].status == "invalid" and everything[task_id].session_count is None


def test_cohort_sizes(spark):
    actions, users, tasks = _inputs(spark, "odd")
    from clickscope.operators import cohort as cohort_ops
    sizes = {r.task_id: r for r in batch.cohort_sizes(actions, users, tasks).collect()}
    for task_id in (102, 104, 108):
        c = cohort_ops.cohort(actions, users, task_ops.load_criteria(tasks, task_id))
        r = sizes[task_id]
        assert r.actions == c.count()
        assert r.cohort_users == c.select("user_id").distinct().count()
        assert r.sessions == sessions.session_count(c).collect()[0][0]
        assert r.eligible_sessions <= r.sessions <= r.actions
    assert sizes[108].actions == 0


def test_daily_profile_sums_steps_per_date(spark):
    actions, users, tasks = _inputs(spark)
    from clickscope.operators import cohort as cohort_ops
    c = cohort_ops.cohort(actions, users, task_ops.load_criteria(tasks, 104))
    daily = batch.daily_stats(c, 104).collect()
    dates = {r.date for r in c.select("date").distinct().collect()}
    assert {r.date for r in daily} == dates
    for r in daily:
        assert sum(tuple(r)[-6:]) == r.session_count


def test_all_task_batch_saves_one_row_per_ok_task(spark):
    actions, users, tasks = _inputs(spark)
    path = os.path.join(_fresh(), "stats")
    first = batch.profile_all_tasks(actions, users, tasks, path).collect()
    batch.profile_all_tasks(actions, users, tasks, path).collect()
    saved = stores.read_stats(spark, path)
    ok = [r for r in first if r.status == "ok"]
    assert saved.count() == len(ok) == saved.select("task_id").distinct().count()
    assert len(first) == tasks.count()


def test_tasks_read_over_jdbc_with_the_id_filter_pushed(spark):
    from clickscope.sources import tables
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    except Exception:
        pytest.skip("no embedded Derby driver on this classpath")
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    url = "jdbc:derby:memory:clickscope_tasks;create=true"
    base = os.path.join(data_root(), "sf0.01")
    common.tasks(spark, base).write.jdbc(url, "task", mode="overwrite", properties=props)
    source = tables.JdbcTable(url, "task", props)
    jdbc_tasks = tables.read_tasks(spark, source)
    criteria = task_ops.load_criteria(jdbc_tasks, 104)
    assert criteria == task_ops.load_criteria(common.tasks(spark, base), 104)
    plan = jdbc_tasks.where(F.col("task_id") == 104)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*IsNotNull(task_id), *EqualTo(task_id,104)]" in plan


def test_full_run_of_an_empty_cohort_saves_a_zero_row(spark):
    actions, users, tasks = _inputs(spark, "odd")
    root = _fresh()
    targets = jobs.Targets(f"{root}/stats", f"{root}/summary", f"{root}/detail")
    counts = {r.table_name: r.row_count for r in jobs.run_task(spark, actions, users, tasks, 108, targets).collect()}
    assert counts == {"session_aggr_stat": 1, "session_sample_summary": 0, "session_sample_detail": 0}
    row = stores.read_stats(spark, targets.stats).collect()[0]
    assert row.task_id == 108 and row.session_count == 0 and all(v == 0.0 for v in tuple(row)[2:])


def test_full_run_with_a_cached_cohort_matches_the_written_one(spark):
    actions, users, tasks = _inputs(spark, "odd")
    counts = []
    for write in (True, False):
        root = _fresh()
        targets = jobs.Targets(f"{root}/stats", f"{root}/summary", f"{root}/detail")
        counts.append(sorted(tuple(r) for r in jobs.run_task(spark, actions, users, tasks, 114, targets,
                                                               write_cohort=write).collect()))
    assert counts[0] == counts[1]


def test_rerun_with_an_empty_cohort_empties_the_samples_of_that_task_only(spark):
    actions, users, tasks = _inputs(spark, "odd")
    root = _fresh()
    targets = jobs.Targets(f"{root}/stats", f"{root}/summary", f"{root}/detail")
    for task_id in (104, 102):
        jobs.run_task(spark, actions, users, tasks, task_id, targets)
    others = stores.read_sample_detail(spark, targets.detail).where("task_id = 102").count()
    assert stores.read_sample_detail(spark, targets.detail).where("task_id = 104").count() > 0
    again = {r.table_name: r.row_count
             for r in jobs.run_task(spark, actions.limit(0), users, tasks, 104, targets).collect()}
    assert again == {"session_aggr_stat": 1, "session_sample_summary": 0, "session_sample_detail": 0}
    assert stores.read_sample_detail(spark, targets.detail).where("task_id = 102").count() == others


def test_a_task_that_became_invalid_has_no_statistics(spark):
    actions, users, tasks = _inputs(spark, "odd")
    path = os.path.join(_fresh(), "stats")
    batch.profile_all_tasks(actions, users, tasks, path)
    broken = tasks.withColumn("task_param", F.when(F.col("task_id") != 104, F.col("task_param")))
    rows = {r.task_id: r for r in batch.profile_all_tasks(actions, users, broken, path).collect()}
    assert rows[104].status == "invalid" and rows[104].session_count is None
