import pytest

from clickscope.operators import cohort as cohort_ops
from clickscope.operators import tasks as task_ops
from tests import builders

# Task parameters made up for the test, malformed ones on purpose.
PARAMS = {
    1: "{}",
    2: '{"ages": [25, 60], "genders": ["female"], "professionals": ["teacher"], "cities": ["Arlenford"]}',
    3: '{"ages": [40]}',
    4: '{"genders": ["male"], "ages": [30, 45',
    5: "",
    6: None,
    7: '{"ages": "x"}',
    8: '{"ages": [1.5, 3]}',
    9: '{"genders": [1, 2]}',
    10: '{"ages": [60, 20], "genders": [], "cities": null, "startDate": "2026-03-01"}',
    11: "[1, 2]",
    12: '{"ages": [20, 30]} trailing',
    13: '{"ages": [1, 99999999999]}',
    14: '{"ages": [20, 30, 40]}',
    15: '"text"',
    16: '{"cities": [["a"]]}',
    17: '{"ages": [null]}',
    18: '{"genders": ["a", null]}',
    19: '{"ages": [], "cities": [null]}',
    20: '{"ages": [], "genders": []}',
}

EXPECTED_REASON = {
    1: None, 2: None, 3: "single_age", 4: "malformed_param", 5: "missing_param", 6: "missing_param",
    7: "malformed_param", 8: "malformed_param", 9: "malformed_param", 10: None, 11: "malformed_param",
    12: "malformed_param", 13: "malformed_param", 14: None, 15: "malformed_param", 16: "malformed_param",
    17: "malformed_param", 18: "malformed_param", 19: "malformed_param", 20: None,
}


def test_validation_report(spark):
    report = {r.task_id: (r.is_valid, r.reason) for r in task_ops.validation_report(builders.tasks(spark, PARAMS)).collect()}
    assert report == {t: (reason is None, reason) for t, reason in EXPECTED_REASON.items()}


def test_criteria_decode_in_stored_order(spark):
    tasks = builders.tasks(spark, PARAMS)
    c = task_ops.load_criteria(tasks, 2)
    assert (c.ages, c.genders, c.professionals, c.cities) == ([25, 60], ["female"], ["teacher"], ["Arlenford"])
    c = task_ops.load_criteria(tasks, 10)
    assert (c.ages, c.genders, c.professionals, c.cities) == ([60, 20], [], None, None)
    assert task_ops.load_criteria(tasks, 14).ages == [20, 30, 40]
    row = task_ops.task_criteria(tasks, 1).collect()
    assert len(row) == 1 and row[0].ages is None


@pytest.mark.parametrize("task_id", [3, 4, 5, 6, 7, 99])
def test_tasks_that_cannot_run_raise(spark, task_id):
    with pytest.raises(task_ops.InvalidTask):
        task_ops.load_criteria(builders.tasks(spark, PARAMS), task_id)


def test_repeated_task_id_raises(spark):
    tasks = builders.tasks(spark, {1: "{}"}).unionByName(builders.tasks(spark, {1: "{}"}))
    with pytest.raises(task_ops.InvalidTask):
        task_ops.load_criteria(tasks, 1)


def _people(spark):
    # Profiles made up for the test, with odd case, blanks and nulls.
    return builders.users(spark, [
        {"user_id": 1, "age": 19, "sex": "female", "professional": "teacher", "city": "Arlenford"},
        {"user_id": 2, "age": 20, "sex": "female", "professional": " teacher", "city": "Port O'Mara [N]"},
        {"user_id": 3, "age": 30, "sex": "Female", "professional": "teacher", "city": "arlenford"},
        {"user_id": 4, "age": 31, "sex": "", "professional": None, "city": "São Veral"},
        {"user_id": 5, "age": None, "sex": None, "professional": "teacher", "city": None},
    ])


def _log(spark):
    rows = [{"date": "d", "user_id": u, "session_id": f"s{u}", "action_time": "2026-03-01 10:00:00"}
            for u in (1, 2, 3, 4, 5, 5, None, 77)]
    return builders.actions(spark, rows)


def test_age_range_is_inclusive_and_null_never_kept(spark):
    joined = cohort_ops.with_users(_log(spark), _people(spark))
    assert joined.count() == 6  # null and unknown users drop out; the repeated row stays
    assert sorted(r.age for r in cohort_ops.by_age(joined, [20, 30]).collect()) == [20, 30]
    assert cohort_ops.by_age(joined, [30, 20]).count() == 0
    assert cohort_ops.by_age(joined, []).count() == 6
    assert cohort_ops.by_age(joined, None).count() == 6
    with pytest.raises(ValueError):
        cohort_ops.by_age(joined, [20])


def test_lists_compare_exactly(spark):
    joined = cohort_ops.with_users(_log(spark), _people(spark))
    assert [r.user_id for r in cohort_ops.by_gender(joined, ["female"]).collect()] == [1, 2]
    assert sorted(r.user_id for r in cohort_ops.by_profession(joined, ["teacher"]).collect()) == [1, 3, 5, 5]
    cities = ["Arlenford", "Port O'Mara [N]", "São Veral"]
    assert sorted(r.user_id for r in cohort_ops.by_city(joined, cities).collect()) == [1, 2, 4]
    assert cohort_ops.by_city(joined, []).count() == 6


def test_cohort_ands_every_criterion(spark):
    c = task_ops.Criteria(9, [19, 30], ["female", "Female"], None, ["Arlenford", "arlenford"])
    got = cohort_ops.cohort(_log(spark), _people(spark), c)
    assert sorted(r.user_id for r in got.collect()) == [1, 3]
    assert got.columns[:3] == ["date", "user_id", "session_id"] and len(got.columns) == 18


def test_preview_order_is_total(spark):
    rows = [{"date": "d", "user_id": 1, "session_id": s, "action_time": t}
            for s, t in [("b", "2026-03-01 10:00:00"), ("a", "2026-03-01 10:00:00"), ("a", None), ("c", "2026-03-01 09:00:00")]]
    joined = cohort_ops.with_users(builders.actions(spark, rows), _people(spark))
    got = [(r.action_time, r.session_id) for r in cohort_ops.preview(joined, 3).collect()]
    assert got == [(None, "a"), ("2026-03-01 09:00:00", "c"), ("2026-03-01 10:00:00", "a")]


def test_preview_cutoff_is_exact(spark):
    # Made-up rows: null times, repeated hours and a long-running hour.
    import random
    rng = random.Random(3)
    times = [None, None, "2026-03-01 09:00:00", "2026-03-01 09:00:00", "bad"] + [
        f"2026-03-0{rng.randint(1, 3)} {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00" for _ in range(200)]
    rows = [{"date": "d", "user_id": 1, "session_id": f"s{rng.randint(0, 9)}", "action_time": t} for t in times]
    joined = cohort_ops.with_users(builders.actions(spark, rows), _people(spark))
    everything = [tuple(r) for r in joined.collect()]
    key = [c for c in ["action_time", "session_id"]] + [c for c in joined.columns if c not in ("action_time", "session_id")]
    idx = [joined.columns.index(c) for c in key]
    brute = sorted(everything, key=lambda r: [(r[i] is not None, r[i] if r[i] is not None else "") for i in idx])
    for n in (1, 2, 3, 7, 50, 205, 500):
        assert [tuple(r) for r in cohort_ops.preview(joined, n).collect()] == brute[:n]
        # No candidate bound: the cut goes on to minute and second prefixes.
        assert [tuple(r) for r in cohort_ops.preview(joined, n, max_candidates=0).collect()] == brute[:n]
