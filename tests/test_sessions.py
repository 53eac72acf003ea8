from clickscope.operators import sessions
from clickscope import schemas
from tests import builders

DURATIONS = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 59, 60, 179, 180, 239, 240, 419, 420, 599, 600, 1859, 1860]


def _duration_sessions(spark):
    rows = []
    for i, secs in enumerate(DURATIONS):
        rows += builders.session_of(secs, f"s{i:02d}")
    return builders.actions(spark, rows)


def _hist(df):
    return [r.sessions for r in df.collect()]


def test_duration_bucket_edges(spark):
    cohort = _duration_sessions(spark)
    as_coded = _hist(sessions.duration_histogram(cohort, "as_coded"))
    assert as_coded == [2, 2, 2, 2, 2, 2, 2, 2, 1] and len(DURATIONS) - sum(as_coded) == 5
    contiguous = _hist(sessions.duration_histogram(cohort, "contiguous"))
    assert contiguous == [2, 2, 2, 2, 2, 2, 6, 2, 1] and len(DURATIONS) - sum(contiguous) == 1
    labels = [r.bucket for r in sessions.duration_histogram(cohort).collect()]
    assert labels == [label for label, _, _ in schemas.DURATION_BUCKETS_AS_CODED]


def test_step_bucket_edges(spark):
    rows = []
    for n in (1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61):
        rows += [{"date": "d", "user_id": 1, "session_id": f"n{n}", "action_time": "2026-03-01 10:00:00"}] * n
    hist = sessions.step_histogram(builders.actions(spark, rows)).collect()
    assert [(r.bucket, r.sessions) for r in hist] == [("1_3", 2), ("4_6", 2), ("7_9", 2), ("10_30", 2),
                                                      ("30_60", 2), ("60", 1)]


def test_null_ids_form_one_session_and_invalid_times_still_count(spark):
    rows = [
        {"date": "d", "session_id": None, "action_time": "2026-03-01 10:00:00"},
        {"date": "d", "session_id": None, "action_time": "2026-03-01 10:00:05"},
        {"date": "d", "session_id": "", "action_time": "2026-03-01 10:00:00"},
        {"date": "d", "session_id": "x", "action_time": "2026-03-01 10:00:00"},
        {"date": "d", "session_id": "x", "action_time": "2026-03-01 10:00:00"},
        {"date": "d", "session_id": "x", "action_time": "2026-03-01 10:9:00"},
        {"date": "d", "session_id": "y", "action_time": None},
    ]
    m = {r.session_id: r for r in sessions.session_metrics(builders.actions(spark, rows)).collect()}
    assert m[None].step_len == 2 and m[None].time_len_ms == 5000
    assert m[""].step_len == 1 and m[""].time_len_ms == 0
    assert m["x"].step_len == 3 and m["x"].start_time == "2026-03-01 10:00:00" and m["x"].start_hour == "2026-03-01 10"
    assert m["y"].step_len == 1 and m["y"].time_len_ms is None and m["y"].start_time is None
    assert sessions.session_count(builders.actions(spark, rows)).collect()[0][0] == 4


def test_empty_cohort_gives_zero_row_and_null_shares(spark):
    empty = builders.actions(spark, [])
    stats = sessions.session_stats(empty, 7)
    row = stats.collect()
    assert len(row) == 1 and row[0].task_id == 7 and row[0].session_count == 0
    assert all(v == 0.0 for v in tuple(row[0])[2:])
    shares = sessions.bucket_shares(stats).collect()[0]
    assert all(v is None for v in tuple(shares)[2:])
    assert sessions.packed_stats(stats).collect()[0].aggr_result == (
        "session_count=0|1s_3s=0|4s_6s=0|7s_9s=0|10s_30s=0|30s_60s=0|1m_3m=0|3m_10m=0|10m_30m=0|30m=0"
        "|1_3=0|4_6=0|7_9=0|10_30=0|30_60=0|60=0")


def test_shares_round_half_away_from_zero(spark):
    # 1 of 8 sessions is 0.125 exactly; at 2 decimals it lies on a tie and rounds up.
    rows = []
    for i in range(8):
        rows += builders.session_of(2 if i == 0 else 0, f"s{i}")
    stats = sessions.session_stats(builders.actions(spark, rows), 1)
    assert sessions.bucket_shares(stats, 2).collect()[0].period_1s_3s == 0.13
    assert sessions.bucket_shares(stats, 4).collect()[0].period_1s_3s == 0.125
    assert sessions.bucket_shares(stats, 4).collect()[0].step_1_3 == 1.0
