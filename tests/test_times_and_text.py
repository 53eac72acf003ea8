from pyspark.sql import functions as F

from clickscope.functions import packed, text, times
from clickscope.operators import logprep
from tests import builders


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_only_strict_times_are_valid(spark):
    # Times made up for the test; all but two are malformed on purpose.
    values = ["2026-03-01 07:05:09", "2018-02-30 00:00:00", "2026-03-01 24:00:00", "2026-03-01 7:5:9",
              "2026-03-01 07:05:09 ", " 2026-03-01 07:05:09", "2026/03/01 07:05:09", "2026-03-01T07:05:09.000Z",
              None, "2024-02-29 23:59:59", "2026-03-01 07:05:60", "2026-03-01 07:05:09\n"]
    got = _one(spark, values, times.epoch_seconds)
    assert got[0] == 1772348709
    assert got[1:9] == [None] * 8
    assert got[9] == 1709251199
    assert got[10] is None and got[11] is None


def test_epoch_round_trip_formats_in_utc(spark):
    df = spark.createDataFrame([("2026-03-01 07:05:09",), ("1969-12-31 23:59:59",)], "s string")
    out = df.select(times.format_epoch(times.epoch_seconds("s"))).collect()
    assert [r[0] for r in out] == ["2026-03-01 07:05:09", "1969-12-31 23:59:59"]


def test_time_keys(spark):
    df = builders.actions(spark, [{"date": "2018-11-26", "action_time": "2018-11-26 09:05:07"},
                                  {"date": "2018-11-26", "action_time": "bad"}])
    got = {(r.grain, r.time_key): r.actions for r in logprep.activity(df).collect()}
    assert got == {("day", "20181126"): 1, ("hour", "2018-11-26_09"): 1, ("minute", "201811260905"): 1}


def test_range_bounds_are_strict(spark):
    df = builders.actions(spark, [{"date": "d", "action_time": t} for t in
                                  ["2026-03-10 00:00:00", "2026-03-10 00:00:01", "2026-03-10 23:59:59",
                                   "2026-03-11 00:00:00", "2026-03-10 1:00:00", None]])
    got = logprep.in_time_range(df, after="2026-03-10 00:00:00", before="2026-03-11 00:00:00")
    assert sorted(r.action_time for r in got.collect()) == ["2026-03-10 00:00:01", "2026-03-10 23:59:59"]
    assert logprep.in_time_range(df, before="2026-03-10 00:00:01").count() == 1
    assert logprep.in_time_range(df).count() == 4


def test_daily_slice_counts_back_over_leap_day(spark):
    df = builders.actions(spark, [{"date": "2024-02-29", "action_time": "2024-02-28 23:00:00"},
                                  {"date": "2024-03-01"}, {"date": "2024-02-28"}])
    got = logprep.daily_slice(df, days_ago=1, as_of="2024-03-01").collect()
    assert [r.date for r in got] == ["2024-02-29"]


def test_late_rows_and_quality(spark):
    df = builders.actions(spark, [
        {"date": "2026-03-03", "action_time": "2026-03-01 10:00:00"},
        {"date": "2026-03-01", "action_time": "2026-03-02 10:00:00"},
        {"date": "2026-03-01", "action_time": "2026-03-01 10:00:00"},
        {"date": "2026-03-01", "action_time": None},
        {"date": "2026-03-01", "action_time": "2026-02-30 10:00:00"},
    ])
    late = sorted(r.lateness_days for r in logprep.late_rows(df).collect())
    assert late == [-1, 2]
    q = {r.date: tuple(r)[1:] for r in logprep.time_quality(df).collect()}
    assert q["2026-03-01"] == (4, 2, 1, 1, 1)
    assert q["2026-03-03"] == (1, 1, 0, 0, 1)


def test_normalize_flags_unreadable_day(spark):
    df = builders.actions(spark, [{"date": "2026-3-1", "action_time": "2026-03-01 10:00:00"},
                                  {"date": "2026-03-01", "action_time": "2018-02-30 00:00:00"}])
    rows = logprep.normalize_times(df).collect()
    assert rows[0].ts is not None and rows[0].day is None and rows[0].is_valid is False
    assert rows[1].ts is None and rows[1].canonical_time is None and rows[1].is_valid is False


def test_strip_commas_and_padding(spark):
    assert _one(spark, [",,a,,b,", ",,,", None, "3"], text.strip_commas) == ["a,,b", "", None, "3"]
    clock = _one(spark, ["2026-03-01 7:12:123", "2026-03-01 07:05:09", "2026-03-01 :1:2", "x 7:1:2", None],
                 text.pad_clock_fields)
    assert clock == ["2026-03-01 07:12:0123", "2026-03-01 07:05:09", "2026-03-01 :1:2", "x 7:1:2", None]


def test_clean_fields_drops_empty_but_not_blank(spark):
    df = builders.actions(spark, [
        {"date": "d", "session_id": "s", "action_time": "2026-03-01 7:5:9", "order_product_ids": ",,3,5,"},
        {"date": "d", "session_id": "", "action_time": "2026-03-01 07:05:09"},
        {"date": "d", "session_id": " ", "action_time": " "},
        {"date": "d", "session_id": "s", "action_time": None},
    ])
    rows = logprep.clean_fields(df).collect()
    assert len(rows) == 2
    assert rows[0].action_time == "2026-03-01 07:05:09" and rows[0].order_product_ids == "3,5"


def test_trim_control_characters(spark):
    assert _one(spark, [" 5 ", "\t5\x01", "6", None], text.trim_control) == ["5", "5", "6", None]


# Packed records made up for the test, with the pipe delimiter: input, value of a, record with a set to 9.
PACKED = [
    ("a=1|b=2", "1", "a=9|b=2"),
    ("a=1|a=2", "1", "a=9|a=2"),
    ("a=|a=2", "2", "a=9|a=2"),
    ("a=1=2", None, "a=9"),
    ("a=1=", "1", "a=9"),
    ("a=1||", "1", "a=9"),
    ("b=2", None, "b=2"),
    ("a = 5", None, "a = 5"),
    ("xa=1|a=3", "3", "xa=1|a=9"),
    ("", None, ""),
    (None, None, None),
]


def test_packed_get_and_set(spark):
    values = [p[0] for p in PACKED]
    assert _one(spark, values, lambda c: packed.get_field(c, "a")) == [p[1] for p in PACKED]
    assert _one(spark, values, lambda c: packed.set_field(c, "a", "9")) == [p[2] for p in PACKED]
