"""Generated inputs checked against plain-Python statements of the same rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickscope.functions import packed, text, times

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Short texts over the characters that matter to each rule.
PACKED_TEXT = st.lists(st.text(alphabet="ab=|1 ", max_size=12), min_size=1, max_size=40)
COMMA_TEXT = st.lists(st.one_of(st.none(), st.text(alphabet=",a b", max_size=8)), min_size=1, max_size=40)


def py_get(s, key):
    if s is None:
        return None
    s = s.rstrip("|")
    for piece in s.split("|"):
        if piece.startswith(key + "="):
            rest = piece[len(key) + 1:]
            value = rest.rstrip("=")
            if value and "=" not in value:
                return value
    return None


def py_set(s, key, value):
    if s is None:
        return None
    pieces = s.rstrip("|").split("|")
    for i, piece in enumerate(pieces):
        if piece.split("=", 1)[0] == key:
            pieces[i] = f"{key}={value}"
            break
    return "|".join(pieces)


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


@SETTINGS
@given(values=PACKED_TEXT)
def test_packed_get_and_set_follow_the_rules(spark, values):
    assert _apply(spark, values, lambda c: packed.get_field(c, "a")) == [py_get(v, "a") for v in values]
    assert _apply(spark, values, lambda c: packed.set_field(c, "a", "9")) == [py_set(v, "a", "9") for v in values]


@SETTINGS
@given(values=COMMA_TEXT)
def test_strip_commas(spark, values):
    assert _apply(spark, values, text.strip_commas) == [None if v is None else v.strip(",") for v in values]


CLOCK = st.tuples(st.sampled_from(["2026-03-01", "2026-3-01", "x"]),
                  *[st.text(alphabet="0123456789", min_size=0, max_size=4) for _ in range(3)])


def py_pad(s):
    import re
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]+):([0-9]+):([0-9]+)", s)
    if not m:
        return s
    return m.group(1) + " " + ":".join(f if len(f) == 2 else "0" + f for f in m.groups()[1:])


@SETTINGS
@given(parts=st.lists(CLOCK, min_size=1, max_size=30))
def test_clock_padding(spark, parts):
    values = [f"{d} {h}:{m}:{s}" for d, h, m, s in parts]
    assert _apply(spark, values, text.pad_clock_fields) == [py_pad(v) for v in values]


def py_epoch(s):
    import re
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        t = dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp())


TIMES = st.builds(lambda y, mo, d, h, mi, s, tail: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{tail}",
                  st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
                  st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", "", "", " ", "Z"]))


@SETTINGS
@given(values=st.lists(TIMES, min_size=1, max_size=40))
def test_strict_times(spark, values):
    assert _apply(spark, values, times.epoch_seconds) == [py_epoch(v) for v in values]


def py_number(value, as_int):
    import re
    if value is None or not re.fullmatch(r"[0-9]+", value):
        return None
    number = int(value)
    if as_int:
        return number if number <= 2147483647 else None
    return float(number)


STAT_TEXT = st.lists(
    st.lists(st.sampled_from(["session_count=12", "session_count=007", "session_count=99999999999", "1s_3s=4",
                              "1s_3s=x", "60=", "60=5=", "60=1=2", "4_6=3", "", "session_count = 3"]),
             max_size=6).map("|".join),
    min_size=1, max_size=30)


@SETTINGS
@given(values=STAT_TEXT)
def test_unpacked_numbers(spark, values):
    from clickscope.operators import packedstats
    rows = [(i, 1, "t", v, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, packedstats.schemas.SESSION_AGGR_LOG)
    got = packedstats.unpack_stats(df).orderBy("log_id").select("session_count", "period_1s_3s", "step_60").collect()
    want = [(py_number(py_get(v, "session_count"), True), py_number(py_get(v, "1s_3s"), False),
             py_number(py_get(v, "60"), False)) for v in values]
    assert [tuple(r) for r in got] == want


REPORTED = st.lists(st.tuples(st.sampled_from(["session_count=5", "session_count=05", "a=1", None]),
                              st.sampled_from([" 5 ", "\t5\x01", "5", "05", "5 x", "", None])),
                    min_size=1, max_size=30)


@SETTINGS
@given(pairs=REPORTED)
def test_reported_count_matches_after_trimming_control_characters(spark, pairs):
    from clickscope.operators import packedstats
    rows = [(i, 1, "t", packed_value, reported) for i, (packed_value, reported) in enumerate(pairs)]
    df = spark.createDataFrame(rows, packedstats.schemas.SESSION_AGGR_LOG)
    got = sorted(r.log_id for r in packedstats.matching_param(
        df, "reported_session_count", "session_count", "aggr_result").collect())

    def trim(s):
        return s.strip("".join(chr(c) for c in range(33)))

    want = [i for i, (p, r) in enumerate(pairs)
            if r is not None and py_get(p, "session_count") is not None and trim(r) == py_get(p, "session_count")]
    assert got == want


def py_record(value):
    if value is None:
        return None
    fields = value.split(" ")
    if len(fields) != 5 or any(f == "" for f in fields):
        return None
    numbers = []
    for f in (fields[0], fields[3], fields[4]):
        if not f.isascii() or not f.isdigit() or int(f) > 2**63 - 1:
            return None
        numbers.append(int(f))
    if numbers[0] > 9223372036854775:
        return None
    return (fields[1], fields[2], numbers[1], numbers[2])


FIELD = st.sampled_from(["1772324531889", "0", "-3", "99999999999999999999", "12\r", "Aldora", "Selby Vale", "",
                         "x", "٣", "7"])
LINES = st.lists(st.one_of(st.none(), st.lists(FIELD, min_size=3, max_size=6).map(" ".join)), min_size=1, max_size=40)


@SETTINGS
@given(values=LINES)
def test_record_parsing(spark, values):
    from clickscope import schemas
    from clickscope.streaming import adclicks
    rows = [(0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)]
    got = adclicks.ingest(spark.createDataFrame(rows, schemas.AD_LOG)).orderBy("log_offset").collect()
    want = [py_record(v) for v in values]
    assert [(r.province, r.city, r.user_id, r.ad_id) if r.is_valid else None for r in got] == want
