import hashlib
import random

from pyspark.sql import functions as F

from clickscope.operators import sampling
from tests import builders


def _key(v):
    # Nulls first, then code-point order.
    return (v is not None, v if v is not None else "")


def brute_actions(rows, n, seed):
    """Brute-force draw in plain Python over a list of (session_id, action_time, search_keyword)."""
    total = len(rows)
    hours = {}
    for r in rows:
        hours.setdefault(None if r[1] is None else r[1][:13], []).append(r)
    out = []
    for hour, members in hours.items():
        if hour is None:
            continue
        a = len(members)
        quota = min(total, n) * a // total
        ordered = sorted(members, key=lambda r: tuple(_key(v) for v in r))
        for i in range(1, quota + 1):
            h = int(hashlib.md5(f"{seed}|{hour}|{i}".encode()).hexdigest()[:15], 16)
            out.append((hour, i) + ordered[h % a])
    return sorted(out, key=lambda r: (r[0], r[1]))


def _valid(t):
    import datetime as dt
    if t is None or len(t) != 19:
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def brute_sessions(rows, n, seed):
    starts = {}
    for sid, t, _ in rows:
        v = _valid(t)
        if sid is None or v is None:
            continue
        starts[sid] = min(starts.get(sid, v), v)
    hours = {}
    for sid, v in starts.items():
        hours.setdefault(v.strftime("%Y-%m-%d %H"), []).append(sid)
    total = len(starts)
    need = min(n, total)
    base = {h: need * len(s) // total for h, s in hours.items()}
    rem = {h: need * len(s) % total for h, s in hours.items()}
    left = need - sum(base.values())
    for h in sorted(hours, key=lambda h: (-rem[h], h))[:left]:
        base[h] += 1
    out = []
    for h, sids in hours.items():
        ranked = sorted(sids, key=lambda s: (hashlib.md5(f"{seed}|{s}".encode()).hexdigest(), s))
        out += [(h, s) for s in ranked[: base[h]]]
    return sorted(out)


def _odd_rows(count=400, seed=7):
    """Made-up actions: repeated rows, null and empty session ids, null and malformed times."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        sid = rng.choice([None, "", "a1", "a2", "b7", "c", "c0", "ff", "zz", "z"])
        hour = rng.choice(["09", "10", "11", "23"])
        t = rng.choice([f"2026-03-0{rng.randint(1, 2)} {hour}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}",
                        None, "2026-03-01 9:1:2", "2026-02-30 10:00:00"])
        kw = rng.choice([None, "", "lamp", "Lamp", "desk lamp"])
        rows.append((sid, t, kw))
    rows += rows[:40]
    return rows


def _frame(spark, rows):
    return builders.actions(spark, [{"date": "d", "user_id": 1, "session_id": s, "action_time": t,
                                     "search_keyword": k} for s, t, k in rows])


def test_action_draw_matches_brute_force(spark):
    rows = _odd_rows()
    for n, seed in ((1000, 42), (50, 42), (50, 3)):
        got = sorted(tuple(r) for r in sampling.sample_actions(_frame(spark, rows), n, seed).collect())
        assert got == brute_actions(rows, n, seed)


def test_session_draw_matches_brute_force(spark):
    rows = _odd_rows()
    for n, seed in ((1000, 42), (5, 42), (5, 9)):
        got = sorted(tuple(r) for r in sampling.sample_sessions(_frame(spark, rows), n, seed).collect())
        assert got == brute_sessions(rows, n, seed)


def test_samples_do_not_depend_on_partitioning_and_change_with_seed(spark):
    df = _frame(spark, _odd_rows(1200, 11))
    a = sorted(tuple(r) for r in sampling.sample_actions(df, 60, 42).collect())
    b = sorted(tuple(r) for r in sampling.sample_actions(df.repartition(7, "search_keyword"), 60, 42).collect())
    c = sorted(tuple(r) for r in sampling.sample_actions(df, 60, 43).collect())
    assert a == b and a != c
    s1 = sorted(tuple(r) for r in sampling.sample_sessions(df, 4, 42).collect())
    s2 = sorted(tuple(r) for r in sampling.sample_sessions(df.repartition(5), 4, 42).collect())
    assert s1 == s2 and len(s1) == 4


def test_quotas(spark):
    rows = []
    for hour, count in (("10", 5), ("11", 3), ("12", 2)):
        rows += [{"date": "d", "session_id": f"{hour}-{i}", "action_time": f"2026-03-01 {hour}:00:0{i}"}
                 for i in range(count)]
    df = builders.actions(spark, rows)
    q4 = sorted((r.time_period, r.quota) for r in sampling.hourly_quota(df, 4).collect())
    assert [q for _, q in q4] == [2, 1, 0]
    assert [r.quota for r in sampling.hourly_quota(df, 1000).orderBy("time_period").collect()] == [5, 3, 2]
    s4 = sampling.session_quota(df, 4).orderBy("time_period").collect()
    assert [r.quota for r in s4] == [2, 1, 1]
    drawn = sampling.sample_sessions(df, 4, 42)
    assert drawn.groupBy("time_period").count().orderBy("time_period").select("count").collect() == [
        (2,), (1,), (1,)]


def test_summary_over_drawn_rows(spark):
    drawn = spark.createDataFrame(
        [("h", 1, "s", "2026-03-01 10:00:02", "b"), ("h", 2, "s", "2026-03-01 10:00:01", None),
         ("h", 3, "s", "2026-03-01 10:00:03", "a"), ("h", 4, "s", "2026-03-01 10:00:03", "b"),
         ("h", 5, None, "2026-03-01 10:00:09", None)],
        "time_period string, draw int, session_id string, action_time string, search_keyword string")
    got = {r.session_id: tuple(r)[2:] for r in sampling.sample_summary(drawn).collect()}
    assert got["s"] == ("a,b", "2026-03-01 10:00:01", "2026-03-01 10:00:03")
    assert got[None] == ("", "2026-03-01 10:00:09", "2026-03-01 10:00:09")


def test_detail_is_a_semi_join(spark):
    df = _frame(spark, _odd_rows())
    sampled = spark.createDataFrame([("x", "a1"), ("y", "a1"), ("x", None)], "time_period string, session_id string")
    detail = sampling.sample_detail(df, sampled)
    assert detail.count() == df.where(F.col("session_id") == "a1").count()


def test_action_draw_with_ids_that_are_prefixes_of_each_other(spark):
    # Made-up ids: empty, nested prefixes and multi-byte characters, to stress rank offsets.
    ids = [None, "", "a", "aa", "ab", "abc", "aé", "é", "éa", "b", "Z", "\U0001f600", "z" * 40]
    rng = random.Random(5)
    rows = [(rng.choice(ids), f"2026-03-01 {rng.choice(['10', '11'])}:{rng.randint(0, 59):02d}:00",
             rng.choice([None, "k", "K"])) for _ in range(300)]
    for n, seed in ((1000, 42), (40, 8)):
        got = sorted(tuple(r) for r in sampling.sample_actions(_frame(spark, rows), n, seed).collect())
        assert got == brute_actions(rows, n, seed)


def test_draws_stay_exact_when_one_session_holds_a_third_of_the_rows(spark):
    # Made-up skewed rows: one session with a third of all rows, inside a single hour.
    rng = random.Random(17)
    hot = [("hot", f"2026-03-01 10:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}", rng.choice([None, "a", "b"]))
           for _ in range(300)]
    rest = [(f"s{rng.randint(0, 80)}", f"2026-03-01 {rng.choice(['09', '10', '11'])}:{rng.randint(0, 59):02d}:00",
             rng.choice([None, "a"])) for _ in range(600)]
    rows = hot + rest
    df = _frame(spark, rows)
    for n, seed in ((1000, 42), (90, 5)):
        assert sorted(tuple(r) for r in sampling.sample_actions(df, n, seed).collect()) == brute_actions(rows, n, seed)
        assert sorted(tuple(r) for r in sampling.sample_sessions(df, n // 10, seed).collect()) == \
            brute_sessions(rows, n // 10, seed)
