from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

from clickscope.operators import patterns
from clickscope.plans import activity_queries, common
from tests import builders


def test_product_sets_equal_brute_force(spark):
    # Baskets made up for the test: repeated ids, stray commas, a word and a list over two rows.
    lists = [["1,2,3"], ["1", "2,3,3"], ["3,2,1,,x"], ["1,2"], ["1,2,3,4"], ["2,3,1"], ["4"], ["1,4"]]
    rows = [{"session_id": f"s{i}", "pay_product_ids": ids} for i, held in enumerate(lists) for ids in held]
    rows += [{"session_id": None, "pay_product_ids": "1,2,3,4"}, {"session_id": "", "pay_product_ids": "1,4"}] * 9
    baskets = [{int(m) for ids in held for m in ids.split(",") if m.isdigit()} for held in lists]
    seen = Counter(s for b in baskets for k in range(1, 5) for s in combinations(sorted(b), k))
    found = {tuple(r.products): (r.baskets, r.lift) for r in patterns.bought_together(builders.actions(spark, rows)).collect()}
    assert set(found) == {s for s, n in seen.items() if n >= 5 and len(s) > 1} == {(1, 2), (1, 3), (2, 3), (1, 2, 3)}
    for s, (baskets_with, lift) in found.items():
        expected = seen[s] / 8
        for m in s:
            expected /= seen[m,] / 8
        assert baskets_with == seen[s] and lift == pytest.approx(expected)


def counted_paths(sessions):
    least = patterns.fewest(len(sessions))
    found = Counter()
    for k in range(2, max(map(len, sessions), default=0) + 1):
        level = Counter(path for steps in sessions for path in {tuple(steps[i : i + k]) for i in range(len(steps) - k + 1)})
        level = {path: n for path, n in level.items() if n >= least}
        if not level:
            break
        found.update(level)
    return dict(found)


def paths_of(df):
    return {tuple(r.pages): r.sessions for r in df.collect()}


def test_common_paths_equal_brute_force(spark, sf001):
    sessions = defaultdict(set)
    for r in patterns.page_steps(common.actions(spark, sf001)).collect():
        sessions[r.session_id].add((r.step, r.page_id))
    expected = counted_paths([[page for _, page in sorted(steps)] for steps in sessions.values()])
    assert paths_of(activity_queries.common_paths(spark, sf001)) == expected and max(map(len, expected)) > 2


def test_long_paths_with_returning_pages_are_found(spark):
    walks = [[1, 2, 1, 2, 2, 1, 3, 1, 2]] * 6 + [[2, 1, 3]] * 2 + [[5]]
    rows = [{"session_id": f"s{i}", "page_id": page, "action_time": f"2026-03-02 10:00:{k:02d}"}
            for i, walk in enumerate(walks) for k, page in enumerate(walk)]
    expected = counted_paths([[page for page, _ in groupby(walk)] for walk in walks])
    assert paths_of(patterns.common_paths(builders.actions(spark, rows + rows))) == expected
    assert expected[1, 2, 1, 2, 1, 3, 1, 2] == 6 and expected[2, 1, 3] == 8


def test_actions_of_one_time_stand_by_page(spark):
    rows = [{"session_id": "s", "page_id": page, "action_time": f"2026-03-02 10:00:{t}"} for t, page in
            [("00", 4), ("00", 2), ("00", 4), ("01", 4), ("02", None), ("xx", 1), ("03", 4), ("04", 2)]]
    steps = patterns.page_steps(builders.actions(spark, rows)).orderBy("step").collect()
    assert [(r.step, r.page_id) for r in steps] == [(1, 2), (2, 4), (3, 2)]


def test_steps_are_shuffled_once(spark):
    steps = patterns.page_steps(builders.actions(spark, []))
    assert steps._jdf.queryExecution().executedPlan().toString().count("Exchange hash") == 1


def test_a_path_needs_sessions_not_places(spark):
    rows = [{"session_id": f"s{i}", "page_id": page, "action_time": f"2026-03-02 10:00:{k:02d}"}
            for i, walk in enumerate([[1, 2, 3] * 6] * 4 + [[1, 2]]) for k, page in enumerate(walk)]
    assert paths_of(patterns.common_paths(builders.actions(spark, rows))) == {(1, 2): 5}


def test_sessions_of_one_step_count_towards_the_limit(spark):
    walked = [{"session_id": f"s{i}", "page_id": page, "action_time": f"2026-03-02 10:00:0{page}"} for i in range(5) for page in (1, 2)]
    still = [{"session_id": f"t{i}", "page_id": 1, "action_time": "2026-03-02 10:00:00"} for i in range(996)]
    assert paths_of(patterns.common_paths(builders.actions(spark, walked + still[1:]))) == {(1, 2): 5}
    assert paths_of(patterns.common_paths(builders.actions(spark, walked + still))) == {}


def test_no_actions_give_no_patterns(spark):
    none = builders.actions(spark, [])
    assert patterns.bought_together(none).count() == 0 and patterns.common_paths(none).count() == 0
