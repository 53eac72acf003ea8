import numpy as np
import pytest

from clickscope.operators import pages
from clickscope.plans import common, report_queries
from tests import builders

MOVES = "from_page_id long, to_page_id long, transitions long"


def by_power_iteration(moves, damping=0.85):
    names = sorted({p for a, b, _ in moves for p in (a, b)})
    at = {p: i for i, p in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    for a, b, n in moves:
        flow[at[b], at[a]] += n
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / len(names))
    rank = np.full(len(names), 1 / len(names))
    for _ in range(300):
        rank = damping * flow @ rank + (1 - damping) / len(names)
    return dict(zip(names, rank))


def test_importance_equals_power_iteration_on_the_whole_log(spark, sf0001):
    moves = pages.transitions(common.actions(spark, sf0001))
    expected = by_power_iteration([tuple(r) for r in moves.collect()])
    found = {r.page_id: r.importance for r in report_queries.page_importance(spark, sf0001).collect()}
    assert found.keys() == expected.keys() and sum(found.values()) == pytest.approx(1)
    assert sum(abs(found[p] - expected[p]) for p in found) < 2e-5


@pytest.mark.parametrize("moves", [
    [(1, 2, 3), (1, 3, 1), (2, 1, 1)],  # page 3 leads nowhere
    [(1, 2, 1)],
    [(1, 9, 5), (2, 9, 1), (3, 9, 1), (9, 1, 1), (4, 5, 1), (5, 4, 1)],  # a hub, and two pages apart
], ids=["dead end", "one move", "hub"])
def test_importance_of_small_sites(spark, moves):
    found = {r.page_id: r.importance for r in pages.importance(spark.createDataFrame(moves, MOVES)).collect()}
    assert found == pytest.approx(by_power_iteration(moves), abs=1e-5)


def test_no_moves_give_no_pages(spark):
    assert pages.importance(spark.createDataFrame([], MOVES)).count() == 0


def test_transitions_follow_time_and_skip_reloads(spark):
    row = lambda page, clock, session="s": {"session_id": session, "page_id": page, "action_time": f"2026-03-02 {clock}"}
    rows = [row(2, "10:00:01"), row(1, "10:00:00"), row(1, "10:00:00"), row(2, "10:00:02"), row(None, "10:00:03"),
            row(1, "10:00:04"), row(7, "bad"), row(7, "10:00:00", ""), row(8, "10:00:01", None), row(2, "10:00:09", "t")]
    assert sorted(map(tuple, pages.transitions(builders.actions(spark, rows)).collect())) == [(1, 2, 1), (2, 1, 1)]
