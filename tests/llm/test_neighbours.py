import numpy as np

from clickscope.llm import common, neighbours


def test_neighbours_equal_brute_force(spark, monkeypatch):
    common.let_workers_import(spark)
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 200)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 10)
    values = np.random.default_rng(1).normal(size=(600, 16))
    values[30:60] = values[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(700, None), (750, [0.0] * 16), (800, [None] * 16), (850, [float("nan")] * 16), (900, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 600, 50))
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = 0
    for q, ids in found.items():
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        hits += len(set(ids) & set(np.lexsort((np.arange(600), -scores))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert found[50] == [7, 30, 31, 32, 33]


def test_few_vectors_give_all_candidates(spark):
    common.let_workers_import(spark)
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 0.0), (1, -1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
