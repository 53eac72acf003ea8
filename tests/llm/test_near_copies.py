"""Large groups of near copies and hot join keys."""

import numpy as np
from pyspark.sql import functions as F

from clickscope.llm import common, components, ngram_join


def test_groups_cut_into_blocks_equal_brute_force(spark, monkeypatch):
    common.let_workers_import(spark)
    monkeypatch.setattr(ngram_join, "BUCKET_BLOCK", 5)
    monkeypatch.setattr(ngram_join, "GROUP_BLOCK", 7)
    random = np.random.default_rng(2)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(70):  # made-up near copies: up to five words changed, some with a tail, some repeated
        words = list(base)
        for at in random.integers(0, 150, i % 6):
            words[at] = f"x{random.integers(0, 9)}"
        rows.append((i, " ".join(words + [f"t{k}" for k in range(i % 4 * 12)])))
    rows += [(100 + i, rows[i][1]) for i in range(0, 70, 9)]
    grams = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    near = {i: [j for j, o in grams.items() if j != i and len(g & o) >= 0.8 * len(g | o)] for i, g in grams.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in ngram_join.near_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(n) for i, n in near.items()}
    assert any(len(n) < len(rows) - 1 for n in near.values())
    for i, partners in near.items():
        assert all(found[i].class_id == found[j].class_id for j in partners)


def test_similarity_from_differences():
    random = np.random.default_rng(4)
    sets = [np.unique(random.integers(0, 40, n)).astype(np.uint64) for n in (1, 20, 60, 90, 120, 150, 150)]
    exact = [[i != j and len(set(a) & set(b)) >= 0.7 * len(set(a) | set(b)) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    for reference in (sets[0], sets[4], np.empty(0, np.uint64)):
        differing = [np.setxor1d(reference, s) for s in sets]
        assert ngram_join.similar(differing, np.array([len(s) for s in sets]), 0.7).tolist() == exact


def test_hot_keys_are_split_in_joins_with_a_summary(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
    }
    before = {key: spark.conf.get(key, None) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(200_000).select(
            F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("a"), F.xxhash64("id").alias("b")).repartition(8)
        joined = common.join_summary(rows, rows.groupBy("a").agg(F.min("b").alias("least")), "a")
        assert joined.columns == ["a", "b", "least"]
        total = joined.groupBy().agg(F.count("*").alias("n"), F.count_if(F.col("b") < F.col("least")).alias("wrong"))
        assert tuple(total.collect()[0]) == (200_000, 0)
        assert "skew=true" in total._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_hub_and_a_chain_are_components(spark):
    edges = [(0, i) for i in range(1, 300)] + [(1000 + i, 1001 + i) for i in range(40)] + [(7, 7)]
    found = components.components(spark.createDataFrame(edges, "node long, root long"))
    roots = {r.node: r.root for r in found.collect()}
    assert roots == {i: 0 for i in range(300)} | {1000 + i: 1000 for i in range(41)}
