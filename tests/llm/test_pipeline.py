import pytest

import corpus_pipeline
from clickscope.config import fresh_dir
from clickscope.llm import common


def write_documents(docs):
    base = fresh_dir(docs.sparkSession, "corpus")
    docs.write.parquet(f"{base}/documents.parquet")
    return base


def test_pipeline_cleans_dedups_mixes_and_encodes(spark):
    # Made-up documents: a line that all share, an exact and a near copy, and one that only holds symbols.
    common.let_workers_import(spark)
    text = lambda i: " ".join(f"t{i}w{k}," for k in range(60)) + " end."
    shared = "This line stands in every document of the site."
    rows = [(i, f"{text(i)}\n{shared}", "en", f"s{i % 3}", 0) for i in range(12)]
    rows += [(20, rows[0][1], "en", "s0", 0), (21, f"{text(1)} more\n{shared}", "en", "s1", 0), (22, "### $$$ " * 30, "en", "s2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    encoded = corpus_pipeline.run(spark, write_documents(docs)).collect()
    assert {r.doc_id for r in encoded} <= set(range(12)) and len({r.doc_id for r in encoded}) >= 6
    assert all(r.text == text(r.doc_id) and len(r.ids) > 60 for r in encoded)
    assert 1.2 * 12 <= len(encoded) <= 1.8 * 12  # the mix takes one and a half times all words


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_every_stage_takes_odd_rows_and_empty_tables(spark, docs, rows):
    table = docs if rows == "odd" else docs.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, table, "")
        assert found.columns == docs.columns, name
        assert (found.count() > 0) == (rows == "odd"), name
    assert corpus_pipeline.run(spark, write_documents(table)).columns == ["doc_id", "text", "ids"]
