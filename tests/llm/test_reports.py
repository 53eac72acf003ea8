"""The ready-made reports, all columns, on odd rows and on an empty table."""

import hashlib
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickscope.config import fresh_dir
from clickscope.llm import (
    chunk_encoding, classifier, common, line_dedup, mixing, neighbours, ngram_join, quality, repeats, token_counts, token_files, vocab,
)


def saved(spark, **tables):
    common.let_workers_import(spark)
    base = fresh_dir(spark, "tables")
    for name, table in tables.items():
        table.write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.fixture(scope="module")
def base(spark, docs):
    marks = spark.createDataFrame([(i, i % 2, None) for i in range(1, 130)] + [(4, None, 1)], "doc_id long, quality int, toxic int")
    return saved(spark, documents=docs, labels=marks)


def rows_of(df, columns):
    return sorted((tuple(r[c] for c in columns.split()) for r in df.collect()), key=repr)


def sha(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def test_encoding_counting_and_token_file_reports(spark, base, texts):
    tokenizer = Tokenizer.from_file(vocab.default_path())
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4") for _, t in texts]
    encoded = [(i, len(x), sha(x.tobytes()), sha(t or "")) for (i, t), x in zip(texts, ids)]
    found = rows_of(chunk_encoding.encoding_report(spark, base), "doc_id n_tokens ids_sha256 decoded_sha256")
    assert found == sorted(encoded, key=repr)
    counted = [(i, len((t or "").encode()), len(x), len(x) > 512) for (i, t), x in zip(texts, ids)]
    found = rows_of(token_counts.token_count_report(spark, base), "doc_id n_bytes n_tokens over_limit")
    assert found == sorted(counted, key=repr) and {row[3] for row in found} == {True, False}
    start, filed = 0, []
    for (i, _), x in sorted(zip(texts, ids), key=lambda pair: (pair[0][0] is not None, pair[0][0] or 0)):
        filed.append((i, start, len(x) + 1, zlib.crc32(x.tobytes() + bytes(4))))
        start += len(x) + 1
    found = rows_of(token_files.token_file_report(spark, base), "doc_id start n_tokens ids_crc32")
    assert found == sorted(filed, key=repr)


def test_line_dedup_report(spark, base, texts):
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").lower()
    seen = Counter(k for _, t in set(texts) for k in {key(line) for line in (t or "").split("\n")} if k)
    expected = []
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [line for line in lines if seen[key(line)] < 10]
        expected.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert rows_of(line_dedup.line_dedup_report(spark, base), "doc_id n_lines n_dropped kept_sha256") == sorted(expected, key=repr)


def test_repeat_removal_report(spark, base, texts):
    coded = [(i, (t or "").encode()) for i, t in dict.fromkeys(texts)]
    seen = Counter(b[k : k + 400] for _, b in coded for k in range(len(b) - 399))
    expected = []
    for i, b in coded:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if seen[b[k : k + 400]] > 1:
                gone[k : k + 400] = True
        spans = sum(cut for cut, _ in groupby(gone.tolist()))
        expected.append((i, len(b), int(gone.sum()), spans, sha(np.frombuffer(b, np.uint8)[~gone].tobytes())))
    found = rows_of(repeats.repeat_removal_report(spark, base), "doc_id n_bytes n_removed n_spans kept_sha256")
    # Document 7 stands twice in the table, so it loses everything there.
    once = lambda rows: sorted((row for row in rows if row[0] != 7), key=repr)
    assert once(found) == once(expected) and any(row[3] for row in once(found))


def test_quality_report_and_scores(spark, base, texts):
    found = rows_of(quality.quality_report(spark, base), "doc_id n_words base_failed kept")
    assert [row[:2] for row in found] == sorted(((i, len((t or "").encode().split())) for i, t in texts), key=repr)
    assert all(failed or n >= 20 for _, n, failed, _ in found) and not any(failed and kept for *_, failed, kept in found)
    for r in classifier.quality_score_report(spark, base).collect():
        crc = zlib.crc32(str(r.doc_id).encode()) if r.doc_id is not None else None
        assert r.held_out == (crc % 5 == 0 if crc is not None else None)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_reports_of_empty_tables_are_empty(spark, docs):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    none = saved(spark, documents=docs.limit(0), embeddings=vectors,
                 labels=spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    for report in (chunk_encoding.encoding_report, line_dedup.line_dedup_report, neighbours.neighbour_report,
                   ngram_join.near_duplicate_report, repeats.repeat_removal_report, quality.quality_report,
                   token_files.token_file_report, token_counts.token_count_report, classifier.quality_score_report, mixing.mix_report):
        assert report(spark, none).count() == 0, report.__name__
