import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickscope.llm import (
    chunk_encoding, classifier, line_dedup, mixing, ngram_join, quality, repeats, token_counts, token_files, vocab,
)
from clickscope.config import fresh_dir


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def library_ids(texts):
    tokenizer = Tokenizer.from_file(vocab.default_path())
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts]


def test_chunked_ids_equal_the_librarys_and_decode_to_the_text(docs, texts, library_ids):
    encoded = chunk_encoding.encode(docs)
    assert rows_of(encoded, "doc_id", "ids") == sorted(library_ids, key=repr)
    assert rows_of(chunk_encoding.decode(encoded), "doc_id", "text") == sorted(((i, t or "") for i, t in texts), key=repr)


def test_chunks_shared_by_texts_are_encoded_once(monkeypatch):
    monkeypatch.setattr(chunk_encoding, "CUT_BITS", 5)
    encoder = chunk_encoding.ChunkEncoder(vocab.load(vocab.read_definition()))
    passage = " ".join(f"word{i} and" for i in range(500))
    encoder.encode("One start. " + passage)
    first = encoder.encoded_chunks
    text = "Another, longer beginning! " + passage
    assert list(encoder.encode(text)) == encoder.encode_text(text)
    assert encoder.encoded_chunks - first < first / 5


def test_token_counts_equal_the_librarys(docs, texts, library_ids):
    expected = [(i, len((t or "").encode()), len(ids)) for (i, t), (_, ids) in zip(texts, library_ids)]
    assert rows_of(token_counts.count_tokens(docs), "doc_id", "n_bytes", "n_tokens") == sorted(expected, key=repr)


def test_token_files_hold_all_ids_in_order(spark, docs, library_ids):
    path = fresh_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path)
    start, expected = 0, []
    for i, ids in sorted(library_ids, key=lambda x: (x[0] is not None, x[0] or 0)):
        coded = np.array([*ids, token_files.END_ID], "<u4")
        expected.append((i, start, len(coded), zlib.crc32(coded.tobytes())))
        start += len(coded)
    found = token_files.read_token_files(spark, path)
    assert rows_of(found, "doc_id", "start", "n_tokens", "ids_crc32") == sorted(expected, key=repr)


@pytest.mark.parametrize("ids", [[], [5], [0] * 9, list(range(70_000)), [2**32 - 1, 7, 7]])
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_shared_lines_go_and_others_stay(docs, texts):
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").lower()
    seen = Counter(k for _, t in set(texts) for k in {key(line) for line in (t or "").split("\n")} if k)
    expected = [(i, "\n".join(line for line in (t or "").split("\n") if seen[key(line)] < 10)) for i, t in texts]
    found = line_dedup.dedup_lines(docs)
    assert found.columns == docs.columns
    assert rows_of(found, "doc_id", "text") == sorted(expected, key=repr)
    assert max(seen.values()) >= 10


def test_repeated_strings_are_cut_wherever_they_start(docs, texts, monkeypatch):
    once = list(dict.fromkeys(texts))  # rows equal in id and text are one document
    coded = [(i, (t or "").encode()) for i, t in once]
    seen = Counter(b[k : k + 400] for _, b in coded for k in range(len(b) - 399))

    def kept(b):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if seen[b[k : k + 400]] > 1:
                gone[k : k + 400] = True
        return np.frombuffer(b, np.uint8)[~gone].tobytes()

    expected = {i: kept(b) for i, b in coded if i != 7}
    for limit in (repeats.MAX_SEGMENTS, 1):  # with 1, all strings are counted by hash
        monkeypatch.setattr(repeats, "MAX_SEGMENTS", limit)
        found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect() if r.doc_id != 7}
        assert found == expected


def test_near_duplicates_equal_brute_force(docs, texts):
    grams = []
    for i, t in texts:
        words = (t or "").encode().split()
        grams.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    near = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    expected = [(i, sum(near(g, o) for k, o in enumerate(grams) if k != own)) for own, ((i, _), g) in enumerate(zip(texts, grams))]
    found = ngram_join.near_duplicates(docs)
    assert rows_of(found, "doc_id", "n_links") == sorted(expected, key=repr)
    classes = {r.doc_id: r.class_id for r in found.collect()}
    assert classes[5] == classes[6] == 4 and classes[10] == 9 and classes[11] == 11 and classes[1] == 1
    kept = ngram_join.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {4, 7, 9} <= set(ids) and not {5, 6, 10} & set(ids) and ids.count(7) == 1


def test_quality_measures_and_verdicts(spark, docs):
    good = "A plain sentence with several words, and then some more of them follow here. It ends well, as it should do."
    rows = [(1, good), (2, good + "\nHome | News | Shop | Contact | Help"), (3, "### buy&&& now### " * 20), (4, "one two " * 40),
            (5, good + "\n" + "WIN A PRIZE TODAY OR NEVER!!")]
    found = {r["doc"].doc_id: r for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, True, False, False, True]
    assert found[2].kept_text == good and found[5].kept_text == good
    assert found[4].n_repeat_words == 80 and found[4].base_failed
    odd = quality.judged(docs).collect()
    assert len(odd) == docs.count()
    for r in odd:
        assert r.n_words == len(re.findall(r"[^\x20\x09-\x0D]+", r["doc"].text or ""))
    assert quality.clean(docs).columns == docs.columns


def test_quality_measures_equal_a_plain_count(spark, texts):
    # Made-up texts: repeated and overlapping windows, blank and repeated lines, symbols, other white space.
    run = " ".join(f"r{i}" for i in range(9))
    more = [run + " x " + run, "a " * 30, f"{run}\n{run}\n \n\n{run} ", "#1 | $2\u00a0<b>\u3000& *\x0b%\r\n#1 | $2", "\U0001f600 # \U0001f600"]
    cases = [t for _, t in texts] + more
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")

    def measured(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {r["doc"].doc_id: tuple(r[c] for c in names) for r in quality.judged(rows).collect()}
    assert found == {i: measured(t) for i, t in enumerate(cases)}


def test_sources_are_mixed_to_their_targets(docs):
    plan = mixing.planned(docs).collect()
    assert len(plan) == docs.count()
    size = {r["doc"].source: r.source_size for r in plan}
    target = {r["doc"].source: r.target for r in plan}
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] for s in size)
    assert all(len(r.positions) <= 2 and all(0 <= p <= 1 for p in r.positions) for r in plan)
    assert rows_of(mixing.mix(docs), "doc_id", "text") == rows_of(mixing.mix(docs.repartition(5)), "doc_id", "text")


def test_classifier_separates_held_out_texts(spark, docs):
    # Made-up texts: good ones are plain, bad ones carry symbols.
    words = [f"w{i}" for i in range(50)]
    text = lambda i, mark: " ".join(words[(i * 7 + k * (i % 5 + 1)) % 50] + mark for k in range(40))
    rows = [(i, text(i, "" if i % 2 else "###"), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = classifier.fit(table.drop("quality"), table.drop("text"))
    scores = {r.doc_id: r.score for r in classifier.score(table, model).collect()}
    assert min(scores[i] for i in range(1, 400, 2)) > max(scores[i] for i in range(0, 400, 2))
    assert all(0 <= r.score <= 1 for r in classifier.score(docs, model).collect())
    empty = classifier.fit(table.drop("quality"), table.drop("text").limit(0))
    assert {r.score for r in classifier.score(docs, empty).collect()} == {0.5}


def test_classifier_learns_from_the_ends_of_long_texts(spark):
    # Made-up texts that differ only after character 20,000.
    start = "same words at the start of all texts " * 600
    text = lambda i: start + ("fine plain prose " if i % 2 else "cheap pills offer ") * 400
    table = spark.createDataFrame([(i, text(i), i % 2) for i in range(60)], "doc_id long, text string, quality int")
    model = classifier.fit(table.drop("quality"), table.drop("text"))
    scores = {r.doc_id: r.score for r in classifier.score(table, model).collect()}
    assert min(scores[i] for i in range(1, 60, 2)) > max(scores[i] for i in range(0, 60, 2))


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for df in (chunk_encoding.round_trip(none), token_counts.count_tokens(none), line_dedup.dedup_lines(none),
               repeats.remove_repeats(none), ngram_join.near_duplicates(none), quality.clean(none), mixing.mix(none)):
        assert df.count() == 0
