"""Drop lines that many documents share.

A line's key is the line without white space at its ends, A-Z in lower case.
Every line becomes a small row: its key's 64-bit hash, its document and its
position. These rows are range-partitioned by hash and document and sorted by
hash, document and position. One pass over a partition counts, for each hash, the
first occurrences (one a document) and lets the hash's positions through once
there are enough. A hash so common that it spans partitions is counted in each;
only the hashes at partition edges, at most two a partition, need a total.

What goes back to the documents is a compressed bitmap of the lines to keep.
Texts are moved once, to meet their bitmaps.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import staged
from .common import SPACES, read_table, row_key

MIN_DOCUMENTS = 10
MIN_LENGTH = 1

_SPACE_BYTES = SPACES.encode()


def line_hashes(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row a line whose key has ``min_length`` characters: ``line``, ``document`` and ``position``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, documents, positions = [], [], []
            for document, text in zip(batch.column("document").to_pylist(), batch.column("text").to_pylist()):
                for position, line in enumerate(text.split(b"\n")):
                    key = line.strip(_SPACE_BYTES).lower()
                    if len(key) >= min_length and (min_length <= 1 or len(key.decode("utf-8", "replace")) >= min_length):
                        lines.append(xxhash.xxh3_64_intdigest(key))
                        documents.append(document)
                        positions.append(position)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(lines, np.uint64).view(np.int64)), pa.array(documents, pa.int64()),
                 pa.array(positions, pa.int32())], ["line", "document", "position"])

    texts = docs.select(row_key().alias("document"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "line long, document long, position int")


def _shared_in_partition(min_documents: int):
    """Stream sorted line rows; let those of shared lines through.

    The first and the last line of a partition may go on in its neighbours. Each
    gets a row without document that tells how many documents it has here; its
    rows are marked ``undecided`` if these are too few.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = document = None  # of the row before
        seen, is_first = 0, True  # documents of the current line; whether it is the partition's first
        waiting: list[np.ndarray] = []  # its rows until there are enough documents

        def passed(rows: np.ndarray, undecided: bool = False) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.array(rows[:, 2].astype(np.int32)),
                 pa.array(np.full(len(rows), undecided)), pa.nulls(len(rows), pa.int64())], schema=_SHARED)

        def at_edge() -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pylist([{"line": int(line), "undecided": False, "documents": seen}], schema=_SHARED)
            if waiting:
                yield passed(np.concatenate(waiting), undecided=True)

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            new_line = np.r_[rows[0, 0] != line, rows[1:, 0] != rows[:-1, 0]]
            first = new_line | np.r_[rows[0, 1] != document, rows[1:, 1] != rows[:-1, 1]]
            if new_line[0] and line is not None:
                if is_first:
                    yield from at_edge()
                seen, is_first, waiting = 0, False, []
            starts = np.flatnonzero(np.r_[True, new_line[1:]])
            counts = np.add.reduceat(first.astype(np.int64), starts)
            # The line at the start of the batch goes on from the batch before.
            ends = np.r_[starts[1:], len(rows)]
            seen += int(counts[0])
            line = rows[0, 0]
            waiting.append(rows[: ends[0]])
            if seen >= min_documents:
                yield passed(np.concatenate(waiting))
                waiting = []
            if len(starts) > 1:
                if is_first:
                    yield from at_edge()
                # Lines that lie inside the batch are complete; the last one may go on in the next.
                inner = np.repeat(counts[1:-1] >= min_documents, (ends - starts)[1:-1])
                if inner.any():
                    yield passed(rows[ends[0] : starts[-1]][inner])
                seen, is_first, waiting = int(counts[-1]), False, [rows[starts[-1] :]]
                if seen >= min_documents:
                    yield passed(waiting.pop())
            line, document = rows[-1, 0], rows[-1, 1]
        if line is not None:
            yield from at_edge()

    return shared


_SHARED = pa.schema([("line", pa.int64()), ("document", pa.int64()), ("position", pa.int32()),
                     ("undecided", pa.bool_()), ("documents", pa.int64())])


def shared_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The ``document`` and ``position`` of every line found in at least ``min_documents`` documents."""
    ordered = lines.repartitionByRange("line", "document").sortWithinPartitions("line", "document", "position")
    found = staged(ordered.mapInArrow(
        _shared_in_partition(min_documents),
        "line long, document long, position int, undecided boolean, documents long"), "shared-lines")
    # At most two rows a partition, so this table is small whatever the number of lines.
    edges = found.filter("documents IS NOT NULL").groupBy("line").agg(F.sum("documents").alias("total"))
    decided = found.filter("undecided").join(F.broadcast(edges.filter(F.col("total") >= min_documents)), "line")
    at = ["document", "position"]
    return found.filter("documents IS NULL AND NOT undecided").select(at).unionAll(decided.select(at))


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """Compressed bitmaps of the lines to keep, one a document that loses any; lines past a bitmap's end stay."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = []
            for positions in batch.column("positions"):
                at = positions.values.to_numpy()
                keep = np.ones((int(at.max()) // 8 + 1) * 8, bool)  # whole bytes
                keep[at] = False
                bitmaps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes(), 1))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(bitmaps, pa.binary())],
                                             ["document", "keep"])

    gathered = dropped.groupBy("document").agg(F.collect_list("position").alias("positions"))
    return gathered.mapInArrow(packed, "document long, keep binary")


def kept_lines(text: bytes, bitmap: bytes | None) -> list[bytes]:
    """The lines of a text that its bitmap keeps."""
    lines = text.split(b"\n")
    if bitmap is None:
        return lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")[: len(lines)]
    return [*compress(lines, keep), *lines[len(keep):]]


def with_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every document (all columns as the struct ``doc``) with its bitmap ``keep``, null where every line stays."""
    bitmaps = keep_bitmaps(shared_lines(line_hashes(docs, min_length), min_documents))
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("doc"))
    return keyed.join(bitmaps.hint("shuffle_hash"), F.col("key") == F.col("document"), "left").select("doc", "keep")


def dedup_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove shared lines from the texts; same rows and columns as ``docs``.

    Documents equal in id and text count as one. A null or empty text is one
    empty line, which is never shared; it comes back as an empty text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"\n".join(kept_lines(t, k)).decode("utf-8", "replace")
                     for t, k in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], ["doc", "kept_text"])

    joined = with_bitmaps(docs, min_documents, min_length)
    others = [c for c in docs.columns if c != "text"]
    slim = joined.select(F.struct(*[F.col(f"doc.`{c}`") for c in others]).alias("doc"),
                         F.coalesce("doc.text", F.lit("")).cast("binary").alias("text"), "keep")
    kind = slim.schema["doc"].dataType.simpleString()
    texts = slim.mapInArrow(cut, f"doc {kind}, kept_text string")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return texts.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def line_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: its lines, the lines it loses as shared, and a digest of the text that is left."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, losses, digests = [], [], []
            for text, bitmap in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist()):
                kept = kept_lines(text, bitmap)
                sizes.append(text.count(b"\n") + 1)
                losses.append(sizes[-1] - len(kept))
                digests.append(hashlib.sha256(b"\n".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(losses, pa.int64()), pa.array(digests)],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    texts = with_bitmaps(docs).select(
        "doc.doc_id", F.coalesce("doc.text", F.lit("")).cast("binary").alias("text"), "keep")
    return texts.mapInArrow(digested, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
