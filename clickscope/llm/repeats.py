"""Remove long passages that occur more than once, in one document or in many.

Every string of ``LENGTH`` bytes that starts at two places is removed at all of
them. Repeats are found by building, column by column, the sorted order of many
texts' suffixes and the common prefixes of neighbours in it:

1. Each string of ``LENGTH`` bytes has an anchor: its ``ANCHOR`` bytes with the
   least hash. Strings in a row with the same anchor form a segment. Equal strings
   have equal anchors at equal places, so only segments with the same anchor, laid
   over one another at it, can share strings.
2. Equal segments are counted, not compared: all their strings are repeats.
   Anchors with one segment are dropped.
3. For the rest, a task takes the segments of many anchors and adds one byte of
   each segment a round, from the last column to the first. A stable sort by the
   new byte turns the order of the suffixes one column on into the order here, and
   common prefixes follow from the least value between neighbours. Where a suffix
   shares ``LENGTH`` bytes with a neighbour, its string is a repeat.

An anchor with more than ``MAX_SEGMENTS`` different segments would be too much for
one task. Its strings are counted by hash instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import staged
from .common import read_table, row_key

LENGTH = 400
ANCHOR = 100
MAX_SEGMENTS = 20_000
# Segments that a task sorts together; those of one anchor are never parted.
SORTED_TOGETHER = 8_000
# Long texts are scanned in parts; a place in a part takes PLACE_BITS bits.
PLACE_BITS = 20

_FACTOR = 0x5851F42D4C957F2D
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse, for every place in a part."""
    size = (1 << PLACE_BITS) + 1
    up, down = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _hashes(part: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on."""
    up, down = _powers()
    total = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=total[1:])
    found = (total[width:] - total[:-width]) * down[: len(part) - width + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0x9E3779B97F4A7C15)
    return found ^ found >> np.uint64(29)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from running minima in blocks of that width."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def segments_of(text: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut a text into segments: arrays of starts, numbers of strings, the anchor's distance, and its hash."""
    codes = np.frombuffer(text, np.uint8)
    step = (1 << PLACE_BITS) - length
    places = np.uint64((1 << PLACE_BITS) - 1)
    for first in range(0, len(codes) - length + 1, step):
        part = codes[first : first + step + length - 1]
        hashes = _hashes(part, anchor)
        ranked = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
        at = (_least_in_windows(ranked, length - anchor + 1) & places).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        yield starts + first, np.diff(np.r_[starts, len(at)]), at[starts] - starts, hashes[at[starts]].view(np.int64)


def segments(docs: DataFrame) -> DataFrame:
    """All segments of all texts: ``document``, ``start``, ``strings``, ``offset``, ``anchor`` and ``content`` (hashes)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], [], [], []]
            for document, text in zip(batch.column("document").to_pylist(), batch.column("text").to_pylist()):
                for starts, strings, offsets, anchors in segments_of(text):
                    contents = np.fromiter(
                        (xxhash.xxh3_64_intdigest(text[a : a + n + LENGTH - 1]) for a, n in zip(starts.tolist(), strings.tolist())),
                        np.uint64, len(starts)).view(np.int64)
                    for column, values in zip(columns, (np.full(len(starts), document), starts, strings, offsets, anchors, contents)):
                        column.append(values)
            if columns[0]:
                arrays = [pa.array(np.concatenate(c).astype(np.int64)) for c in columns]
                yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, _SEGMENTS)], schema=_SEGMENTS)

    return docs.select("document", "text").mapInArrow(
        cut, "document long, start long, strings int, offset int, anchor long, content long")


_SEGMENTS = pa.schema([("document", pa.int64()), ("start", pa.int64()), ("strings", pa.int32()),
                       ("offset", pa.int32()), ("anchor", pa.int64()), ("content", pa.int64())])


def repeated_strings(pieces: list[bytes], offsets: np.ndarray, strings: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which strings of these segments another segment has as well.

    Returns a boolean matrix, segment by string. ``offsets`` are the places of
    the anchors, at which the segments are aligned.
    """
    left = int(offsets.max())
    width = left + max(len(p) - int(o) for p, o in zip(pieces, offsets))
    columns = np.zeros((width, len(pieces)), np.uint16)  # a byte's value plus one; 0 where a segment has none
    for i, (piece, offset) in enumerate(zip(pieces, offsets.tolist())):
        columns[left - offset : left - offset + len(piece), i] = np.frombuffer(piece, np.uint8)
        columns[left - offset : left - offset + len(piece), i] += 1
    found = np.zeros((len(pieces), int(strings.max())), bool)
    order = np.arange(len(pieces))
    common = np.zeros(len(pieces) + 1, np.int32)  # bytes that a suffix shares with the one before it
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        together = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] > 0))
        before, after = moved[together], moved[together + 1]
        order = order[moved]
        shared = np.zeros_like(common)
        if len(together):
            between = np.column_stack([before + 1, after + 1]).ravel()
            shared[together + 1] = np.minimum.reduceat(common, between)[::2] + 1
        common = shared
        if column <= left:
            repeats = np.maximum(common[:-1], common[1:]) >= length
            at = order[repeats]
            string = column - left + offsets[at]
            ours = (string >= 0) & (string < strings[at])
            found[at[ours], string[ours]] = True
    return found


def _runs(found: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ends of the runs of set values."""
    edges = np.flatnonzero(np.diff(np.r_[False, found, False]))
    return edges[::2].tolist(), edges[1::2].tolist()


def _spans_in_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the segments of whole anchors together; return the repeated spans of those that occur once."""

    def sorted_together(table: pa.Table) -> pa.RecordBatch:
        documents, starts, ends = [], [], []
        strings, offsets = table.column("strings").to_numpy(), table.column("offset").to_numpy()
        found = repeated_strings(table.column("piece").to_pylist(), offsets, strings)
        some = np.flatnonzero(found.any(axis=1) & (table.column("copies").to_numpy() == 1))
        owners, places = table.column("document").to_numpy(), table.column("start").to_numpy()
        for i in some.tolist():
            for a, b in zip(*_runs(found[i])):
                documents.append(owners[i])
                starts.append(places[i] + a)
                ends.append(places[i] + b - 1 + LENGTH)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (documents, starts, ends)], ["document", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= SORTED_TOGETHER:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            bounds = np.r_[0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1]
            done = 0
            while bounds[-1] - done >= SORTED_TOGETHER:
                end = int(bounds[np.searchsorted(bounds, done + SORTED_TOGETHER)])
                yield sorted_together(table.slice(done, end - done))
                done = end
            held = table.slice(done).combine_chunks().to_batches()
    if held:
        yield sorted_together(pa.Table.from_batches(held))


def _pieces(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Fetch the bytes of the wanted segments, visiting each text once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, text, items in zip(*(batch.column(c).to_pylist() for c in ("document", "text", "items"))):
                rows = [item | {"document": document, "piece": text[item["start"] : item["start"] + item["strings"] + LENGTH - 1]}
                        for item in items]
                yield pa.RecordBatch.from_pylist(rows, schema=_PIECES)

    items = wanted.groupBy("document").agg(
        F.collect_list(F.struct("start", "strings", "offset", "anchor", "copies", "crowded")).alias("items"))
    return texts.join(items.hint("shuffle_hash"), "document").mapInArrow(
        cut, "document long, start long, strings int, offset int, anchor long, copies long, crowded boolean, piece binary")


_PIECES = pa.schema([("document", pa.int64()), ("start", pa.int64()), ("strings", pa.int32()), ("offset", pa.int32()),
                     ("anchor", pa.int64()), ("copies", pa.int64()), ("crowded", pa.bool_()), ("piece", pa.binary())])


def _counted_strings(pieces: DataFrame) -> DataFrame:
    """Repeated spans of crowded anchors, by counting the hash of every string."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, start, piece in zip(*(batch.column(c).to_pylist() for c in ("document", "start", "piece"))):
                hashes = _hashes(np.frombuffer(piece, np.uint8), LENGTH).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), document)), pa.array(start + np.arange(len(hashes))), pa.array(hashes)],
                    ["document", "start", "string"])

    strings = pieces.mapInArrow(hashed, "document long, start long, string long")
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    return strings.join(repeated, "string").select("document", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Per ``document``, the ``spans`` (start, end) of its repeated strings; they may overlap.

    ``texts`` has ``doc_id``, ``document`` (a key) and ``text`` (binary).
    """
    found = staged(segments(texts), "segments")
    equal = found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("document", "start", "strings", "offset")).alias("first"))
    equal = staged(equal, "equal-segments")
    families = equal.groupBy("anchor").agg(F.count("*").alias("segments")).filter("segments > 1")
    wanted = equal.join(families, "anchor").select(
        "first.*", "anchor", "copies", (F.col("segments") > MAX_SEGMENTS).alias("crowded"))
    crowded = not families.filter(F.col("segments") > MAX_SEGMENTS).isEmpty()
    pieces = _pieces(texts, wanted)
    together = (pieces.filter("NOT crowded") if crowded else pieces).repartition("anchor").sortWithinPartitions("anchor")
    spans = together.mapInArrow(_spans_in_segments, "document long, start long, end long")
    if crowded:
        spans = spans.unionAll(_counted_strings(pieces.filter("crowded")))
    copied = found.join(equal.filter("copies > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "document", "start", (F.col("start") + F.col("strings") + (LENGTH - 1)).alias("end"))
    return spans.unionAll(copied).groupBy("document").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Join spans that overlap or touch."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated strings out of every text.

    Returns ``doc_id``, ``removed`` (spans of byte places, merged), ``n_bytes``
    and ``kept`` (the bytes left, joined; a cut may part a character). A null text
    counts as empty. Rows equal in id and text are one document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = [merged(spans) for spans in batch.column("spans").to_pylist()]
            kept, sizes = [], []
            for text, spans in zip(batch.column("text").to_pylist(), removed):
                ends = [0, *(end for _, end in spans)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)])))
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[{"start": a, "end": b} for a, b in spans] for spans in removed], _SPANS),
                 pa.array(sizes, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "removed", "n_bytes", "kept"])

    texts = docs.select(F.col("doc_id").cast("long"), row_key().alias("document"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(texts)
    return texts.join(spans.hint("shuffle_hash"), "document", "left").mapInArrow(
        cut, "doc_id long, removed array<struct<start: long, end: long>>, n_bytes long, kept binary")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def repeat_removal_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: its bytes, those removed as repeats, in how many runs, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, base_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
