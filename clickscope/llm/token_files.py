"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

A file row is a block of whole documents, in ascending doc_id order within and
across blocks. A block ranks the ids it uses by frequency, so common tokens take
one byte. Ranks are stored as StreamVByte does: the low bytes of each rank, as
many as it needs, in ``data``, and apart from them two bits a rank in ``control``
that say how many (four ranks a control byte, low bits first). ``ids_by_rank``
turns ranks back into ids. Files are Parquet, so a lost task leaves no half file,
and any reader of Parquet gets at the blocks.

| column | meaning |
| --- | --- |
| shard, block | ascending in document order |
| shard_start | ids in this shard before the block |
| n_ids | ids in the block |
| doc_ids, lengths | the block's documents and the ids of each, end id included |
| ids_by_rank | 4-byte little-endian ids, most frequent first |
| control, data | the coded ranks |
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import fresh_dir
from . import vocab
from .common import read_table

END_ID = 0
# A block is closed once it holds so many ids; a longer document is a block of its own.
BLOCK_IDS = 1_000_000

FILE_SCHEMA = (
    "shard int, block int, shard_start long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "ids_by_rank binary, control binary, data binary"
)
# Bytes of each of the four ranks that a control byte describes.
BYTES_BY_CONTROL = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Code ids as (ids_by_rank, control, data)."""
    used, at, counts = np.unique(ids, return_inverse=True, return_counts=True) if len(ids) and ids.max() > 1 << 22 \
        else _counted(ids)
    by_rank = np.argsort(-counts, kind="stable")
    rank_of = np.empty(len(used), np.uint32)
    rank_of[by_rank] = np.arange(len(used), dtype=np.uint32)
    ranks = rank_of[at]
    extra = (ranks > 0xFF).astype(np.uint8)
    for limit in (0xFFFF, 0xFFFFFF):
        if len(used) > limit:
            extra += ranks > limit
    quads = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    quads[: len(ranks)] = extra
    quads = quads.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    width = int(extra.max(initial=0)) + 1
    as_bytes = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    data = as_bytes[np.arange(width, dtype=np.uint8) <= extra[:, None]]
    return used[by_rank].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """np.unique with inverse and counts by counting, for ids of a bounded range."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.uint32)
    place[used] = np.arange(len(used), dtype=np.uint32)
    return used, place[ids], counts[used]


def unpack(ids_by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    sizes = BYTES_BY_CONTROL[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    stored = np.frombuffer(data, np.uint8)
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = ends - sizes
    ranks = stored[starts].astype(np.uint32)
    for k in range(1, int(sizes.max(initial=1))):
        longer = np.flatnonzero(sizes > k)
        ranks[longer] |= stored[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ids_by_rank, "<u4")[ranks]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every document, append ``end_id`` to each, and write the ids to a new folder ``path``.

    A null text counts as empty: its document has the end id alone. Documents
    without id come first.
    """
    definition = vocab.read_definition(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocab.load(definition).encoding
        end = np.array([end_id], np.uint32)
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            lengths = [len(p) + 1 for p in parts[::2]]
            row = [shard, number, before, len(ids), doc_ids, lengths, *pack(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, ARROW_SCHEMA)], schema=ARROW_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoding.encode_to_numpy(text or "", allowed_special="all")
                doc_ids.append(doc_id)
                parts += [ids, end]
                held += len(ids) + 1
                if held >= BLOCK_IDS:
                    yield block()
                    number, before, doc_ids, parts, held = number + 1, before + held, [], [], 0
        if doc_ids:
            yield block()

    # Ties and repeated rows are put in the order of their texts.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


ARROW_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("ids_by_rank", pa.binary()), ("control", pa.binary()), ("data", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of token files back.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (end id included) and ``ids_crc32`` (of the ids as little-endian
    32-bit integers).
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row a shard: a few bytes for each file.
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["ids_by_rank"], row["control"], row["data"], row["n_ids"]).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends.tolist(), row["lengths"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + row["shard_start"] + ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(F.broadcast(starts), "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files, then read each document's place, length and checksum from them."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path)
    return read_token_files(spark, path)
