"""Encode documents chunk by chunk, reusing the tokens of chunks seen before.

A rolling hash over the text decides where chunks end, so a passage that many
documents share is cut alike wherever it stands, whatever surrounds it. A worker
encodes each different chunk once. Tokens next to a cut can't be trusted, as the
cut may have split a word, so every join is repaired: the text around the cut is
encoded anew, out to the nearest places where the tokenizer splits in any
context. Where a chunk holds no such place, the repair runs on into the next
chunk. The ids then agree exactly with those of the whole text.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import vocab
from .common import read_table

# A cut is made after a character whose rolling hash over HASHED characters has CUT_BITS zero bits: every 1,024
# characters on average.
HASHED = 16
CUT_BITS = 10
# Characters of chunks that a worker remembers before it starts afresh.
REMEMBERED = 16_000_000
# Documents whose ids are held and returned at once.
ENCODED_TOGETHER = 500

# Between a character that is no white space and a blank, the tokenizer splits in any context: none of its pieces
# holds white space after another character.
SAFE_BREAK = regex.compile(r"(?<=\S)(?= )")


def cut_places(text: str) -> list[int]:
    """Where the rolling hash ends chunks, as character positions inside the text."""
    if len(text) < HASHED:
        return []
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    rolled = codes * np.uint32(2654435761)
    width = 1
    while width < HASHED:  # doubling: a window's hash joins those of its halves
        rolled = rolled[:-width] * np.uint32(pow(0x01000193, width, 1 << 32)) + rolled[width:]
        width *= 2
    rolled ^= rolled >> np.uint32(15)
    cuts = np.flatnonzero((rolled * np.uint32(2246822519)) >> np.uint32(32 - CUT_BITS) == 0) + HASHED
    return cuts[cuts < len(text)].tolist()


class ChunkEncoder:
    """Encodes texts exactly, remembering the tokens inside chunks."""

    def __init__(self, vocabulary: vocab.Vocabulary) -> None:
        self.encode_text = vocabulary.encode
        self.known: dict[str, tuple[str, array, str] | None] = {}
        self.held = 0
        self.encoded_chunks = 0

    def parts(self, chunk: str) -> tuple[str, array, str] | None:
        """The chunk's text before its first safe break, the ids up to its last one, and the text after it."""
        if chunk in self.known:
            return self.known[chunk]
        first = SAFE_BREAK.search(chunk)
        found = None
        if first:
            last = chunk.rfind(" ")
            while last > first.start() and chunk[last - 1].isspace():
                last = chunk.rfind(" ", 0, last)
            last = max(last, first.start())
            found = chunk[: first.start()], array("I", self.encode_text(chunk[first.start() : last])), chunk[last:]
        self.encoded_chunks += 1
        self.held += len(chunk)
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = len(chunk)
        self.known[chunk] = found
        return found

    def encode(self, text: str) -> array:
        """The ids of a text, as unsigned 32-bit integers."""
        ids = array("I")
        pending = ""  # text since the last safe break, not encoded yet
        start = 0
        for end in [*cut_places(text), len(text)]:
            chunk = text[start:end]
            start = end
            if parts := self.parts(chunk):
                head, inner, tail = parts
                ids.extend(self.encode_text(pending + head))
                ids.extend(inner)
                pending = tail
            else:
                pending += chunk
        ids.extend(self.encode_text(pending))
        return ids


@functools.lru_cache(maxsize=2)
def encoder_for(definition: str) -> ChunkEncoder:
    return ChunkEncoder(vocab.load(definition))


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``ids`` (array of int) to ``doc_id`` and ``text``; a null text has no ids.

    The strings of special tokens inside texts become those tokens.
    """
    definition = vocab.read_definition(tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, ENCODED_TOGETHER):
                part = batch.slice(start, ENCODED_TOGETHER)
                ids = [np.frombuffer(encoder.encode(text or ""), np.int32) for text in part.column("text").to_pylist()]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), lists], ["doc_id", "text", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, text string, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Turn ``ids`` back into ``text``, special tokens included; returns ``doc_id`` and ``text``."""
    definition = vocab.read_definition(tokenizer)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocab.load(definition).pieces
        for batch in batches:
            texts = [decode_ids(pieces, ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def decode_ids(pieces: list[bytes], ids: Iterable[int]) -> str:
    """The text that ids stand for; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace")


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (of the decoded text). Ids stay in
    the task that made them.
    """
    definition = vocab.read_definition(tokenizer)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = encoder_for(definition), vocab.load(definition).pieces
        for batch in batches:
            sizes, of_ids, of_texts = [], [], []
            for text in batch.column("text").to_pylist():
                ids = encoder.encode(text or "")
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(np.asarray(ids, dtype="<u4").tobytes()).hexdigest())
                of_texts.append(hashlib.sha256(decode_ids(pieces, ids).encode("utf-8")).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text for every document."""
    return round_trip(read_table(spark, base_dir, "documents"))
