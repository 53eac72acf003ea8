"""Rearrange documents for fill-in-the-middle training, with a piece table.

A text is never edited. A document is a list of pieces, each a range of bytes in
one of two buffers that don't change: the text, and the sentinels. Cutting splits
the one piece of the text into prefix, middle and suffix; arranging permutes the
three and puts a sentinel before each; the inverse permutation restores them.
Texts and hashes are streamed from the pieces.

Cuts fall between tokens. A token is a word with the white space before it; white
space at the end of a text is a token of its own. Every choice comes from a hash of
the document's id, so reruns agree and lost tasks can be repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACES, read_table

SEED = 42
PERCENT_ARRANGED = 50
PERCENT_SUFFIX_FIRST = 80  # of the arranged documents

PREFIX, MIDDLE, SUFFIX = range(3)
SENTINELS = (b"<P>", b"<M>", b"<S>")  # before prefix, middle and suffix
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"

_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))


class Piece(NamedTuple):
    """A range of bytes in a buffer."""

    buffer: bytes
    start: int
    end: int

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.end]

    def chars(self) -> int:
        """Code points in the piece: its bytes but those that continue a character."""
        return int(np.count_nonzero(np.frombuffer(self.view(), np.uint8) & 0xC0 != 0x80))


class Arranged(NamedTuple):
    """A document as pieces, and how they were arranged."""

    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    pieces: list[Piece]


def joined(pieces: Iterable[Piece]) -> bytes:
    return b"".join(piece.view() for piece in pieces)


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of the pieces' bytes, which are not joined for it."""
    streamed = hashlib.sha256()
    for piece in pieces:
        streamed.update(piece.view())
    return streamed.hexdigest()


def token_ends(text: bytes) -> np.ndarray:
    """The byte at which each of the text's tokens ends."""
    space = _IS_SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.append(ends, len(text)) if text else ends


def arrange(text: bytes, doc_id: int | None, seed: int = SEED, arranged: int = PERCENT_ARRANGED,
            suffix_first: int = PERCENT_SUFFIX_FIRST) -> Arranged:
    """Cut and arrange one text, or leave it plain.

    Empty texts and texts that hold a sentinel stay plain. A null id counts as empty text in the hash.
    """
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, other, chosen, order = (int.from_bytes(key[i : i + 4]) for i in range(0, 16, 4))
    ends = token_ends(text)
    n = len(ends)
    if not text or chosen % 100 >= arranged or any(mark in text for mark in SENTINELS):
        return Arranged(n, PLAIN, None, None, [Piece(text, 0, len(text))])
    low, high = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), other % (n + 1))))
    parts = Piece(text, 0, low), Piece(text, low, high), Piece(text, high, len(text))
    form = "spm" if order % 100 < suffix_first else "psm"
    pieces = [piece for part in ORDERS[form] for piece in (Piece(SENTINELS[part], 0, 3), parts[part])]
    return Arranged(n, form, parts[PREFIX].chars(), parts[MIDDLE].chars(), pieces)


def restored(output: bytes, form: str) -> list[Piece]:
    """The pieces of an arranged text in their first order, without sentinels.

    The parts hold no sentinel, so each sentinel stands where it is found first.
    """
    if form == PLAIN:
        return [Piece(output, 0, len(output))]
    order = ORDERS[form]
    starts, at = [], 0
    for part in order:
        at = output.index(SENTINELS[part], at) + 3
        starts.append(at)
    ends = [start - 3 for start in starts[1:]] + [len(output)]
    parts = [Piece(output, start, end) for start, end in zip(starts, ends)]
    return [parts[order.index(part)] for part in (PREFIX, MIDDLE, SUFFIX)]


def _per_document(docs: DataFrame, others: list[str], made: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply ``made`` to each document's text, as UTF-8 bytes, and its values in ``others``."""
    fields = [field.split() for field in schema.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string()}[kind] for _, kind in fields]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [made(*values) for values in zip(*(column.to_pylist() for column in batch.columns))]
            columns = zip(*found) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds)], [name for name, _ in fields])

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(text.alias("text"), *others).mapInArrow(rows, schema)


def fill_in_middle(docs: DataFrame, **options) -> DataFrame:
    """Cut and arrange every document for training.

    Returns ``doc_id``, ``n`` (tokens), ``form`` (plain, psm or spm by the order of the
    parts), ``prefix_chars`` and ``middle_chars`` (null if plain) and ``text``. A null
    text counts as empty. ``options`` are those of ``arrange``.
    """
    def made(text: bytes, doc_id: int | None) -> tuple:
        *about, pieces = arrange(text, doc_id, **options)
        return doc_id, *about, joined(pieces).decode("utf-8", "replace")

    return _per_document(docs, ["doc_id"], made,
                         "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def restore(arranged: DataFrame) -> DataFrame:
    """The first texts of arranged documents, from ``text`` and ``form``: ``doc_id`` and ``text``."""
    def made(text: bytes, doc_id: int | None, form: str) -> tuple:
        return doc_id, joined(restored(text, form)).decode("utf-8", "replace")

    return _per_document(arranged, ["doc_id", "form"], made, "doc_id long, text string")


def fill_in_middle_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document was arranged, with hashes of the arranged text and of the text restored from it."""
    def made(text: bytes, doc_id: int | None) -> tuple:
        *about, pieces = arrange(text, doc_id)
        return doc_id, *about, digest(pieces), digest(restored(joined(pieces), about[1]))

    return _per_document(
        read_table(spark, base_dir, "documents"), ["doc_id"], made,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
