"""Count tokens with a whole-token shortcut.

Most pieces of text that the pre-tokenizer cuts out are vocabulary entries. An
entry is proven when its own string, encoded alone, gives exactly one token;
proven pieces are counted by lookup. Only other pieces are merged, each once per
worker while it is remembered.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import vocab
from .common import read_table

TOKEN_LIMIT = 512
# Merged pieces that a worker remembers before it starts afresh.
REMEMBERED = 500_000


@functools.lru_cache(maxsize=2)
def proven_tokens(definition: str) -> dict[str, int]:
    """Vocabulary strings that the pre-tokenizer leaves whole and that encode alone as one token, each with 1."""
    vocabulary = vocab.load(definition)
    whole = regex.compile(vocab.SPLIT_PATTERN)
    found = {}
    for piece in vocabulary.pieces:
        try:
            text = piece.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if text and whole.fullmatch(text) and len(vocabulary.encoding.encode_ordinary(text)) == 1:
            found[text] = 1
    return found


class PieceCounts(dict):
    """Tokens of a piece: 1 for proven tokens, otherwise found by merging and then remembered."""

    def __init__(self, definition: str) -> None:
        self.proven = proven_tokens(definition)
        self.merge = vocab.load(definition).encoding.encode_ordinary
        super().__init__(self.proven)

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.proven) + REMEMBERED:
            self.clear()
            self.update(self.proven)
        n = self[piece] = len(self.merge(piece))
        return n


@functools.lru_cache(maxsize=2)
def counter_for(definition: str):
    """A function from text to its number of tokens, special strings counted as the one token each is."""
    counts = PieceCounts(definition)
    split = regex.compile(vocab.SPLIT_PATTERN).findall
    special = vocab.load(definition).encoding.special_tokens_set
    at_special = regex.compile("|".join(map(regex.escape, sorted(special)))) if special else None

    def count(text: str) -> int:
        if at_special and at_special.search(text):
            parts = at_special.split(text)
            return len(parts) - 1 + sum(sum(map(counts.__getitem__, split(part))) for part in parts)
        return sum(map(counts.__getitem__, split(text)))

    return count


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document; a null text counts as empty."""
    definition = vocab.read_definition(tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter_for(definition)
        for batch in batches:
            tokens = [count(text) if text else 0 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return texts.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")


def token_count_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    counts = count_tokens(read_table(spark, base_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
