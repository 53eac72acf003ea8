"""Byte-level BPE vocabularies, loaded from a tokenizer file on the driver and rebuilt once per Python worker."""

from __future__ import annotations

import functools
import json
import os
from dataclasses import dataclass

import tiktoken

# How the byte-level pre-tokenizer of these files splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_path() -> str:
    """The vocabulary used when a caller names none: byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_definition(path: str | None = None) -> str:
    """The text of a tokenizer file. It is read on the driver and sent to the tasks (about 1.5 MB)."""
    with open(path or default_path(), encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """An encoder, and each id's bytes."""

    encoding: tiktoken.Encoding
    pieces: list[bytes]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens become those tokens."""
        return self.encoding.encode(text, allowed_special="all")


@functools.lru_cache(maxsize=2)
def load(definition: str) -> Vocabulary:
    """Build the vocabulary of a byte-level BPE tokenizer file, checking that its ids follow its merges."""
    parts = json.loads(definition)
    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in parts["added_tokens"] if t["special"]}
    tokens = parts["model"]["vocab"]
    ranks = {bytes(symbols[c] for c in token): i for token, i in tokens.items() if token not in special}
    merged = [tokens["".join(m if isinstance(m, list) else m.split(" "))] for m in parts["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("merge order and ids differ; this encoder needs ids in merge order")
    pieces = [b""] * (max([*ranks.values(), *special.values()]) + 1)
    for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
        pieces[i] = piece
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return Vocabulary(encoding, pieces)
