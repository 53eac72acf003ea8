"""Find secrets in documents, and tell copied examples from live-looking credentials.

Each text is scanned for candidates: assigned passwords and tokens, access keys and
long hexadecimal numbers, and four kinds that are less certain by their look alone.
Every candidate's value is hashed, and the hashes are counted over the whole corpus by
distinct repositories and distinct owners. A value that several owners hold is an
example that was copied around, as from a manual. One that stays with few owners
looks live. The less certain kinds are reported only if they look live; the others
always are, with their verdict.

Only hashes, positions and ids are shuffled, never texts or secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import staged
from .common import read_table

EXAMPLE_OWNERS = 3  # a value that so many owners hold is an example

# Kinds of candidates: name, pattern, and the fewest characters of the value. The value is
# the pattern's last group, or all of the match.
CERTAIN = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"AKIA[A-Z0-9]+", 18),
    ("hex", r"[0-9a-f]{16,}", 16),
]
UNCERTAIN = [
    ("bearer", r"Bearer\x20+([A-Za-z0-9._~+/-]+=*)", 16),
    ("login", r"://[^\s/:@]++:([^\s/:@]++)@", 6),
    ("private", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----([^-]+)-----END", 64),
    ("mixed", r"[A-Za-z0-9+/_-]{24,}", 24),  # with a capital, a small letter and a digit
]
KINDS = [name for name, _, _ in CERTAIN + UNCERTAIN]
MIXED = KINDS.index("mixed")
_MIXTURE = [re.compile(part) for part in ("[A-Z]", "[a-z]", "[0-9]")]
_PATTERNS = [(re.compile(pattern, re.ASCII), fewest) for _, pattern, fewest in CERTAIN + UNCERTAIN]


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """Kind (its place in KINDS), start, end and hashed value of each candidate, in code points.

    Matches of one kind never overlap. An uncertain one is left out where it overlaps a certain one.
    """
    found = []
    for kind, (pattern, fewest) in enumerate(_PATTERNS):
        if kind == len(CERTAIN):
            spans = sorted((start, end) for _, start, end, _ in found)
            starts = [start for start, _ in spans]
            ends = list(accumulate((end for _, end in spans), max))
        for match in pattern.finditer(text):
            value = match[match.re.groups]
            if len(value) < fewest:
                continue
            start, end = match.span()
            if kind >= len(CERTAIN):
                if kind == MIXED and not all(part.search(value) for part in _MIXTURE):
                    continue
                before = bisect_left(starts, end)
                if before and ends[before - 1] > start:
                    continue
            found.append((kind, start, end, xxhash.xxh3_64_intdigest(value) - (1 << 63)))
    return found


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` of every document row.

    ``secrets`` is an array of structs, by start and then by kind: ``start``, ``kind``
    (its place in KINDS), ``end`` (exclusive, in code points), ``owners`` and
    ``repositories`` that hold the value, and ``example``. ``owner`` and ``repository``
    name columns; where documents don't come from repositories, each is its own. All
    rows with a null owner have one owner. A null or empty text has no secrets.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "value"), one)) for one in candidates(text)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "owner", "repository")), pa.array(found, kind)],
                ["doc_id", "owner", "repository", "found"])

    texts = docs.select("doc_id", F.xxhash64(owner).alias("owner"), F.xxhash64(repository).alias("repository"),
                        F.coalesce("text", F.lit("")).alias("text"))
    found = "array<struct<kind: int, start: int, end: int, value: long>>"
    scan = texts.mapInArrow(scanned, f"doc_id long, owner long, repository long, found {found}")
    scan = staged(scan.withColumn("row", F.monotonically_increasing_id()), "secrets")

    each = scan.select("row", "doc_id", "owner", "repository", F.inline("found"))
    # Reduced step by step, so a value that very many documents hold is counted where it lies.
    held = each.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("n"))
    held = held.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    example = F.col("owners") >= example_owners
    judged = each.join(held, "value").filter((F.col("kind") < len(CERTAIN)) | ~example).groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", example.alias("example"))))
        .alias("secrets"))
    # A document may lose all its candidates as examples, so every row is asked for its own.
    return scan.select("row", "doc_id").join(judged.drop("doc_id"), "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)).alias("secrets"))


def listed(secrets: Column) -> Column:
    """Secrets as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(names, s.kind), s.start.cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: how many of each certain kind, where all stand, and how many look live."""
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s.kind == kind)
    certain = F.filter("secrets", lambda s: s.kind < len(CERTAIN))
    return find_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id", *[of_kind(kind).alias(f"n_{name}") for kind, (name, _, _) in enumerate(CERTAIN)],
        F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        count(lambda s: ~s.example).alias("n_live"))
