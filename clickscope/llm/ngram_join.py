"""Find near-duplicate texts: Jaccard similarity of word n-grams, with Bayesian pruning.

1. Texts with the same n-grams are one class; only classes go on, with their
   number of copies.
2. Classes that agree on a band of MinHash values meet in a bucket.
3. In a bucket, pairs compare their MinHash values a few at a time. After each
   step, a pair is dropped when the posterior probability that it reaches the
   threshold is below ``TOLERANCE``. Buckets return links to one class of each
   connected part, not pairs, so output stays linear.
4. The links' connected components are groups of candidates. Each text is sent to
   its group once, and reduced to the n-grams in which it differs from the group's
   reference text. These differences suffice to verify all pairs exactly.

Large buckets and groups are cut into blocks, and every pair of blocks is a unit
of work, so no task holds a whole group. Only MinHash values and differences are
copied to several units, never texts. Nothing is capped: all members of a bucket
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import staged
from .common import join_summary, read_table, row_key, whole_cells
from .components import components

WORDS = 5
THRESHOLD = 0.8
BANDS = 20
ROWS = 4
STEP = 16  # MinHash values compared before each pruning
TOLERANCE = 1e-4
BUCKET_BLOCK = 1000
GROUP_BLOCK = 2000  # texts
GROUP_GRAMS = 8_000_000  # n-grams of a block's texts

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, BANDS * ROWS, np.uint64)
_PLACES = _RANDOM.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


class WordHashes(dict):
    """Hashes of words, remembered per worker up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """The different hashed word n-grams of a text; a text of fewer words has one, of all its words."""
    found = text.split()
    hashes = np.fromiter(map(word_hashes().__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    if not width:
        return hashes
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total += hashes[k : k + len(total)] * _PLACES[k]
    total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0x9E3779B97F4A7C15))


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """MinHash values (32 bits each) of a set of n-grams."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 2048):
        part = grams[start : start + 2048]
        for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
            least[k] = min(least[k], (part * factor + offset).min())
    return (least >> np.uint64(32)).astype(np.uint32)


def needed_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """After each step of comparisons, the fewest matches that leave the threshold within reach.

    With a uniform prior, the similarity after m matches in n is distributed as
    Beta(m + 1, n - m + 1).
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            density = np.exp(m * np.log(grid) + (n - m) * np.log1p(-grid) - (m * np.log((m + .5) / (n + 1)) + (n - m) * np.log((n - m + .5) / (n + 1))))
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                needed.append(m)
                break
    return needed


def signatures(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document row: ``doc_id``, ``document`` (its key), ``grams`` (a hash of its set of n-grams, null if it
    has no words), ``size`` (of that set), ``buckets`` and ``values`` (MinHash)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, buckets, values = [], [], [], []
            for text in batch.column("text").to_pylist():
                grams = shingles(text, words)
                sizes.append(len(grams))
                if not len(grams):
                    keys.append(None), buckets.append(None), values.append(None)
                    continue
                least = min_hashes(grams)
                keys.append(xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63))
                bands = least.reshape(BANDS, ROWS)
                buckets.append([xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) - (1 << 63) for k, band in enumerate(bands)])
                values.append(least.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("document"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(buckets, pa.list_(pa.int64())), pa.array(values, pa.binary())],
                ["doc_id", "document", "grams", "size", "buckets", "values"])

    texts = docs.select(F.col("doc_id").cast("long"), row_key().alias("document"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(signed, "doc_id long, document long, grams long, size int, buckets array<long>, values binary")


def own_block(blocks: str) -> Column:
    """The block of its group or bucket that a class belongs to."""
    return F.pmod(F.xxhash64("grams", F.lit(1)), blocks).cast("int")


def in_cells(members: DataFrame, group: str, blocks: str) -> DataFrame:
    """Send each member of a group to the cells of its block; column ``blocks`` is the group's number of blocks.

    A cell is a pair of blocks, or a block with itself. Members of a cell of two
    blocks have ``side`` 0 or 1, those of a block with itself null.
    """
    cells = members.withColumn("own", own_block(blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)))
    return cells.withColumn("cell", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))).withColumn(
        "side", F.when(F.col("own") < F.col("other"), 0).when(F.col("own") > F.col("other"), 1)
    ).drop("own", "other", group, blocks)


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the least item that links (a, b) connect it to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _sides(table: pa.Table) -> np.ndarray:
    return table.column("side").fill_null(-1).to_numpy()


def candidate_links(signed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links (``node``, ``root``) between classes whose MinHash values leave the threshold within reach."""
    needed = needed_matches(threshold)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cells, sides, nodes = table.column("cell").to_numpy(), _sides(table), table.column("grams").to_numpy()
            values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint32).reshape(len(cells), -1)
            found = []
            for lag in range(1, len(cells)):
                a = np.flatnonzero(cells[lag:] == cells[:-lag])
                if not len(a):
                    break
                b = a + lag
                open_ = (sides[a] != sides[b]) | (sides[a] < 0)
                a, b = a[open_], b[open_]
                matches = np.zeros(len(a), np.int64)
                for start, least in zip(range(0, values.shape[1], STEP), needed):
                    matches += (values[a, start : start + STEP] == values[b, start : start + STEP]).sum(axis=1)
                    likely = matches >= least
                    a, b, matches = a[likely], b[likely], matches[likely]
                found.append((a, b))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                root = least_linked(len(cells), a, b)
                at = np.flatnonzero(root != np.arange(len(cells)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[at]), pa.array(nodes[root[at]])], ["node", "root"])

    classes = signed.filter("grams IS NOT NULL").dropDuplicates(["grams"])
    entries = classes.select("grams", F.explode("buckets").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1").select(
        "bucket", F.ceil(F.col("members") / BUCKET_BLOCK).cast("int").alias("blocks"))
    met = join_summary(entries, crowded, "bucket").join(classes.select("grams", "values"), "grams")
    cells = in_cells(met, "bucket", "blocks").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(linked, "node long, root long")


def differences(texts: DataFrame, words: int = WORDS) -> DataFrame:
    """Replace each ``text`` by ``difference``: the n-grams that it or its group's reference text has, but not both.

    ``texts`` has ``group`` (the ``grams`` of its reference), ``blocks`` (the number
    of blocks it is cut into), ``grams``, ``size``, ``copies`` and ``text``
    (binary). The reference is sent to every block, other texts to their own.
    """
    columns = ["group", "blocks", "grams", "size", "copies"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reference = np.empty(0, np.uint64)
        for batch in batches:
            found = []
            first, own = batch.column("is_reference").to_pylist(), batch.column("is_own").to_numpy(zero_copy_only=False)
            for text, starts in zip(batch.column("text"), first):
                grams = shingles(text.as_py(), words)
                if starts:
                    reference = grams
                found.append(np.setxor1d(reference, grams, assume_unique=True).tobytes())
            whole = pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(found, pa.binary())], [*columns, "difference"])
            yield whole.filter(pa.array(own))

    reference = F.col("grams") == F.col("group")
    placed = texts.withColumn("own", own_block("blocks")).withColumn("is_reference", reference).withColumn(
        "block", F.explode(F.when(reference, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own")))
    ).withColumn("is_own", F.col("own") == F.col("block")).drop("own")
    ordered = placed.repartition("group", "block").sortWithinPartitions("group", "block", F.desc("is_reference"))
    return ordered.mapInArrow(compared, "group long, blocks int, grams long, size int, copies long, difference binary")


def verified_links(differing: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compare all texts of each group exactly, by their ``differences``.

    Returns ``node``, ``root`` (a class that links connect it to, or itself) and
    ``links``, the copies of all classes that reach the threshold with it in this
    cell.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cells = table.column("cell").to_numpy()
            bounds = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            sides, nodes, copies = _sides(table), table.column("grams").to_numpy(), table.column("copies").to_numpy()
            sizes = table.column("size").to_numpy()
            for start, end in zip(bounds, bounds[1:]):
                sets = [np.frombuffer(d.as_py(), np.uint64) for d in table.column("difference").slice(start, end - start)]
                near = similar(sets, sizes[start:end], threshold)
                side = sides[start:end]
                near &= (side[:, None] != side) | (side[:, None] < 0)
                own = nodes[start:end]
                root = least_linked(len(own), *np.nonzero(near))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(own[root]), pa.array(near @ copies[start:end])], ["node", "root", "links"])

    cells = in_cells(differing, "group", "blocks").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(compared, "node long, root long, links long")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of these sets shares, as a square matrix; a set's own count leaves out those only it has."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[gram] > 1
    gram, owner = (np.cumsum(counts > 1) - 1)[gram[shared]], owner[shared]
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 16 million
    width = 4096
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        low, high = np.searchsorted(gram, [start, start + width])
        has = np.zeros((len(sets), min(width, int(gram[-1]) + 1 - start)), np.float32)
        has[owner[low:high], gram[low:high] - start] = 1
        common += has @ has.T
    return common


def similar(differing: list[np.ndarray], sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sets have at least this Jaccard similarity, as a square matrix; no set with itself.

    The sets are given by their ``sizes`` and by how each differs from one and the
    same reference. Two sets differ from each other where exactly one of them
    differs from the reference.
    """
    apart = np.array([len(d) for d in differing], np.float64)
    either = apart[:, None] + apart - 2.0 * shared_counts(differing)
    both = sizes[:, None].astype(np.float64) + sizes
    near = both - either >= threshold * (both + either) - 1e-9
    np.fill_diagonal(near, False)
    return near


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """One row a document: ``doc_id``, ``document`` (its key), ``class_id`` and ``n_links``.

    ``n_links`` is the number of other documents with at least this similarity,
    copies included. Links connect documents into classes, named by their
    smallest doc_id. A text without words links to nothing and is a class of its
    own.
    """
    signed = staged(signatures(docs, words), "signatures")
    classes = signed.filter("grams IS NOT NULL").groupBy("grams").agg(
        F.min("doc_id").alias("first_id"), F.min("document").alias("document"), F.first("size").alias("size"), F.count("*").alias("copies"))
    groups = components(candidate_links(signed, threshold))
    found = groups.join(classes, F.col("node") == F.col("grams")).withColumnRenamed("root", "group")
    blocks = found.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / GROUP_BLOCK, F.sum("size") / GROUP_GRAMS)).cast("int").alias("blocks"))
    wanted = join_summary(found, blocks, "group").select("group", "blocks", "grams", "size", "copies", "document")
    texts = docs.select(row_key().alias("document"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    grouped = texts.join(wanted.hint("shuffle_hash"), "document").drop("document")
    links = staged(verified_links(differences(grouped, words), threshold), "links")
    roots = components(links.select("node", "root"))
    counts = links.groupBy(F.col("node").alias("counted")).agg(F.sum("links").alias("links"))
    rooted = classes.join(roots, F.col("grams") == F.col("node"), "left").join(
        counts, F.col("grams") == F.col("counted"), "left"
    ).select("grams", "first_id", "copies", F.coalesce("root", "grams").alias("root"),
             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = join_summary(rooted, names, "root").select("grams", "class_id", "n_links")
    return signed.select("doc_id", "document", "grams").join(named, "grams", "left").select(
        "doc_id", "document", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """Keep one document of each class, the one with the smallest doc_id; same columns as ``docs``.

    Rows equal in id and text are one document.
    """
    found = near_duplicates(docs, threshold, words).filter("doc_id <=> class_id").select("document").distinct()
    keyed = docs.select(row_key().alias("document"), F.struct("*").alias("doc"))
    return keyed.join(found.hint("shuffle_hash"), "document").dropDuplicates(["document"]).select("doc.*")


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(read_table(spark, base_dir, "documents")).select("doc_id", "class_id", "n_links")
