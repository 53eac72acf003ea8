"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# The white space that separates words: blank, tab, line feed, vertical tab,
# form feed and carriage return. No other Unicode space counts.
SPACES = " \t\n\x0b\x0c\r"
SPACES_PATTERN = r"[\x20\x09-\x0D]+"


def let_workers_import(spark: SparkSession) -> None:
    """Put the folder that holds this package on the Python workers' path.

    Needed where the package runs from a checkout; on a cluster it is installed
    or sent with ``--py-files``, and the extra path does no harm.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in paths.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [paths, root]))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table stored as ``<base_dir>/<name>.parquet``."""
    let_workers_import(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def row_key() -> Column:
    """A 64-bit key of a document row, never null.

    Rows equal in id and text share it: they are one document to the operators
    that gather results per document. Null ids are told apart by their texts.
    """
    return F.xxhash64("doc_id", "text")


def words_of(text: Column) -> Column:
    """The text's words as an array; a null or blank text has none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACES_PATTERN))


def join_summary(rows: DataFrame, summary: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table that holds one row a key, so that a hot key's rows can be split over tasks.

    Adaptive execution splits a hot partition only where both sides come straight
    from a shuffle. A summary grouped by the key doesn't; asking for equal hashes
    too makes Spark shuffle that small side once more.
    """
    other = summary.withColumnRenamed(key, "_key")
    same = (F.col(key) == F.col("_key")) & (F.hash(key) == F.hash("_key"))
    return rows.join(other, same, how).drop("_key")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows sorted by cell so that no cell is split between two tables."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        if not len(cells):
            continue
        last = int(np.searchsorted(cells, cells[-1]))  # where the batch's last cell starts
        if last or (kept and kept[-1].column("cell")[-1].as_py() != cells[0]):
            yield pa.Table.from_batches([*kept, batch.slice(0, last)])
            kept = [batch.slice(last)]
        else:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)
