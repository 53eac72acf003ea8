"""Turn a folder's documents into encoded training data, stage by stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.config import staged
from clickscope.llm import chunk_encoding, line_dedup, mixing, ngram_join, quality
from clickscope.llm.common import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop bad lines, and documents that fail the rules or lose too much text."""
    return quality.clean(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove the lines that many documents share."""
    return line_dedup.dedup_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return ngram_join.keep_one(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source to its target weight, in training order; a document may be taken twice or not at all."""
    return mixing.mix(docs)


def encoding(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return chunk_encoding.encode(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("n-gram join", near_duplicates),
    ("source mixing", source_mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
