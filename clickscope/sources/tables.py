"""Readers that expose each input table under its declared schema.

A source is a path (a Parquet file or folder; a folder partitioned by ``date``
is pruned by filters on ``date``), the name of a catalog table, or a JDBC table.
Filters on the result (such as a task id) reach the Parquet scan or the JDBC
query as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas


@dataclass(frozen=True)
class JdbcTable:
    """A table read through Spark's JDBC source, such as a task table kept in MySQL."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


Source = str | JdbcTable


def _read(spark: SparkSession, source: Source, schema: T.StructType) -> DataFrame:
    if isinstance(source, JdbcTable):
        df = spark.read.jdbc(source.url, source.table, properties=source.properties)
        # Databases may fold unquoted names to upper case.
        df = df.toDF(*[c.lower() for c in df.columns])
    elif "/" in source or source.endswith(".parquet"):
        df = spark.read.schema(schema).parquet(source)
    else:
        df = spark.table(source)
    # Keep exactly the declared columns, in their declared order and types.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_actions(spark: SparkSession, source: Source) -> DataFrame:
    """The action log: one row per user action, repeats kept, 12 columns."""
    return _read(spark, source, schemas.ACTIONS)


def read_users(spark: SparkSession, source: Source) -> DataFrame:
    """User profiles, 7 columns; ``user_id`` is never null."""
    return _read(spark, source, schemas.USERS).where(F.col("user_id").isNotNull())


def read_products(spark: SparkSession, source: Source) -> DataFrame:
    """The product catalogue, 3 columns; ``extend_info`` stays raw JSON text."""
    return _read(spark, source, schemas.PRODUCTS)


def read_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Stored analysis tasks; ``task_param`` is the JSON cohort definition."""
    return _read(spark, source, schemas.TASKS)


def read_session_aggr_log(spark: SparkSession, source: Source) -> DataFrame:
    """The legacy statistics log of packed ``key=value`` strings."""
    return _read(spark, source, schemas.SESSION_AGGR_LOG)


def read_ad_log(spark: SparkSession, source: Source) -> DataFrame:
    """The ad-click log as stored records: partition, offset, publish time, text value."""
    return _read(spark, source, schemas.AD_LOG)


def read_ad_click_source(spark: SparkSession, source: Source) -> DataFrame:
    """Typed ad clicks waiting to be published."""
    return _read(spark, source, schemas.AD_CLICK_SOURCE)
