"""Result stores: the statistics table and the sample summary and detail tables.

A store is a Parquet folder partitioned by ``task_id`` (the default) or a JDBC
table. Writes replace the rows of the tasks being written and leave other tasks
untouched, so a rerun of a task does not duplicate its rows. Write errors
propagate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from .tables import JdbcTable

Target = str | JdbcTable


def _positional(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Map columns by position onto a fixed schema, as an INSERT without column names does."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.toDF(*[f.name for f in schema.fields]).select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _replace_task(df: DataFrame, path: str, task_id: int) -> None:
    # The task's folder is overwritten by itself, so that it also loses its earlier rows when df has none.
    df.drop("task_id").hint("rebalance").write.mode("overwrite").parquet(f"{path.rstrip('/')}/task_id={task_id}")


def _replace_task_partitions(df: DataFrame, path: str) -> None:
    # Dynamic overwrite rewrites only the task_id partitions present in df.
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("task_id").parquet(path))


def _replace_tasks_jdbc(df: DataFrame, target: JdbcTable, task_ids: list[int]) -> None:
    """Replace the rows of the tasks in ``df``, and of ``task_ids``, in a JDBC table.

    The new rows first go to a table of their own. One transaction then deletes the
    earlier rows and moves the new ones over, so a failed write leaves the table as
    it was.
    """
    jvm = df.sparkSession.sparkContext._jvm
    df.limit(0).write.jdbc(target.url, target.table, mode="append", properties=target.properties)  # creates it at first
    incoming = f"{target.table}_{uuid.uuid4().hex[:12]}"
    df.limit(0).write.jdbc(target.url, incoming, mode="errorifexists", properties=target.properties)
    props = jvm.java.util.Properties()
    for key, value in target.properties.items():
        if key != "driver":
            props.setProperty(key, value)
    quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.url).quoteIdentifier
    columns = ", ".join(map(quote, df.columns))
    task_id = quote("task_id")
    listed = ", ".join(str(int(t)) for t in task_ids)
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        stmt = conn.createStatement()
        try:
            df.write.jdbc(target.url, incoming, mode="append", properties=target.properties)
            conn.setAutoCommit(False)
            stmt.executeUpdate(f"DELETE FROM {target.table} WHERE {task_id} IN (SELECT {task_id} FROM {incoming})"
                               + (f" OR {task_id} IN ({listed})" if listed else ""))
            stmt.executeUpdate(f"INSERT INTO {target.table} ({columns}) SELECT {columns} FROM {incoming}")
            conn.commit()
        finally:
            if not conn.getAutoCommit():
                conn.rollback()  # nothing is left to undo after a commit
                conn.setAutoCommit(True)
            stmt.executeUpdate(f"DROP TABLE {incoming}")
    finally:
        conn.close()


def _write(df: DataFrame, target: Target, task_ids: list[int] | None) -> None:
    if isinstance(target, JdbcTable):
        _replace_tasks_jdbc(df, target, task_ids or [])
    elif task_ids and len(task_ids) == 1:
        _replace_task(df, target, task_ids[0])
    else:
        _replace_task_partitions(df, target)


def _read(spark: SparkSession, target: Target, schema: T.StructType) -> DataFrame:
    if isinstance(target, JdbcTable):
        df = spark.read.jdbc(target.url, target.table, properties=target.properties)
        df = df.toDF(*[c.lower() for c in df.columns])
    else:
        df = spark.read.schema(schema).parquet(target)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_stats(stats: DataFrame, target: Target, task_ids: list[int] | None = None) -> None:
    """Save statistics rows by column position into the 17-column store.

    Rows of the tasks written replace any earlier rows of the same tasks.
    """
    _write(_positional(stats, schemas.STATS), target, task_ids)


def read_stats(spark: SparkSession, target: Target) -> DataFrame:
    """Every statistics row in the store, 17 columns in their fixed order."""
    return _read(spark, target, schemas.STATS)


SAMPLE_SUMMARY = T.StructType([
    T.StructField("task_id", T.IntegerType()),
    T.StructField("time_period", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("search_keywords", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])

SAMPLE_DETAIL = T.StructType(
    [T.StructField("task_id", T.IntegerType())]
    + [f for f in schemas.ACTIONS.fields]
    + [f for f in schemas.USERS.fields if f.name != "user_id"]
)


def _tagged(df: DataFrame, task_id: int, schema: T.StructType) -> DataFrame:
    tagged = df.withColumn("task_id", F.lit(task_id).cast("int"))
    return tagged.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_sample_summary(summary: DataFrame, task_id: int, target: Target) -> None:
    """Save the sampled-session summaries of one task, tagged with its id, replacing earlier ones."""
    _write(_tagged(summary, task_id, SAMPLE_SUMMARY), target, [task_id])


def read_sample_summary(spark: SparkSession, target: Target) -> DataFrame:
    """Every saved sampled-session summary, tagged with its task id."""
    return _read(spark, target, SAMPLE_SUMMARY)


def write_sample_detail(detail: DataFrame, task_id: int, target: Target) -> None:
    """Save the sampled sessions' cohort rows of one task in its own task_id partition."""
    _write(_tagged(detail, task_id, SAMPLE_DETAIL), target, [task_id])


def read_sample_detail(spark: SparkSession, target: Target) -> DataFrame:
    """Every saved action row of sampled sessions, tagged with its task id."""
    return _read(spark, target, SAMPLE_DETAIL)
