"""Session settings and the shared folder that jobs write their stores under."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# coalesces partitions at run time, and splits the partitions of a hot join key
# (one account can hold a tenth of the action log) across several tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "clickscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stores and lineage cuts go there, never to a machine-local folder, so that a
    lost executor's work can be read back by any other executor.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run's store."""
    return f"{shared_dir(spark)}/clickscope/{name}-{uuid.uuid4().hex}"


_staged_paths: list[str] = []


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    For rows that several later steps read: none of them computes the rows again,
    also after an executor is lost. ``remove_staged`` deletes the tables.
    """
    path = fresh_dir(df.sparkSession, name)
    _staged_paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession) -> None:
    """Delete all tables that ``staged`` has written in this process.

    Results may still read them, so save those first. No other process's tables and no
    stores are touched.
    """
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    while _staged_paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_staged_paths[-1])
        path.getFileSystem(conf).delete(path, True)
        _staged_paths.pop()
