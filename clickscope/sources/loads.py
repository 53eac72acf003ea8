"""Loaders that turn raw inputs into the typed tables the analysis reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import text, times
from ..operators import products
from . import tables

LOADED_ACTIONS = T.StructType(
    list(schemas.ACTIONS.fields)
    + [T.StructField("ts", T.TimestampType()), T.StructField("is_valid", T.BooleanType())]
)


def typed_actions(raw: DataFrame) -> DataFrame:
    """Rows with a session id, id lists stripped of outer commas, plus ts and is_valid."""
    kept = raw.where(~text.is_empty("session_id"))
    cleaned = kept.withColumns({c: text.strip_commas(c) for c in schemas.ID_LIST_COLUMNS})
    ts = times.valid_ts("action_time")
    return cleaned.withColumn("ts", ts).withColumn("is_valid", F.col("ts").isNotNull())


def quarantined_actions(raw: DataFrame) -> DataFrame:
    """Rows set aside because their session_id is null or empty."""
    return raw.where(text.is_empty("session_id"))


def load_actions(spark: SparkSession, raw_source: str, target: str, quarantine: str) -> None:
    """Load raw action files into the typed table, partitioned by arrival ``date``.

    Reloading a date replaces what both folders hold for it; rows without a
    session id go to the quarantine folder. Rows are gathered by date before they
    are written, so a date has few files however many the input has.
    """
    raw = tables.read_actions(spark, raw_source)
    counts = raw.groupBy("date").agg(
        F.count_if(~text.is_empty("session_id")).alias("good"), F.count_if(text.is_empty("session_id")).alias("bad"))
    dates = counts.collect()  # one row a day
    for df, path, kind in ((typed_actions(raw), target, "good"), (quarantined_actions(raw), quarantine, "bad")):
        (df.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(path))
        for row in dates:
            if not row[kind]:
                _empty_date(df, path, row.date)


def _empty_date(df: DataFrame, path: str, date: str) -> None:
    """Leave a date without rows where an earlier load has written some."""
    folder = f"{path.rstrip('/')}/date={date}"
    jvm = df.sparkSession.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(folder)
    if place.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).exists(place):
        df.drop("date").limit(0).write.mode("overwrite").parquet(folder)


def read_loaded_actions(spark: SparkSession, target: str) -> DataFrame:
    """The typed action table as written by ``load_actions``."""
    df = spark.read.schema(LOADED_ACTIONS).parquet(target)
    return df.select([f.name for f in LOADED_ACTIONS.fields])


def read_quarantined_actions(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rows ``load_actions`` set aside for lack of a session id."""
    return spark.read.schema(schemas.ACTIONS).parquet(quarantine).select(*schemas.ACTION_COLUMNS)


def clean_users(users: DataFrame) -> DataFrame:
    """User profiles with leading and trailing commas removed from usernames."""
    return users.withColumn("username", text.strip_commas("username"))


def load_users(spark: SparkSession, source: str, target: str) -> None:
    """Write the users table, replacing the previous load."""
    clean_users(tables.read_users(spark, source)).write.mode("overwrite").parquet(target)


def read_loaded_users(spark: SparkSession, target: str) -> DataFrame:
    """The users table as written by ``load_users``."""
    return spark.read.schema(schemas.USERS).parquet(target).select(*schemas.USER_COLUMNS)


PRODUCT_STATUS = "product_status"


def catalog_with_status(catalog: DataFrame) -> DataFrame:
    """The catalogue plus product_status promoted from extend_info."""
    return products.extract_json(catalog, "extend_info", [PRODUCT_STATUS])


def load_products(spark: SparkSession, source: str, target: str) -> None:
    """Write the products table with product_status, replacing the previous load."""
    catalog_with_status(tables.read_products(spark, source)).write.mode("overwrite").parquet(target)


def read_loaded_products(spark: SparkSession, target: str) -> DataFrame:
    """The products table, with product_status, as written by ``load_products``."""
    schema = T.StructType(list(schemas.PRODUCTS.fields) + [T.StructField(PRODUCT_STATUS, T.StringType())])
    return spark.read.schema(schema).parquet(target).select([f.name for f in schema.fields])
