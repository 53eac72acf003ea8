"""Billable ad clicks: a stream that writes each click once, however often it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from . import adclicks

DELAY_HOURS = 24
BILLABLE, LATE, MALFORMED = "billable", "late", "malformed"
CLICK = ("click_time", "province", "city", "user_id", "ad_id")
RECORDS = ("click_time timestamp, province string, city string, user_id long, ad_id long, publish_time timestamp, "
           "log_partition int, log_offset long, value string, kind string")


def sorted_out(log: DataFrame, delay_hours: int = DELAY_HOURS) -> DataFrame:
    """Type the log's records and tell billable ones from late and malformed ones, in the column ``kind``.

    A record is late when it was published more than the delay after its click. Billable
    records lose their place in the log, so that all deliveries of a click are equal.
    """
    parsed = adclicks.parse_lines(log).withColumnRenamed("ts", "click_time")
    # Far-off click times would leave the range of timestamps if the delay were added to them.
    late = F.unix_micros("publish_time") - F.unix_micros("click_time") > delay_hours * 3_600_000_000
    kind = F.when(~F.col("is_valid"), MALFORMED).when(late, LATE).otherwise(BILLABLE)
    place = [F.when(kind != BILLABLE, F.col(name)).alias(name) for name in ("log_partition", "log_offset")]
    return parsed.select(*CLICK, "publish_time", *place, F.when(kind == MALFORMED, F.col("value")).alias("value"),
                         kind.alias("kind"))


def billing_stream(spark: SparkSession, source: str, target: str, checkpoint: str, delay_hours: int = DELAY_HOURS,
                   fmt: str = "parquet", continuous: bool = False,
                   source_options: dict[str, str] | None = None) -> StreamingQuery:
    """Keep ``target``, partitioned by ``kind``, up to date with the ad-click log.

    The log must carry publish times and be read roughly in their order. One query reads
    it once; the file sink writes each row once, across restarts too. A click is
    remembered for twice the delay after its first delivery, and then forgotten: later
    deliveries are late by then, unless the click was stamped more than the delay ahead
    of its delivery. Records older than the newest by more than the delay, as when a part
    of the log is read again, are passed over.

    Use RocksDB for the state where clicks of two days don't fit in the executors' memory
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    log = adclicks.read_stream(spark, source, schemas.AD_LOG, fmt, source_options)
    once = sorted_out(log, delay_hours).withWatermark("publish_time", f"{delay_hours} hours").dropDuplicatesWithinWatermark(
        [*CLICK, "log_partition", "log_offset", "kind"])
    writer = (once.writeStream.format("parquet").partitionBy("kind").option("checkpointLocation", checkpoint)
              .option("path", target))
    writer = writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def _read(spark: SparkSession, target: str, kind: str) -> DataFrame:
    return spark.read.schema(RECORDS).parquet(target).where(F.col("kind") == kind)


def read_billable(spark: SparkSession, target: str) -> DataFrame:
    """Every billable click, once."""
    return _read(spark, target, BILLABLE).select(*CLICK)


def read_late(spark: SparkSession, target: str) -> DataFrame:
    """Every late record with its place in the log."""
    return _read(spark, target, LATE).select("log_partition", "log_offset", "publish_time", *CLICK)


def read_malformed(spark: SparkSession, target: str) -> DataFrame:
    """Every malformed record with its text."""
    return _read(spark, target, MALFORMED).select("log_partition", "log_offset", "publish_time", "value")
