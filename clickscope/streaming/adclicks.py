"""Ad-click records ``epochMillis province city userId adId``, single blanks between fields.

The same transformations serve batch DataFrames and streaming ones; the stream
jobs add a checkpoint so that a restart resumes without loss or duplication.
Sources are Parquet folders or Kafka-like logs read by ``format``; records are
written keyless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions import times

WHITESPACE = r"(?U)\s"
# A record: five non-empty fields at single blanks, the first, fourth and fifth all digits.
LINE_PATTERN = r"^[0-9]+ [^ ]+ [^ ]+ [0-9]+ [0-9]+\z"


def _millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant, rounded down (also before 1970)."""
    micros = F.unix_micros(ts)
    return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))


def publishable(clicks: DataFrame) -> Column:
    """Whether the line format can carry a click: no null field, no empty or blank-containing area."""
    ok = F.lit(True)
    for c in ("click_time", "province", "city", "user_id", "ad_id"):
        ok = ok & F.col(c).isNotNull()
    for c in ("province", "city"):
        ok = ok & (F.col(c) != "") & ~F.col(c).rlike(WHITESPACE)
    return F.coalesce(ok, F.lit(False))


def to_lines(clicks: DataFrame) -> DataFrame:
    """One ``value`` per publishable click, repeats kept."""
    value = F.concat_ws(" ", _millis(F.col("click_time")).cast("string"), "province", "city",
                        F.col("user_id").cast("string"), F.col("ad_id").cast("string"))
    return clicks.where(publishable(clicks)).select(value.alias("value"))


def rejected(clicks: DataFrame) -> DataFrame:
    """Clicks the line format cannot carry."""
    return clicks.where(~publishable(clicks))


def publish(clicks: DataFrame, target: str, fmt: str = "text", options: dict[str, str] | None = None) -> None:
    """Write the records of a batch of clicks, keyless: lines to a folder, or ``fmt="kafka"``
    with its options (``topic``, ``kafka.bootstrap.servers``) where only ``value`` is written."""
    writer = to_lines(clicks).write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ts, province, city, user_id, ad_id and is_valid parsed from each record.

    Valid: exactly five non-empty fields at single blanks, the first, fourth and
    fifth all ASCII digits that fit a signed 64-bit integer. Invalid records keep
    their row with null fields and is_valid false. One anchored pattern checks
    the shape; the numbers are then cast once.
    """
    value = F.col(value_col)
    parts = F.split(value, " ", -1)
    ms, uid, ad = (_field(parts, 0).try_cast("long"), _field(parts, 3).try_cast("long"),
                   _field(parts, 4).try_cast("long"))
    ok = value.rlike(LINE_PATTERN) & ms.isNotNull() & uid.isNotNull() & ad.isNotNull()
    # Instants beyond the timestamp range cannot be represented.
    ok = F.coalesce(ok & (ms <= F.lit(9223372036854775)), F.lit(False))
    return lines.withColumns({
        "ts": F.when(ok, F.timestamp_millis(ms)),
        "province": F.when(ok, _field(parts, 1)),
        "city": F.when(ok, _field(parts, 2)),
        "user_id": F.when(ok, uid),
        "ad_id": F.when(ok, ad),
        "is_valid": ok,
    })


def ingest(log: DataFrame) -> DataFrame:
    """log_partition, log_offset, ts, province, city, user_id, ad_id, is_valid per record."""
    return parse_lines(log).select("log_partition", "log_offset", "ts", "province", "city",
                                   "user_id", "ad_id", "is_valid")


def minute_counts(parsed: DataFrame) -> DataFrame:
    """Valid clicks per UTC minute key ``yyyyMMddHHmm`` of the click time."""
    valid = parsed.where(F.col("is_valid"))
    key = times.format_epoch_millis_minute(F.unix_millis(F.col("ts")))
    return valid.groupBy(key.alias("time_key")).agg(F.count(F.lit(1)).alias("clicks"))


def read_stream(spark: SparkSession, source: str, schema, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """A streaming DataFrame over a folder (or glob) of files, or another stream format.

    With ``fmt="kafka"`` the source is the topic and Kafka's record columns are
    mapped onto the ad-click log's (partition, offset, publish time, text value);
    with ``fmt="text"`` each line is one record.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return from_kafka(reader.option("subscribe", source).load())
    if fmt == "text":
        return from_text(reader.load(source))
    if fmt in ("parquet", "json", "orc", "csv"):
        reader = reader.schema(schema)
    return reader.load(source)


def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka records as ad-click log rows: log_partition, log_offset, publish_time, value."""
    return records.select(
        F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").cast("long").alias("log_offset"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").cast("string").alias("value"),
    )


def from_text(lines: DataFrame) -> DataFrame:
    """Lines of a text folder (such as the publisher's output) as ad-click log rows.

    Text files carry no partition or offset, so those are null; publish_time is
    the time the line is read.
    """
    return lines.select(
        F.lit(None).cast("int").alias("log_partition"),
        F.lit(None).cast("long").alias("log_offset"),
        F.current_timestamp().alias("publish_time"),
        F.col("value"),
    )


def _trigger(writer, continuous: bool):
    return writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(availableNow=True)


def publish_stream(spark: SparkSession, source: str, target: str, rejected_target: str, checkpoint: str,
                   fmt: str = "parquet", sink_format: str = "text",
                   sink_options: dict[str, str] | None = None, continuous: bool = False,
                   source_options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Continuously publish clicks from ``source`` as text records to ``target``; rejects to ``rejected_target``.

    Two checkpointed queries over the same source: the file sink's log makes each
    record land exactly once across restarts. For Kafka pass
    ``sink_format="kafka"`` with its options; only ``value`` is written. By default
    the queries process what is available and stop; ``continuous`` keeps them
    running on a ten-second trigger.
    """
    clicks = read_stream(spark, source, schemas.AD_CLICK_SOURCE, fmt, source_options)
    lines = (to_lines(clicks).writeStream.format(sink_format).options(**(sink_options or {}))
             .option("checkpointLocation", f"{checkpoint}/published"))
    if sink_format != "kafka":
        lines = lines.option("path", target)
    bad = (rejected(clicks).writeStream.format("parquet")
           .option("checkpointLocation", f"{checkpoint}/rejected").option("path", rejected_target))
    return [_trigger(lines, continuous).start(), _trigger(bad, continuous).start()]


def ingest_stream(spark: SparkSession, source: str, target: str, checkpoint: str, fmt: str = "parquet",
                  continuous: bool = False, source_options: dict[str, str] | None = None) -> StreamingQuery:
    """Continuously type the ad-click log into the table ``target``, partitioned by ``is_valid``.

    Malformed records keep their text and lie apart in the partition of invalid
    ones. One query reads the source once, and the file sink's log makes each
    record land exactly once across restarts. Read the table as a whole folder (see
    ``read_ingested`` and ``read_quarantined``), as the log covers all of it.
    """
    log = read_stream(spark, source, schemas.AD_LOG, fmt, source_options)
    parsed = parse_lines(log).select(
        "log_partition", "log_offset", "publish_time", F.col("ts").alias("click_time"), "province", "city",
        "user_id", "ad_id", F.when(~F.col("is_valid"), F.col("value")).alias("value"), "is_valid")
    writer = (parsed.writeStream.format("parquet").partitionBy("is_valid")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _trigger(writer, continuous).start()


MINUTE_COUNTS = "time_key string, clicks long, batch_id long"


INGESTED = ("log_partition int, log_offset long, publish_time timestamp, click_time timestamp, province string, "
            "city string, user_id long, ad_id long, value string, is_valid boolean")


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """Every record of ``ingest_stream``'s table, malformed ones with null fields."""
    return spark.read.schema(INGESTED).parquet(target).drop("value")


def read_quarantined(spark: SparkSession, target: str) -> DataFrame:
    """The malformed records of ``ingest_stream``'s table with their text."""
    return spark.read.schema(INGESTED).parquet(target).where(~F.col("is_valid")).select(
        "log_partition", "log_offset", "publish_time", "value")


def minute_counts_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         fmt: str = "parquet", continuous: bool = False,
                         source_options: dict[str, str] | None = None) -> StreamingQuery:
    """Running valid-click counts per minute, kept in checkpointed state across restarts.

    No watermark: a record counts under its minute however late it arrives; the
    state holds one row per minute of click time, bounded by the time span. Each
    micro-batch appends the minutes whose counts changed, tagged with its batch
    id; counts only grow, so the latest count of a minute is its largest and a
    replayed batch adds nothing new (see ``read_minute_counts``).

    The state is spread over ``spark.sql.shuffle.partitions`` partitions as set at
    the first start and kept by the checkpoint. The update files accumulate over
    a long run; compact them offline by rewriting ``read_minute_counts``'s result.
    """
    counts = minute_counts(parse_lines(read_stream(spark, source, schemas.AD_LOG, fmt, source_options)))

    def save(batch: DataFrame, batch_id: int) -> None:
        # Small: at most a row a minute. One file a batch keeps the table quick to read. The rows are
        # shuffled to it: coalesce would run the counting itself, with all its state, in one task.
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition(1).write.mode("append").parquet(target)

    # An empty typed write first, so the result can be read before any record arrives.
    spark.createDataFrame([], MINUTE_COUNTS).write.mode("append").parquet(target)

    writer = (counts.writeStream.outputMode("update").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, continuous).start()


def read_minute_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current count per minute from the appended updates."""
    updates = spark.read.schema(MINUTE_COUNTS).parquet(target)
    return updates.groupBy("time_key").agg(F.max("clicks").alias("clicks"))
