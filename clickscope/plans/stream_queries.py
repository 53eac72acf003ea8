"""Ad-click log queries: batch forms and checkpointed stream runs read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..sources import tables
from ..streaming import adclicks


def stream_source(base_dir: str, name: str) -> str:
    # A file stream watches a folder; a glob lets it watch one stored table file.
    return tables.table_path(base_dir, name)[:-1] + "[t]"


def published_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every publishable click of ad_click_source as a text record to a fresh folder; read it back."""
    clicks = tables.read_ad_click_source(spark, tables.table_path(base_dir, "ad_click_source"))
    target = config.fresh_dir(spark, "ad-log")
    adclicks.publish(clicks, target)
    return spark.read.text(target)


PUBLISHED_LINES_SQL = """
SELECT concat_ws(' ', (epoch_us(click_time) // 1000)::VARCHAR, province, city, user_id::VARCHAR, ad_id::VARCHAR) AS value
FROM ad_click_source
WHERE click_time IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL AND user_id IS NOT NULL
  AND ad_id IS NOT NULL AND province <> '' AND city <> ''
  AND NOT regexp_matches(province, '\\s') AND NOT regexp_matches(city, '\\s')
"""


def ingested_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ad-click log record typed, malformed ones flagged."""
    log = tables.read_ad_log(spark, tables.table_path(base_dir, "ad_real_time_log"))
    return adclicks.ingest(log)


_PART = "string_split(value, ' ')"
INGESTED_CLICKS_SQL = f"""
WITH p AS (
  SELECT log_partition, log_offset, {_PART} AS f FROM ad_real_time_log
), v AS (
  SELECT *, coalesce(len(f) = 5 AND len(f[1]) > 0 AND len(f[2]) > 0 AND len(f[3]) > 0 AND len(f[4]) > 0
         AND len(f[5]) > 0 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
         AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL, false) AS ok
  FROM p)
SELECT log_partition, log_offset,
       CASE WHEN ok THEN make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) END AS ts,
       CASE WHEN ok THEN f[2] END AS province, CASE WHEN ok THEN f[3] END AS city,
       CASE WHEN ok THEN TRY_CAST(f[4] AS BIGINT) END AS user_id,
       CASE WHEN ok THEN TRY_CAST(f[5] AS BIGINT) END AS ad_id, ok AS is_valid
FROM v
"""


def minute_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks per UTC minute, counted by a checkpointed stream over the ad-click log."""
    work = config.fresh_dir(spark, "minute-counts")
    q = adclicks.minute_counts_stream(spark, stream_source(base_dir, "ad_real_time_log"), f"{work}/counts", f"{work}/checkpoint")
    q.awaitTermination()
    return adclicks.read_minute_counts(spark, f"{work}/counts")


MINUTE_ACTIVITY_SQL = "WITH c AS (" + INGESTED_CLICKS_SQL + """)
SELECT strftime(ts, '%Y%m%d%H%M') AS time_key, count(*)::BIGINT AS clicks FROM c WHERE is_valid GROUP BY 1
"""


def publish_stream_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ad_click_source through a checkpointed stream and read the published records back."""
    work = config.fresh_dir(spark, "publish")
    for q in adclicks.publish_stream(spark, stream_source(base_dir, "ad_click_source"), f"{work}/log",
                                     f"{work}/rejected", f"{work}/checkpoint"):
        q.awaitTermination()
    return spark.read.text(f"{work}/log")


def ingest_stream_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the ad-click log through a checkpointed stream and read the table back."""
    work = config.fresh_dir(spark, "ingest")
    adclicks.ingest_stream(spark, stream_source(base_dir, "ad_real_time_log"), f"{work}/clicks", f"{work}/checkpoint").awaitTermination()
    return adclicks.read_ingested(spark, f"{work}/clicks")


INGEST_STREAM_RUN_SQL = """
WITH p AS (SELECT log_partition, log_offset, publish_time, string_split(value, ' ') AS f FROM ad_real_time_log),
v AS (
  SELECT *, coalesce(len(f) = 5 AND len(f[1]) > 0 AND len(f[2]) > 0 AND len(f[3]) > 0 AND len(f[4]) > 0
         AND len(f[5]) > 0 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
         AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL, false) AS ok
  FROM p)
SELECT log_partition, log_offset, publish_time,
       CASE WHEN ok THEN make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) END AS click_time,
       CASE WHEN ok THEN f[2] END AS province, CASE WHEN ok THEN f[3] END AS city,
       CASE WHEN ok THEN TRY_CAST(f[4] AS BIGINT) END AS user_id,
       CASE WHEN ok THEN TRY_CAST(f[5] AS BIGINT) END AS ad_id, ok AS is_valid
FROM v
"""
