"""Queries over the legacy statistics log of packed key=value strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import packedstats
from ..sources import tables


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_session_aggr_log(spark, tables.table_path(base_dir, "session_aggr_log"))


EXTRACTED_KEYS = {"session_count": "session_count", "1s_3s": "period_1s_3s", "60": "step_60"}


def extracted_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """log_id with the session_count, 1s_3s and 60 values as text."""
    out = packedstats.extract_fields(_log(spark, base_dir), "aggr_result", list(EXTRACTED_KEYS), names=EXTRACTED_KEYS)
    return out.select("log_id", *EXTRACTED_KEYS.values())


def _get_sql(key: str) -> str:
    # DuckDB: first piece k=value(=*) of the record without trailing pipes.
    k = key
    return (f"nullif(regexp_extract(regexp_replace(aggr_result, '\\|+$', ''), "
            f"'(?:^|\\|){k}=([^=|]+)=*(?:\\||$)', 1), '')")


EXTRACTED_FIELDS_SQL = ("SELECT log_id, " + ", ".join(f"{_get_sql(k)} AS {c}" for k, c in EXTRACTED_KEYS.items())
                        + " FROM session_aggr_log")

UPDATE_FIELD = "session_count"
UPDATE_VALUE = "0"


def updated_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """log_id and aggr_result with the first session_count set to 0."""
    out = packedstats.update_field(_log(spark, base_dir), "aggr_result", UPDATE_FIELD, UPDATE_VALUE)
    return out.select("log_id", "aggr_result")


UPDATED_FIELD_SQL = """
WITH p AS (
  SELECT log_id, aggr_result, string_split(regexp_replace(aggr_result, '\\|+$', ''), '|') AS pieces
  FROM session_aggr_log
), k AS (
  SELECT *, list_position(list_transform(pieces, lambda x: split_part(x, '=', 1)), 'session_count') AS hit FROM p
)
SELECT log_id, CASE WHEN aggr_result IS NOT NULL THEN
  array_to_string(list_transform(pieces, lambda x, i: CASE WHEN i = hit THEN 'session_count=0' ELSE x END), '|')
  END AS aggr_result
FROM k
"""


def matching_reported_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows whose trimmed reported count equals the packed session_count."""
    return packedstats.matching_param(_log(spark, base_dir), "reported_session_count", "session_count", "aggr_result")


MATCHING_REPORTED_COUNT_SQL = f"""
SELECT * FROM session_aggr_log
WHERE regexp_replace(reported_session_count, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = {_get_sql('session_count')}
"""


def unpacked_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each packed string as a typed statistics row."""
    return packedstats.unpack_stats(_log(spark, base_dir))


def _num_sql(key: str, type_name: str) -> str:
    v = _get_sql(key)
    return f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN TRY_CAST({v} AS {type_name}) END"


UNPACKED_STATS_SQL = "SELECT log_id, task_id, " + ", ".join(
    f"{_num_sql(k, 'INTEGER' if c == 'session_count' else 'DOUBLE')} AS {c}"
    for k, c in packedstats.KEY_COLUMNS.items()) + " FROM session_aggr_log"
