"""Log preparation queries over the whole action log, product catalogue and user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..operators import logprep, products
from ..sources import loads, tables
from . import common

VALID_TEXT_SQL = (
    "CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN action_time END"
)


def normalized_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The action log with ts, day, canonical_time and is_valid."""
    return logprep.normalize_times(common.actions(spark, base_dir))


NORMALIZED_TIMES_SQL = f"""
SELECT *, strptime({VALID_TEXT_SQL}, '%Y-%m-%d %H:%M:%S') AS ts,
       CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day,
       {VALID_TEXT_SQL} AS canonical_time,
       ({VALID_TEXT_SQL}) IS NOT NULL
         AND (CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date, '%Y-%m-%d') END) IS NOT NULL
         AS is_valid
FROM user_visit_action
"""


def activity_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid-time rows per day, hour and minute key."""
    return logprep.activity(common.actions(spark, base_dir))


ACTIVITY_BY_KEY_SQL = f"""
WITH v AS (SELECT {VALID_TEXT_SQL} AS t FROM user_visit_action)
SELECT 'day' AS grain, substr(t, 1, 4) || substr(t, 6, 2) || substr(t, 9, 2) AS time_key, count(*)::BIGINT AS actions
FROM v WHERE t IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'hour', substr(t, 1, 10) || '_' || substr(t, 12, 2), count(*)::BIGINT FROM v WHERE t IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'minute', substr(t, 1, 4) || substr(t, 6, 2) || substr(t, 9, 2) || substr(t, 12, 2) || substr(t, 15, 2),
       count(*)::BIGINT FROM v WHERE t IS NOT NULL GROUP BY 2
"""

RANGE_AFTER = "2026-03-10 00:00:00"
RANGE_BEFORE = "2026-03-11 00:00:00"


def actions_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action rows strictly between 2026-03-10 00:00:00 and 2026-03-11 00:00:00 UTC."""
    return logprep.in_time_range(common.actions(spark, base_dir), after=RANGE_AFTER, before=RANGE_BEFORE)


ACTIONS_IN_RANGE_SQL = f"""
SELECT * FROM user_visit_action
WHERE ({VALID_TEXT_SQL}) > '2026-03-10 00:00:00' AND ({VALID_TEXT_SQL}) < '2026-03-11 00:00:00'
"""

SLICE_AS_OF = "2026-03-15"


def previous_day_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows filed under the day before 2026-03-15."""
    return logprep.daily_slice(common.actions(spark, base_dir), days_ago=1, as_of=SLICE_AS_OF)


PREVIOUS_DAY_SLICE_SQL = "SELECT * FROM user_visit_action WHERE date = '2026-03-14'"


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows filed under another day than their action time's day, with lateness_days."""
    return logprep.late_rows(common.actions(spark, base_dir))


LATE_ROWS_SQL = f"""
WITH v AS (
  SELECT *, date_diff('day', CAST(substr({VALID_TEXT_SQL}, 1, 10) AS DATE),
                     CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                          THEN try_strptime(date, '%Y-%m-%d')::DATE END)::INTEGER AS lateness_days
  FROM user_visit_action)
SELECT * FROM v WHERE lateness_days IS NOT NULL AND lateness_days <> 0
"""


def time_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival date: total, valid, null, invalid and late rows."""
    return logprep.time_quality(common.actions(spark, base_dir))


TIME_QUALITY_SQL = f"""
WITH v AS (SELECT date, action_time, {VALID_TEXT_SQL} AS t FROM user_visit_action)
SELECT date, count(*)::BIGINT AS total_rows, count(t)::BIGINT AS valid_rows,
       count(*) FILTER (WHERE action_time IS NULL)::BIGINT AS null_time_rows,
       count(*) FILTER (WHERE action_time IS NOT NULL AND t IS NULL)::BIGINT AS invalid_time_rows,
       count(*) FILTER (WHERE t IS NOT NULL AND substr(t, 1, 10) <> date)::BIGINT AS late_rows
FROM v GROUP BY date
"""


def cleaned_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The action log with id lists stripped, clock fields padded and rows without session or time dropped."""
    return logprep.clean_fields(common.actions(spark, base_dir))


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^,+|,+$', '', 'g') AS {c}"


_CLOCK = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]+):([0-9]+):([0-9]+)$"


def _pad(i: int) -> str:
    g = f"regexp_extract(action_time, '{_CLOCK}', {i})"
    return f"CASE WHEN length({g}) = 2 THEN {g} ELSE '0' || {g} END"


CLEANED_ACTIONS_SQL = f"""
WITH c AS (
  SELECT date, user_id, session_id, page_id,
         CASE WHEN regexp_matches(action_time, '{_CLOCK}')
              THEN regexp_extract(action_time, '{_CLOCK}', 1) || ' ' || {_pad(2)} || ':' || {_pad(3)} || ':' || {_pad(4)}
              ELSE action_time END AS action_time,
         search_keyword, click_category_id, click_product_id,
         {_strip('order_category_ids')}, {_strip('order_product_ids')},
         {_strip('pay_category_ids')}, {_strip('pay_product_ids')}
  FROM user_visit_action)
SELECT * FROM c WHERE session_id IS NOT NULL AND session_id <> '' AND action_time IS NOT NULL AND action_time <> ''
"""

JSON_FIELDS = ["product_status", "brand_id"]


def _json_member_sql(name: str) -> str:
    # DuckDB: a top-level member of extend_info as text, null unless extend_info is one JSON object.
    return (f"CASE WHEN json_valid(extend_info) THEN CASE WHEN json_type(extend_info) = 'OBJECT' "
            f"THEN json_extract_string(extend_info, '$.{name}') END END")


def product_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """product_id with product_status and brand_id promoted from extend_info."""
    catalog = tables.read_products(spark, tables.table_path(base_dir, "product_info"))
    return products.extract_json(catalog, "extend_info", JSON_FIELDS).select("product_id", *JSON_FIELDS)


PRODUCT_ATTRIBUTES_SQL = ("SELECT product_id, " + ", ".join(f"{_json_member_sql(f)} AS {f}" for f in JSON_FIELDS)
                          + " FROM product_info")


def loaded_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the action log into a fresh date-partitioned table and read it back."""
    target = config.fresh_dir(spark, "actions")
    loads.load_actions(spark, tables.table_path(base_dir, "user_visit_action"), f"{target}/table",
                       f"{target}/quarantine")
    return loads.read_loaded_actions(spark, f"{target}/table")


LOADED_ACTIONS_SQL = f"""
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       {_strip('order_category_ids')}, {_strip('order_product_ids')},
       {_strip('pay_category_ids')}, {_strip('pay_product_ids')},
       strptime({VALID_TEXT_SQL}, '%Y-%m-%d %H:%M:%S') AS ts, ({VALID_TEXT_SQL}) IS NOT NULL AS is_valid
FROM user_visit_action WHERE session_id IS NOT NULL AND session_id <> ''
"""


def loaded_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the users table (usernames without outer commas) and read it back."""
    target = config.fresh_dir(spark, "users")
    loads.load_users(spark, tables.table_path(base_dir, "user_info"), target)
    return loads.read_loaded_users(spark, target)


LOADED_USERS_SQL = f"""
SELECT user_id, {_strip('username')}, name, age, professional, city, sex FROM user_info
"""


def loaded_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the products table with product_status and read it back."""
    target = config.fresh_dir(spark, "products")
    loads.load_products(spark, tables.table_path(base_dir, "product_info"), target)
    return loads.read_loaded_products(spark, target)


LOADED_PRODUCTS_SQL = (f"SELECT product_id, product_name, extend_info, {_json_member_sql('product_status')} "
                       "AS product_status FROM product_info")
