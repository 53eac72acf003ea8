"""Declared schemas of the tables clickscope reads and writes.

Inputs are read with these schemas and never inferred, so a stray file cannot
change a column's type.
"""

from pyspark.sql import types as T

ACTION_COLUMNS = [
    "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids",
]

ACTIONS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
])

ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]

USER_COLUMNS = ["user_id", "username", "name", "age", "professional", "city", "sex"]

USERS = T.StructType([
    T.StructField("user_id", T.LongType(), nullable=False),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sex", T.StringType()),
])

# The cohort: the 12 action columns, then the user's profile without a second user_id.
COHORT_COLUMNS = ACTION_COLUMNS + USER_COLUMNS[1:]

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType(), nullable=False),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

TASKS = T.StructType([
    T.StructField("task_id", T.IntegerType(), nullable=False),
    T.StructField("task_name", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("task_status", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("finish_time", T.StringType()),
    T.StructField("task_param", T.StringType()),
])

SESSION_AGGR_LOG = T.StructType([
    T.StructField("log_id", T.LongType(), nullable=False),
    T.StructField("task_id", T.IntegerType()),
    T.StructField("run_time", T.StringType()),
    T.StructField("aggr_result", T.StringType()),
    T.StructField("reported_session_count", T.StringType()),
])

AD_LOG = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

AD_CLICK_SOURCE = T.StructType([
    T.StructField("click_time", T.TimestampType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
])

# Duration buckets: (label, lowest second, highest second or None for open-ended),
# both ends inclusive, with the 3-to-10-minute edges exactly as the original job tests them.
DURATION_BUCKETS_AS_CODED = [
    ("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30),
    ("30s_60s", 31, 59), ("1m_3m", 60, 179), ("3m_10m", 240, 419),
    ("10m_30m", 600, 1859), ("30m", 1860, None),
]

# The same buckets with 3m_10m covering its whole labelled range.
DURATION_BUCKETS_CONTIGUOUS = [
    (label, 180, 599) if label == "3m_10m" else (label, lo, hi)
    for label, lo, hi in DURATION_BUCKETS_AS_CODED
]

# Step-length buckets: (label, lowest, highest or None), both ends inclusive.
STEP_BUCKETS = [
    ("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30), ("30_60", 31, 60), ("60", 61, None),
]

STATS_COLUMNS = (
    ["task_id", "session_count"]
    + [f"period_{label}" for label, _, _ in DURATION_BUCKETS_AS_CODED]
    + [f"step_{label}" for label, _, _ in STEP_BUCKETS]
)

STATS = T.StructType(
    [T.StructField("task_id", T.IntegerType()), T.StructField("session_count", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in STATS_COLUMNS[2:]]
)
