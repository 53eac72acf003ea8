"""Queries over the cohort of a stored task: tables, criteria, filters and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cohort as cohort_ops
from ..operators import tasks as task_ops
from ..sources import tables
from . import common, jobs

# Filter defaults: the parameters each single-criterion filter runs with.
DEFAULT_AGES = [25, 60]
DEFAULT_GENDERS = ["female"]
DEFAULT_PROFESSIONALS = ["teacher", "engineer", "nurse"]
DEFAULT_CITIES = ["Arlenford", "Port O'Mara [N]", "São Veral"]
DEFAULT_HOUR = "2026-03-14 20"


def actions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The action log under its 12-column schema."""
    return common.actions(spark, base_dir)


ACTIONS_TABLE_SQL = "SELECT * FROM user_visit_action"


def users_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """User profiles under their 7-column schema."""
    return common.users(spark, base_dir)


USERS_TABLE_SQL = "SELECT user_id, username, name, age, professional, city, sex FROM user_info"


def products_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product catalogue under its 3-column schema."""
    return tables.read_products(spark, tables.table_path(base_dir, "product_info"))


PRODUCTS_TABLE_SQL = "SELECT product_id, product_name, extend_info FROM product_info"


def default_task_criteria(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decoded criteria of the default task."""
    return task_ops.task_criteria(common.tasks(spark, base_dir), common.default_task(spark, base_dir))


DEFAULT_TASK_CRITERIA_SQL = f"""
SELECT task_id, CAST(json_extract(task_param, '$.ages') AS INTEGER[]) AS ages,
       CAST(json_extract(task_param, '$.genders') AS VARCHAR[]) AS genders,
       CAST(json_extract(task_param, '$.professionals') AS VARCHAR[]) AS professionals,
       CAST(json_extract(task_param, '$.cities') AS VARCHAR[]) AS cities
FROM task WHERE task_id = {common.DEFAULT_TASK_SQL}
"""


def actions_with_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every action joined to its user's profile."""
    return cohort_ops.with_users(common.actions(spark, base_dir), common.users(spark, base_dir), many_users=True)


ACTIONS_WITH_USERS_SQL = """
SELECT a.*, u.username, u.name, u.age, u.professional, u.city, u.sex
FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
"""


def _joined_filtered(spark: SparkSession, base_dir: str, keep) -> DataFrame:
    # Filters on user columns sit above the join; Catalyst pushes them to the user scan.
    return keep(actions_with_users(spark, base_dir))


def actions_of_age_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined actions whose user is aged 25 to 60."""
    return _joined_filtered(spark, base_dir, lambda df: cohort_ops.by_age(df, DEFAULT_AGES))


ACTIONS_OF_AGE_RANGE_SQL = ACTIONS_WITH_USERS_SQL + " WHERE u.age BETWEEN 25 AND 60"


def actions_of_genders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined actions whose user's sex is exactly "female"."""
    return _joined_filtered(spark, base_dir, lambda df: cohort_ops.by_gender(df, DEFAULT_GENDERS))


ACTIONS_OF_GENDERS_SQL = ACTIONS_WITH_USERS_SQL + " WHERE u.sex IN ('female')"


def actions_of_professions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined actions whose user's profession is exactly one of three."""
    return _joined_filtered(spark, base_dir, lambda df: cohort_ops.by_profession(df, DEFAULT_PROFESSIONALS))


ACTIONS_OF_PROFESSIONS_SQL = ACTIONS_WITH_USERS_SQL + " WHERE u.professional IN ('teacher', 'engineer', 'nurse')"


def actions_of_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined actions whose user's city is exactly one of three."""
    return _joined_filtered(spark, base_dir, lambda df: cohort_ops.by_city(df, DEFAULT_CITIES))


ACTIONS_OF_CITIES_SQL = ACTIONS_WITH_USERS_SQL + " WHERE u.city IN ('Arlenford', 'Port O''Mara [N]', 'São Veral')"


def default_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort of the default task."""
    return common.task_cohort(spark, base_dir, many_users=True)


DEFAULT_COHORT_SQL = common.COHORT_CTE_SQL + "SELECT * FROM cohort"


def published_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default task's cohort, kept and named for later stages, read by its name."""
    task = common.default_task(spark, base_dir)
    name = jobs.cohort_view_name(task)
    cohort_ops.publish_cohort(common.task_cohort(spark, base_dir, task, many_users=True), name)
    return spark.table(name)


def default_cohort_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 1,000 cohort rows of the default task in a fixed order."""
    return cohort_ops.preview(common.task_cohort(spark, base_dir), 1000)


DEFAULT_COHORT_PREVIEW_SQL = common.COHORT_CTE_SQL + """
SELECT * FROM cohort
ORDER BY action_time NULLS FIRST, session_id NULLS FIRST, date NULLS FIRST, user_id NULLS FIRST,
         page_id NULLS FIRST, search_keyword NULLS FIRST, click_category_id NULLS FIRST,
         click_product_id NULLS FIRST, order_category_ids NULLS FIRST, order_product_ids NULLS FIRST,
         pay_category_ids NULLS FIRST, pay_product_ids NULLS FIRST, username NULLS FIRST, name NULLS FIRST,
         age NULLS FIRST, professional NULLS FIRST, city NULLS FIRST, sex NULLS FIRST
LIMIT 1000
"""


def default_hour_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default task's cohort rows of 2026-03-14 20h: session_id, action_time, search_keyword."""
    return cohort_ops.hour_slice(common.task_cohort(spark, base_dir), DEFAULT_HOUR)


DEFAULT_HOUR_SLICE_SQL = common.COHORT_CTE_SQL + """
SELECT session_id, action_time, search_keyword FROM cohort WHERE substr(action_time, 1, 13) = '2026-03-14 20'
"""


def default_cohort_action_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of cohort rows of the default task."""
    return cohort_ops.action_count(common.task_cohort(spark, base_dir))


DEFAULT_COHORT_ACTION_COUNT_SQL = common.COHORT_CTE_SQL + "SELECT count(*)::BIGINT AS actions FROM cohort"
