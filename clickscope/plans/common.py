"""Defaults and input helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cohort as cohort_ops
from ..operators import tasks as task_ops
from ..sources import tables

SAMPLE_SIZE = 1000
SEED = 42


def actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The action log stored as ``<base_dir>/user_visit_action.parquet``."""
    return tables.read_actions(spark, tables.table_path(base_dir, "user_visit_action"))


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    """User profiles stored as ``<base_dir>/user_info.parquet``."""
    return tables.read_users(spark, tables.table_path(base_dir, "user_info"))


def tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored analysis tasks, ``<base_dir>/task.parquet``."""
    return tables.read_tasks(spark, tables.table_path(base_dir, "task"))


def default_task(spark: SparkSession, base_dir: str) -> int:
    """The task the single-task queries run: the first runnable one with the most criteria."""
    return task_ops.default_task(tasks(spark, base_dir))


def task_cohort(spark: SparkSession, base_dir: str, task_id: int | None = None, many_users: bool = False) -> DataFrame:
    """The cohort of a stored task, by default ``default_task`` (raises InvalidTask for one that cannot run)."""
    if task_id is None:
        task_id = default_task(spark, base_dir)
    criteria = task_ops.load_criteria(tasks(spark, base_dir), task_id)
    return cohort_ops.cohort(actions(spark, base_dir), users(spark, base_dir), criteria, many_users)


def _json_list_ok(member: str, element_ok: str) -> str:
    # DuckDB: the member is absent, JSON null, or a list whose every element passes.
    return (f"(t_{member} IS NULL OR t_{member} = 'NULL' OR (t_{member} = 'ARRAY' AND "
            f"coalesce(list_bool_and(list_transform(e_{member}, lambda x: {element_ok})), true)))")


_MEMBERS = ("ages", "genders", "professionals", "cities")


def _task_reasons_cte() -> str:
    member_columns = ",\n".join(
        f"         CASE WHEN json_valid(task_param) THEN json_type(task_param, '$.{m}') END AS t_{m},\n"
        f"         CASE WHEN json_valid(task_param) THEN json_extract(task_param, '$.{m}[*]') END AS e_{m}"
        for m in _MEMBERS)
    int_element = "json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(x AS VARCHAR) AS INTEGER) IS NOT NULL"
    lists_ok = " AND ".join(
        [_json_list_ok("ages", int_element)] + [_json_list_ok(m, "json_type(x) = 'VARCHAR'") for m in _MEMBERS[1:]])
    return f"""
WITH tj AS (
  SELECT task_id, task_param,
         CASE WHEN json_valid(task_param) THEN json_type(task_param) END AS t,
{member_columns}
  FROM task
),
reasons AS (
  SELECT task_id, task_param, CASE
    WHEN task_param IS NULL OR task_param = '' THEN 'missing_param'
    WHEN t IS DISTINCT FROM 'OBJECT' THEN 'malformed_param'
    WHEN NOT ({lists_ok}) THEN 'malformed_param'
    WHEN t_ages = 'ARRAY' AND len(e_ages) = 1 THEN 'single_age'
  END AS reason
  FROM tj
)
"""


# DuckDB: every task with the reason it cannot run (null when it can), as CTE `reasons`.
TASK_REASONS_CTE_SQL = _task_reasons_cte()

# DuckDB: the id of the default task, as a scalar subquery.
DEFAULT_TASK_SQL = "(" + TASK_REASONS_CTE_SQL + "SELECT task_id FROM reasons WHERE reason IS NULL ORDER BY " + " + ".join(
    f"coalesce(json_array_length(task_param, '$.{m}') > 0, false)::INTEGER" for m in _MEMBERS) + " DESC, task_id LIMIT 1)"

# DuckDB: the cohort of the default task, as common table expressions `crit` and `cohort`.
COHORT_CTE_SQL = f"""
WITH crit AS (
  SELECT CAST(json_extract(task_param, '$.ages') AS INTEGER[]) AS ages,
         CAST(json_extract(task_param, '$.genders') AS VARCHAR[]) AS genders,
         CAST(json_extract(task_param, '$.professionals') AS VARCHAR[]) AS professionals,
         CAST(json_extract(task_param, '$.cities') AS VARCHAR[]) AS cities
  FROM task WHERE task_id = {DEFAULT_TASK_SQL}
),
cohort AS (
  SELECT a.date, a.user_id, a.session_id, a.page_id, a.action_time, a.search_keyword,
         a.click_category_id, a.click_product_id, a.order_category_ids, a.order_product_ids,
         a.pay_category_ids, a.pay_product_ids,
         u.username, u.name, u.age, u.professional, u.city, u.sex
  FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id CROSS JOIN crit c
  WHERE (c.ages IS NULL OR len(c.ages) = 0 OR coalesce(u.age BETWEEN c.ages[1] AND c.ages[2], false))
    AND (c.genders IS NULL OR len(c.genders) = 0 OR coalesce(list_contains(c.genders, u.sex), false))
    AND (c.professionals IS NULL OR len(c.professionals) = 0
         OR coalesce(list_contains(c.professionals, u.professional), false))
    AND (c.cities IS NULL OR len(c.cities) = 0 OR coalesce(list_contains(c.cities, u.city), false))
)
"""

# DuckDB: a strictly valid action time as epoch seconds (null otherwise), for use
# as a macro over a column named action_time.
VALID_EPOCH_SQL = (
    "CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))::BIGINT END"
)
