"""Ready-made reports on tasks' cohorts, products, ads and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import pages, reports, task_reports
from ..sources import loads, tables
from . import common, job_queries, stream_queries


def product_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who clicked, ordered and paid for each product, with its name and status."""
    catalog = loads.catalog_with_status(tables.read_products(spark, tables.table_path(base_dir, "product_info")))
    return reports.product_conversion(common.actions(spark, base_dir), catalog)


PRODUCT_CONVERSION_SQL = r"""
WITH steps AS (
  SELECT user_id, click_product_id AS product_id, 'click' AS step FROM user_visit_action
  UNION ALL
  SELECT user_id, CASE WHEN regexp_full_match(m, '[0-9]+') THEN try_cast(m AS BIGINT) END, 'order'
  FROM (SELECT user_id, unnest(string_split(order_product_ids, ',')) AS m FROM user_visit_action)
  UNION ALL
  SELECT user_id, CASE WHEN regexp_full_match(m, '[0-9]+') THEN try_cast(m AS BIGINT) END, 'pay'
  FROM (SELECT user_id, unnest(string_split(pay_product_ids, ',')) AS m FROM user_visit_action)
),
counts AS (
  SELECT product_id, count(DISTINCT user_id) FILTER (step = 'click') AS click_users,
         count(DISTINCT user_id) FILTER (step = 'order') AS order_users,
         count(DISTINCT user_id) FILTER (step = 'pay') AS pay_users
  FROM steps WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT coalesce(p.product_id, c.product_id) AS product_id, p.product_id IS NOT NULL AS in_catalog, p.product_name,
       CASE WHEN json_valid(p.extend_info) AND json_type(p.extend_info) = 'OBJECT'
            THEN json_extract_string(p.extend_info, '$.product_status') END AS product_status,
       coalesce(click_users, 0) AS click_users, coalesce(order_users, 0) AS order_users, coalesce(pay_users, 0) AS pay_users
FROM product_info p FULL JOIN counts c ON p.product_id = c.product_id
"""


def ad_clicks_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad clicks per day, province, city and ad, replayed records counted once."""
    return reports.daily_clicks_by_area(stream_queries.ingested_clicks(spark, base_dir))


AD_CLICKS_BY_AREA_SQL = "WITH c AS (" + stream_queries.INGESTED_CLICKS_SQL + """)
SELECT CAST(ts AS DATE) AS click_date, province, city, ad_id, count(*) AS clicks
FROM (SELECT DISTINCT ts, province, city, user_id, ad_id FROM c WHERE is_valid)
GROUP BY ALL
"""


def ad_clicks_with_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad clicks and their users per day, province and city, with subtotals."""
    return reports.area_clicks_with_subtotals(stream_queries.ingested_clicks(spark, base_dir))


AD_CLICKS_WITH_SUBTOTALS_SQL = "WITH c AS (" + stream_queries.INGESTED_CLICKS_SQL + """)
SELECT CAST(ts AS DATE) AS click_date, province, city,
       CASE grouping(CAST(ts AS DATE), province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'day' ELSE 'all' END AS level,
       count(*) AS clicks, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT ts, province, city, user_id, ad_id FROM c WHERE is_valid)
GROUP BY ROLLUP (CAST(ts AS DATE), province, city)
"""


def ad_click_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks of each ad, and those that the same user followed with a payment within a day."""
    return reports.ad_conversions(stream_queries.ingested_clicks(spark, base_dir), common.actions(spark, base_dir))


AD_CLICK_CONVERSIONS_SQL = "WITH c AS (" + stream_queries.INGESTED_CLICKS_SQL + f"""),
clicks AS (
  SELECT row_number() OVER () AS click, ad_id, user_id, epoch_ms(ts) AS ms
  FROM (SELECT DISTINCT ts, province, city, user_id, ad_id FROM c WHERE is_valid)
),
pays AS (
  SELECT DISTINCT user_id, ({common.VALID_EPOCH_SQL}) * 1000 AS ms FROM user_visit_action
  WHERE pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL
),
converted AS (
  SELECT DISTINCT click FROM clicks k JOIN pays p ON k.user_id = p.user_id AND p.ms >= k.ms AND p.ms < k.ms + 86400000
)
SELECT ad_id, count(*) AS clicks, count(v.click) AS converted_clicks
FROM clicks k LEFT JOIN converted v ON k.click = v.click GROUP BY ad_id
"""


def search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions that searched each term, however spelled, and those that then clicked."""
    return reports.search_terms(common.actions(spark, base_dir))


def _task_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return common.actions(spark, base_dir), common.users(spark, base_dir), common.tasks(spark, base_dir)


def page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the sessions of each task's cohort go from one page to another."""
    return task_reports.page_flow(*_task_inputs(spark, base_dir))


# DuckDB: every runnable task's cohort with all action columns and valid times, as CTE `seen`.
_TASK_ACTIONS_CTE_SQL = job_queries.TASK_CRITERIA_CTE_SQL + f""",
seen AS (
  SELECT c.task_id, a.*, {common.VALID_EPOCH_SQL} AS t
  FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id JOIN crit c ON {job_queries.MEETS_CRITERIA_SQL}
)
"""

PAGE_FLOW_SQL = _TASK_ACTIONS_CTE_SQL + """
SELECT task_id, from_page_id, to_page_id, count(*) AS transitions
FROM (
  SELECT task_id, page_id AS to_page_id,
         lag(page_id) OVER (PARTITION BY task_id, session_id ORDER BY t, page_id) AS from_page_id
  FROM seen WHERE session_id <> '' AND page_id IS NOT NULL AND t IS NOT NULL
)
WHERE from_page_id <> to_page_id GROUP BY ALL
"""


def page_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages ranked by how all sessions flow between them."""
    return pages.importance(pages.transitions(common.actions(spark, base_dir)))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten categories that each task's cohort clicks, orders and pays for most."""
    return task_reports.top_categories(*_task_inputs(spark, base_dir))


TOP_CATEGORIES_SQL = _TASK_ACTIONS_CTE_SQL + """,
mentions AS (
  SELECT task_id, 'click' AS action_type, click_category_id AS category_id FROM seen
  UNION ALL
  SELECT task_id, action_type, CASE WHEN regexp_full_match(m, '[0-9]+') THEN try_cast(m AS BIGINT) END
  FROM (SELECT task_id, 'order' AS action_type, unnest(string_split(order_category_ids, ',')) AS m FROM seen
        UNION ALL SELECT task_id, 'pay', unnest(string_split(pay_category_ids, ',')) FROM seen)
),
counts AS (SELECT *, count(*) AS category_count FROM mentions WHERE category_id IS NOT NULL GROUP BY ALL)
SELECT task_id, action_type,
       row_number() OVER (PARTITION BY task_id, action_type ORDER BY category_count DESC, category_id)::INTEGER AS category_rank,
       category_id, category_count
FROM counts QUALIFY category_rank <= 10
"""


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of each task's cohort that get from a click to an order to a payment."""
    return task_reports.purchase_funnel(*_task_inputs(spark, base_dir))


PURCHASE_FUNNEL_SQL = _TASK_ACTIONS_CTE_SQL + """,
clicked AS (
  SELECT task_id, session_id, min(t) AS c FROM seen
  WHERE click_category_id IS NOT NULL OR click_product_id IS NOT NULL GROUP BY ALL HAVING c IS NOT NULL
),
ordered AS (
  SELECT task_id, session_id, min(t) AS o FROM seen JOIN clicked USING (task_id, session_id)
  WHERE t >= c AND (order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL) GROUP BY ALL
),
paid AS (
  SELECT DISTINCT task_id, session_id FROM seen JOIN ordered USING (task_id, session_id)
  WHERE t >= o AND (pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL)
),
reached AS (
  SELECT task_id, session_id, c, o, p.session_id AS p
  FROM (SELECT DISTINCT task_id, session_id FROM seen WHERE session_id <> '') s
  LEFT JOIN clicked USING (task_id, session_id) LEFT JOIN ordered USING (task_id, session_id)
  LEFT JOIN paid p USING (task_id, session_id)
)
SELECT task_id, count(session_id) AS sessions, count(c) AS click_sessions, count(o) AS order_sessions, count(p) AS pay_sessions
FROM (SELECT task_id FROM crit) LEFT JOIN reached USING (task_id) GROUP BY task_id
"""
