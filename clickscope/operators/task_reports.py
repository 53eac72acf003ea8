"""Reports on the site behaviour of every stored task's cohort, in one batch each.

All are reduced per audience first and handed to the tasks last (see ``batch``).
Invalid tasks have no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text, times
from . import batch, tasks

TOP_CATEGORIES = 10


def _in_sessions(actions: DataFrame) -> DataFrame:
    return actions.where(~text.is_empty("session_id"))


def page_flow(actions: DataFrame, users: DataFrame, task_table: DataFrame) -> DataFrame:
    """How often the sessions of each task's cohort go from one page to another.

    A session's rows with a page and a valid time stand in order of time, then
    page; each two neighbours on different pages are a transition. Returns
    task_id, from_page_id, to_page_id and transitions.
    """
    groups = batch.audiences(users, task_table)
    visits = batch.with_audience(_in_sessions(actions), users, groups).select(
        "audience", "session_id", "page_id", times.epoch_seconds("action_time").alias("t")
    ).where(F.col("page_id").isNotNull() & F.col("t").isNotNull())
    owned = batch.with_owner(visits, "session_id", groups)
    before = F.lag("page_id").over(Window.partitionBy("session_id", "audience", "task_id").orderBy("t", "page_id"))
    steps = owned.select("audience", "task_id", before.alias("from_page_id"), F.col("page_id").alias("to_page_id"))
    counts = steps.where("from_page_id <> to_page_id").groupBy("audience", "task_id", "from_page_id", "to_page_id").agg(
        F.count(F.lit(1)).alias("transitions"))
    return batch.sum_per_task(counts, groups, "from_page_id", "to_page_id")


def top_categories(actions: DataFrame, users: DataFrame, task_table: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` categories that each task's cohort clicks, orders and pays for most.

    Every mention in an id list counts; members that are no whole number are
    ignored. Equal counts rank by category id. Returns task_id, action_type,
    category_rank, category_id and category_count.
    """
    groups = batch.audiences(users, task_table)
    named = lambda ids, kind: F.transform(ids, lambda c: F.struct(F.lit(kind).alias("action_type"), c.alias("category_id")))
    mentions = F.concat(
        named(F.array_compact(F.array("click_category_id")), "click"),
        named(text.whole_numbers("order_category_ids"), "order"),
        named(text.whole_numbers("pay_category_ids"), "pay"))
    per_audience = batch.with_audience(actions, users, groups).select("audience", F.inline(mentions)).groupBy(
        "audience", "action_type", "category_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_audience.join(batch.audience_tasks(groups), "audience").groupBy(
        "task_id", "action_type", "category_id").agg(F.sum("n").alias("category_count"))
    order = Window.partitionBy("task_id", "action_type").orderBy(F.col("category_count").desc(), "category_id")
    return counts.withColumn("category_rank", F.row_number().over(order)).where(F.col("category_rank") <= k).select(
        "task_id", "action_type", "category_rank", "category_id", "category_count")


def purchase_funnel(actions: DataFrame, users: DataFrame, task_table: DataFrame) -> DataFrame:
    """How many sessions of each task's cohort get from a click to an order to a payment.

    An order counts when it is no earlier than some click, a payment when it is no
    earlier than such an order; rows without a valid time only count as part of
    their session. Returns task_id, sessions, click_sessions, order_sessions and
    pay_sessions, zeros for an empty cohort.
    """
    groups = batch.audiences(users, task_table)
    either = lambda kind: F.col(f"{kind[0]}_category_{kind[1]}").isNotNull() | F.col(f"{kind[0]}_product_{kind[1]}").isNotNull()
    at = lambda *kind: F.when(either(kind), F.col("t"))
    rows = batch.with_audience(
        _in_sessions(actions).withColumn("t", times.epoch_seconds("action_time")), users, groups
    ).select("audience", "session_id", at("click", "id").alias("click"), at("order", "ids").alias("ordered"),
             at("pay", "ids").alias("paid"))
    parts = rows.groupBy("audience", "session_id").agg(
        F.min("click").alias("first_click"), F.collect_set("ordered").alias("orders"), F.max("paid").alias("last_pay"))
    merge = [F.min("first_click").alias("first_click"), F.flatten(F.collect_list("orders")).alias("orders"),
             F.max("last_pay").alias("last_pay")]
    # An order between the first click and the last payment joins the two.
    measure = [
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("first_click").isNotNull()).alias("click_sessions"),
        F.count_if(F.exists("orders", lambda t: t >= F.col("first_click"))).alias("order_sessions"),
        F.count_if(F.exists("orders", lambda t: t.between(F.col("first_click"), F.col("last_pay")))).alias("pay_sessions"),
    ]
    counts = batch.per_task(parts, "session_id", merge, measure, groups)
    runnable = tasks.runnable_tasks(task_table).select("task_id")
    return runnable.join(counts, "task_id", "left").na.fill(0).select(
        "task_id", "sessions", "click_sessions", "order_sessions", "pay_sessions")
