"""Stored analysis tasks: validation report and criteria of one task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import params


class InvalidTask(ValueError):
    """A task that is unknown, stored twice, or whose parameters cannot run."""


@dataclass(frozen=True)
class Criteria:
    """A decoded cohort definition; None means the criterion is not imposed."""

    task_id: int
    ages: list[int] | None
    genders: list[str] | None
    professionals: list[str] | None
    cities: list[str] | None


def with_validation(tasks: DataFrame) -> DataFrame:
    """Every task with ``reason`` (null when runnable) and its four decoded lists."""
    reason = params.param_reason("task_param")
    decoded = params.decoded_criteria("task_param")
    return tasks.select("task_id", reason.alias("reason"), *decoded)


def validation_report(tasks: DataFrame) -> DataFrame:
    """One row per task: task_id, is_valid, reason. task_status plays no part."""
    return with_validation(tasks).select(
        "task_id", F.col("reason").isNull().alias("is_valid"), "reason"
    )


def runnable_tasks(tasks: DataFrame) -> DataFrame:
    """Valid tasks with their criteria: task_id, ages, genders, professionals, cities."""
    return (with_validation(tasks).where(F.col("reason").isNull())
            .select("task_id", "ages", "genders", "professionals", "cities"))


def task_criteria_frame(tasks: DataFrame, task_id: int) -> DataFrame:
    """The decoded criteria of one task as a one-row DataFrame (lazy, unchecked)."""
    return (with_validation(tasks.where(F.col("task_id") == F.lit(task_id).cast("int")))
            .select("task_id", "ages", "genders", "professionals", "cities"))


def load_criteria(tasks: DataFrame, task_id: int) -> Criteria:
    """Fetch one task by id, validate it and return its criteria.

    Raises InvalidTask for an unknown or repeated id and for parameters that
    cannot run. Only this one small row comes to the driver: its lists become
    literals, so the cohort filter is pushed down to the user scan.
    """
    rows = (with_validation(tasks.where(F.col("task_id") == F.lit(task_id).cast("int")))
            .limit(2).collect())
    if not rows:
        raise InvalidTask(f"no task with id {task_id}")
    if len(rows) > 1:
        raise InvalidTask(f"task id {task_id} is stored more than once")
    row = rows[0]
    if row["reason"] is not None:
        raise InvalidTask(f"task {task_id} cannot run: {row['reason']}")
    return Criteria(task_id, row["ages"], row["genders"], row["professionals"], row["cities"])


def default_task(tasks: DataFrame) -> int:
    """Id of the runnable task that imposes the most criteria, the smallest id among equals.

    A criterion is imposed by a list with elements. Raises InvalidTask when no stored task can run.
    """
    imposed = sum((F.coalesce(F.size(c) > 0, F.lit(False)).cast("int")
                   for c in ("ages", "genders", "professionals", "cities")), F.lit(0))
    first = runnable_tasks(tasks).orderBy(imposed.desc(), "task_id").select("task_id").limit(1).collect()
    if not first:
        raise InvalidTask("no stored task can run")
    return first[0]["task_id"]


def task_criteria(tasks: DataFrame, task_id: int) -> DataFrame:
    """Validate task ``task_id`` (raising InvalidTask) and return its one-row criteria."""
    load_criteria(tasks, task_id)
    return task_criteria_frame(tasks, task_id)
