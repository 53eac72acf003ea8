"""Session profile: per-session metrics, bucket histograms and the statistics row.

Sessions are the cohort's rows grouped by the given ``session_id``; all rows with
a null id form one session and ``""`` is an ordinary id. Every aggregate here is
algebraic (count, min, max, count_if), so Spark combines map-side before the
shuffle and a hot session or a hot task never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import times

EDGES = {
    "as_coded": schemas.DURATION_BUCKETS_AS_CODED,
    "contiguous": schemas.DURATION_BUCKETS_CONTIGUOUS,
}


def _raw_metrics(cohort_df: DataFrame, keys: list[str]) -> DataFrame:
    # Aggregating epoch seconds (longs) keeps the plan on hash aggregation;
    # min/max over strings would force a sort-based aggregate.
    timed = cohort_df.select(*keys, "session_id", times.epoch_seconds("action_time").alias("t"))
    return timed.groupBy(*keys, "session_id").agg(
        F.count(F.lit(1)).alias("step_len"),
        F.min("t").alias("first_s"),
        F.max("t").alias("last_s"),
    )


def finish_metrics(raw: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Metrics columns from per-session (step_len, first_s, last_s) in epoch seconds."""
    keys = keys or []
    start = times.format_epoch(F.col("first_s"))
    return raw.select(
        *keys, "session_id", "step_len",
        start.alias("start_time"),
        times.format_epoch(F.col("last_s")).alias("end_time"),
        ((F.col("last_s") - F.col("first_s")) * 1000).alias("time_len_ms"),
        F.substring(start, 1, 13).alias("start_hour"),
    )


def session_metrics(cohort_df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per session: session_id, step_len, start_time, end_time, time_len_ms, start_hour.

    step_len counts every row (repeats and invalid times included); the others
    use valid times only and are null when the session has none. ``keys`` adds
    leading grouping columns (a task id or a date) for batch profiles.
    """
    keys = keys or []
    return finish_metrics(_raw_metrics(cohort_df, keys), keys)


def step_lengths(cohort_df: DataFrame) -> DataFrame:
    """session_id, step_len."""
    return cohort_df.groupBy("session_id").agg(F.count(F.lit(1)).alias("step_len"))


def durations(cohort_df: DataFrame) -> DataFrame:
    """session_id, time_len_ms (latest minus earliest valid time)."""
    timed = cohort_df.select("session_id", times.epoch_seconds("action_time").alias("t"))
    return timed.groupBy("session_id").agg(((F.max("t") - F.min("t")) * 1000).alias("time_len_ms"))


def _in_range(x: Column, lo: int, hi: int | None) -> Column:
    return (x >= lo) if hi is None else x.between(lo, hi)


def duration_bucket_counts(edges: str = "as_coded", time_len_ms: str | Column = "time_len_ms") -> list[Column]:
    """``period_<label>`` session counts over a frame with the sessions' lengths in milliseconds."""
    secs = (F.col(time_len_ms) if isinstance(time_len_ms, str) else time_len_ms) / 1000
    return [F.count_if(_in_range(secs, lo, hi)).alias(f"period_{label}") for label, lo, hi in EDGES[edges]]


def step_bucket_counts() -> list[Column]:
    """``step_<label>`` session counts over a frame with ``step_len``."""
    return [F.count_if(_in_range(F.col("step_len"), lo, hi)).alias(f"step_{label}")
            for label, lo, hi in schemas.STEP_BUCKETS]


def _histogram(metrics: DataFrame, counts: list[Column], labels: list[str]) -> DataFrame:
    wide = metrics.agg(*counts)
    return (wide.select(*[F.col(c).alias(label) for c, label in zip(wide.columns, labels)])
            .unpivot([], labels, "bucket", "sessions"))


def step_histogram(cohort_df: DataFrame) -> DataFrame:
    """Six rows (bucket, sessions), empty buckets showing 0."""
    return _histogram(step_lengths(cohort_df), step_bucket_counts(),
                      [label for label, _, _ in schemas.STEP_BUCKETS])


def duration_histogram(cohort_df: DataFrame, edges: str = "as_coded") -> DataFrame:
    """Nine rows (bucket, sessions); sessions of 0 s, null duration or in a gap are in none."""
    return _histogram(durations(cohort_df), duration_bucket_counts(edges),
                      [label for label, _, _ in EDGES[edges]])


def session_count(cohort_df: DataFrame) -> DataFrame:
    """Number of sessions, the null id counting once when present."""
    return step_lengths(cohort_df).agg(F.count(F.lit(1)).alias("session_count"))


def stats_aggregates(edges: str = "as_coded", time_len_ms: str | Column = "time_len_ms") -> list[Column]:
    """session_count and the 15 bucket counts (as doubles) over session metrics."""
    counts = duration_bucket_counts(edges, time_len_ms) + step_bucket_counts()
    return [F.count(F.lit(1)).cast("int").alias("session_count")] + [
        c.cast("double").alias(name) for c, name in zip(counts, schemas.STATS_COLUMNS[2:])]


def session_stats(cohort_df: DataFrame, task_id: int, edges: str = "as_coded") -> DataFrame:
    """The one statistics row of a task: task_id, session_count and 15 bucket counts as doubles.

    An empty cohort gives one row of zeros.
    """
    row = session_metrics(cohort_df).agg(*stats_aggregates(edges))
    return row.select(F.lit(task_id).cast("int").alias("task_id"), "*")


def grouped_stats(metrics: DataFrame, keys: list[str], edges: str = "as_coded") -> DataFrame:
    """Statistics per value of ``keys`` over session metrics that carry those keys."""
    return metrics.groupBy(*keys).agg(*stats_aggregates(edges))


def bucket_shares(stats: DataFrame, scale: int = 4) -> DataFrame:
    """Each bucket as a fraction of session_count, rounded half away from zero.

    Rounding is done in integer arithmetic on the exact ratio, so a count ratio
    that lies on a tie rounds up regardless of its binary representation. All
    shares are null when session_count is 0.
    """
    unit = 10 ** scale
    n = F.col("session_count").cast("long")

    def share(c: str) -> Column:
        count = F.col(c).cast("long")
        return F.when(n > 0, F.call_function("div", count * (2 * unit) + n, 2 * n) / F.lit(float(unit)))

    return stats.select("task_id", "session_count", *[share(c).alias(c) for c in schemas.STATS_COLUMNS[2:]])


PACKED_KEYS = (["session_count"] + [label for label, _, _ in schemas.DURATION_BUCKETS_AS_CODED]
               + [label for label, _, _ in schemas.STEP_BUCKETS])


def packed_stats(stats: DataFrame) -> DataFrame:
    """The statistics row as the legacy packed string ``session_count=N|1s_3s=a|...|60=p``."""
    parts = []
    for key, column in zip(PACKED_KEYS, schemas.STATS_COLUMNS[1:]):
        parts.append(F.concat(F.lit(f"{key}="), F.col(column).cast("long").cast("string")))
    return stats.select("task_id", F.concat_ws("|", *parts).alias("aggr_result"))
