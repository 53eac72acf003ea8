"""Preparation of the raw action log: typed times, time keys, ranges, daily slices,
late rows, time quality and field cleanup. All are single passes over the log
(map-side only, or one partially-aggregated group-by)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import text, times


def normalize_times(df: DataFrame, time_col: str = "action_time", date_col: str | None = "date") -> DataFrame:
    """Add ts (valid time as an instant), day (strict date), canonical_time and is_valid.

    is_valid needs both a valid time and, when ``date_col`` is given, a real day.
    """
    ts = times.valid_ts(time_col)
    out = df.withColumn("ts", ts)
    if date_col is not None:
        out = out.withColumn("day", times.strict_day(date_col))
    out = out.withColumn("canonical_time", times.valid_time_text(time_col))
    valid = F.col("ts").isNotNull()
    if date_col is not None:
        valid = valid & F.col("day").isNotNull()
    return out.withColumn("is_valid", valid)


GRAINS = {"day": times.day_key, "hour": times.hour_key, "minute": times.minute_key}


def activity(df: DataFrame, time_col: str = "action_time", grains: tuple[str, ...] = ("day", "hour", "minute")) -> DataFrame:
    """Rows per time key of each grain: day ``yyyyMMdd``, hour ``yyyy-MM-dd_HH``, minute ``yyyyMMddHHmm``.

    Only valid times count. The log is aggregated once, per minute (one row per
    minute of the time span); hours and days are rolled up from that small table.
    """
    valid = times.valid_time_text(time_col)
    per_minute = (df.select(F.substring(valid, 1, 16).alias("m")).where(F.col("m").isNotNull())
                  .groupBy("m").agg(F.count(F.lit(1)).alias("actions")))
    # A minute prefix "yyyy-MM-dd HH:mm" keys every grain through the same key functions.
    stamp = F.concat(F.col("m"), F.lit(":00"))
    parts = []
    for g in grains:
        parts.append(per_minute.groupBy(F.lit(g).alias("grain"), GRAINS[g](stamp).alias("time_key"))
                     .agg(F.sum("actions").alias("actions")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def in_time_range(df: DataFrame, time_col: str = "action_time", after: str | None = None,
                  before: str | None = None) -> DataFrame:
    """Rows whose valid time t satisfies after < t < before (either bound may be None).

    Bounds are ``yyyy-MM-dd HH:mm:ss`` UTC instants. Invalid and null times drop out.
    A valid time is canonical text, whose string order is its time order, so the
    bounds are compared as text first: those comparisons reach the Parquet scan
    as pushed filters, and validity is checked only for rows inside the range.
    """
    c = F.col(time_col)
    cond = F.lit(True)
    if after is not None:
        cond = cond & (c > F.lit(_canonical(after)))
    if before is not None:
        cond = cond & (c < F.lit(_canonical(before)))
    return df.where(cond & times.epoch_seconds(time_col).isNotNull())


def _canonical(value: str) -> str:
    instant = dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    return f"{instant.year:04d}-{instant:%m-%d %H:%M:%S}"


def daily_slice(df: DataFrame, days_ago: int = 1, as_of: str | None = None, date_col: str = "date") -> DataFrame:
    """Rows filed under the day ``days_ago`` days before ``as_of`` (default: today).

    Selection is on the arrival date alone, so late rows belong to the day they
    arrived; with a date-partitioned table only that partition is read.
    """
    if as_of is None:
        target = F.date_format(F.date_sub(F.current_date(), days_ago), "yyyy-MM-dd")
    else:
        target = F.lit((dt.date.fromisoformat(as_of) - dt.timedelta(days=days_ago)).isoformat())
    return df.where(F.col(date_col) == target)


def late_rows(df: DataFrame, time_col: str = "action_time", date_col: str = "date") -> DataFrame:
    """Rows whose arrival date differs from their valid time's UTC day, with lateness_days.

    A valid time is canonical text, so its day is its first ten characters: rows
    whose date equals that text are on time and are dropped by a string test
    before the day difference is computed for the few that remain.
    """
    valid_day = F.substring(times.valid_time_text(time_col), 1, 10)
    candidates = df.where(valid_day != F.col(date_col))
    lateness = F.datediff(times.strict_day(date_col), F.to_date(valid_day)).cast("int")
    return (candidates.withColumn("lateness_days", lateness)
            .where(F.col("lateness_days").isNotNull() & (F.col("lateness_days") != 0)))


def time_quality(df: DataFrame, time_col: str = "action_time", date_col: str = "date") -> DataFrame:
    """Per arrival date: total, valid, null, invalid and late rows."""
    # The valid text is projected once, below the aggregation that uses it four times.
    checked = df.select(date_col, F.col(time_col).alias("raw"), times.valid_time_text(time_col).alias("valid"))
    late = F.col("valid").isNotNull() & (F.substring("valid", 1, 10) != F.col(date_col))
    return checked.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("valid").alias("valid_rows"),
        F.count_if(F.col("raw").isNull()).alias("null_time_rows"),
        F.count_if(F.col("raw").isNotNull() & F.col("valid").isNull()).alias("invalid_time_rows"),
        F.count_if(late).alias("late_rows"),
    )


def clean_fields(df: DataFrame, strip_comma_cols: list[str] | None = None, pad_col: str | None = "action_time",
                 required: list[str] | None = None) -> DataFrame:
    """Strip outer commas from id lists, pad short clock fields, then drop rows with an empty required field.

    Padding never makes a value empty or non-empty, so required columns that are
    only padded are tested before the cleanup (sparing the cleanup on dropped
    rows); columns whose commas are stripped are tested after it.
    """
    strip_comma_cols = schemas.ID_LIST_COLUMNS if strip_comma_cols is None else strip_comma_cols
    required = ["session_id", "action_time"] if required is None else required
    out = df
    for c in required:
        if c not in strip_comma_cols:
            out = out.where(~text.is_empty(c))
    replacements: dict[str, Column] = {c: text.strip_commas(c) for c in strip_comma_cols}
    if pad_col is not None:
        replacements[pad_col] = text.pad_clock_fields(pad_col)
    out = out.withColumns(replacements)
    for c in required:
        if c in strip_comma_cols:
            out = out.where(~text.is_empty(c))
    return out
