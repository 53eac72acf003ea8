"""Strict action-time handling.

A valid action time is text of exactly the form ``yyyy-MM-dd HH:mm:ss`` (two-digit
fields, no surrounding blanks) that names a real calendar instant, read as UTC.
Anything else, null included, is invalid: such times are never rolled over or
repaired. All expressions here are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_day(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date when it names a real calendar day, else null."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC of a valid action time, else null.

    The pattern admits only real clock readings (hours 00-23, minutes and seconds
    00-59); the strict date parse rejects impossible days such as 30 February,
    and its null then makes the whole sum null.
    """
    c = _col(c)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    hh = F.substring(c, 12, 2).cast("int")
    mi = F.substring(c, 15, 2).cast("int")
    ss = F.substring(c, 18, 2).cast("int")
    return F.when(
        c.rlike(TIME_PATTERN),
        F.unix_date(day).cast("long") * 86400 + hh * 3600 + mi * 60 + ss,
    )


def valid_ts(c: str | Column) -> Column:
    """A valid action time as a timestamp (an instant), else null."""
    return F.timestamp_seconds(epoch_seconds(c))


def valid_time_text(c: str | Column) -> Column:
    """The action time itself when valid (it is then already canonical), else null."""
    c = _col(c)
    return F.when(epoch_seconds(c).isNotNull(), c)


def format_epoch(seconds: str | Column) -> Column:
    """Epoch seconds written ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    s = _col(seconds)
    day = F.date_from_unix_date(F.floor(s / 86400).cast("int")).cast("string")
    sod = F.pmod(s, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.when(
        s.isNotNull(),
        F.concat(day, F.lit(" "), two(F.floor(sod / 3600)), F.lit(":"),
                 two(F.floor(sod / 60) % 60), F.lit(":"), two(sod % 60)),
    )


def format_epoch_millis_minute(millis: str | Column) -> Column:
    """Epoch milliseconds written as the UTC minute key ``yyyyMMddHHmm``."""
    ms = _col(millis)
    day = F.date_from_unix_date(F.floor(ms / 86400000).cast("int"))
    msod = F.pmod(ms, F.lit(86400000))
    hh = F.lpad(F.floor(msod / 3600000).cast("string"), 2, "0")
    mi = F.lpad((F.floor(msod / 60000) % 60).cast("string"), 2, "0")
    return F.when(ms.isNotNull(), F.concat(F.date_format(day, "yyyyMMdd"), hh, mi))


def day_key(valid_text: Column) -> Column:
    """``yyyyMMdd`` of a valid (canonical) time text."""
    return F.concat(F.substring(valid_text, 1, 4), F.substring(valid_text, 6, 2), F.substring(valid_text, 9, 2))


def hour_key(valid_text: Column) -> Column:
    """``yyyy-MM-dd_HH`` of a valid time text."""
    return F.concat(F.substring(valid_text, 1, 10), F.lit("_"), F.substring(valid_text, 12, 2))


def minute_key(valid_text: Column) -> Column:
    """``yyyyMMddHHmm`` of a valid time text."""
    return F.concat(day_key(valid_text), F.substring(valid_text, 12, 2), F.substring(valid_text, 15, 2))


def time_period(c: str | Column) -> Column:
    """The hour key ``yyyy-MM-dd HH``: the first 13 characters of the time as stored."""
    return F.substring(_col(c), 1, 13)
