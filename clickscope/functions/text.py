"""Cleanups of free-text log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]+):([0-9]+):([0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_commas(c: str | Column) -> Column:
    """Remove all leading and trailing commas; inner commas stay (",,a,,b," -> "a,,b")."""
    return F.btrim(_col(c), F.lit(","))


def whole_numbers(c: str | Column) -> Column:
    """The members of a comma-separated id list as bigints; others are left out, null gives an empty array."""
    members = F.split(F.coalesce(_col(c), F.lit("")), ",")
    return F.array_compact(F.transform(members, lambda m: F.when(m.rlike(r"^[0-9]+\z"), m.try_cast("bigint"))))


def pad_clock_fields(c: str | Column) -> Column:
    """Give each clock field of a ``date h:m:s`` time one leading zero unless it has two digits.

    "7" becomes "07" and "123" becomes "0123" (fields are never truncated).
    Text of any other shape is returned unchanged.
    """
    c = _col(c)
    # A clock field follows the blank or a colon and runs to a colon or the end.
    padded = F.regexp_replace(c, r"(?<=[ :])([0-9]|[0-9]{3,})(?=:|\z)", "0$1")
    return F.when(c.rlike(CLOCK_PATTERN), padded).otherwise(c)


def is_empty(c: str | Column) -> Column:
    """Null or the empty string; a blank-only value is not empty."""
    c = _col(c)
    return c.isNull() | (c == "")


def trim_control(c: str | Column) -> Column:
    """Remove leading and trailing characters of code 0 to 32 (blanks, tabs, controls)."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def is_json_object(col: str | Column) -> Column:
    """Whether a text is exactly one JSON object, with nothing after it; false for null.

    Spark's JSON functions read the first value and ignore the rest, and accept
    single quotes. So the text must also be one element of an array, alone and
    with another element behind it, and parse with double quotes only.
    """
    text = F.col(col) if isinstance(col, str) else col
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    parsed = F.from_json(text, "broken string", {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"})
    return F.coalesce(text.rlike(r"^\s*\{") & alone & followed & parsed["broken"].isNull(), F.lit(False))
