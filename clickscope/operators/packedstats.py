"""The legacy statistics log: packed ``key=value`` strings, read, rewritten and checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import packed, text
from .sessions import PACKED_KEYS

# Output column of each packed key.
KEY_COLUMNS = dict(zip(PACKED_KEYS, schemas.STATS_COLUMNS[1:]))


def extract_fields(df: DataFrame, col: str, fields: list[str], delimiter: str = "|",
                   names: dict[str, str] | None = None) -> DataFrame:
    """Add one text column per key with the value of its first matching piece (else null)."""
    names = names or {}
    return df.withColumns({names.get(f, f): packed.get_field(col, f, delimiter) for f in fields})


def update_field(df: DataFrame, col: str, field: str, value: str, delimiter: str = "|") -> DataFrame:
    """Rewrite the first piece of ``field`` in every record to ``field=value``."""
    return df.withColumn(col, packed.set_field(col, field, value, delimiter))


def matching_param(df: DataFrame, data_col: str, field: str, param_col: str, delimiter: str = "|") -> DataFrame:
    """Rows whose ``data_col``, stripped of characters 0-32 at both ends, equals ``field`` in ``param_col``."""
    reported = text.trim_control(data_col)
    packed_value = packed.get_field(param_col, field, delimiter)
    return df.where(F.coalesce(reported == packed_value, F.lit(False)))


def _digits_to(value: Column, type_name: str) -> Column:
    number = F.when(value.rlike(r"^[0-9]+\z"), value.try_cast(type_name))
    if type_name == "double":
        number = F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)
    return number


def unpack_stats(df: DataFrame, col: str = "aggr_result", delimiter: str = "|") -> DataFrame:
    """log_id, task_id, then session_count (int) and the 15 buckets (double) read from the packed string.

    A value made only of ASCII digits and within range becomes the number; any
    other value, and a missing key, gives null.
    """
    cols = []
    for key, name in KEY_COLUMNS.items():
        raw = packed.get_field(col, key, delimiter)
        cols.append(_digits_to(raw, "int" if name == "session_count" else "double").alias(name))
    return df.select("log_id", "task_id", *cols)
