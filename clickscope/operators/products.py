"""Product catalogue attributes promoted out of the JSON extension field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_json_object


def extract_json(df: DataFrame, col: str, fields: list[str]) -> DataFrame:
    """Add one text column per top-level JSON member of ``col``.

    A string gives its content, a number its JSON text, an object or list its
    JSON text. Null for an absent or JSON-null member, and for text that is null,
    empty or not a JSON object (truncated JSON, single quotes and anything after the object included). Nested members with the
    same name do not count.
    """
    whole = is_json_object(col)
    return df.withColumns({f: F.when(whole, F.get_json_object(F.col(col), f"$.{f}")) for f in fields})
