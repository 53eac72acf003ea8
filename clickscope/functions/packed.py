"""Packed ``key=value`` records such as ``session_count=12|1s_3s=0|...``.

Rules: trailing delimiters are removed, the rest is split at the delimiter into
pieces, and nothing is trimmed. A piece *matches* key ``k`` when it is ``k``,
``=``, a non-empty value with no ``=``, then only ``=`` characters; the first
matching piece wins, so repeated keys keep their first value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(c: str | Column, delimiter: str = "|") -> Column:
    """The record without trailing delimiters."""
    return F.regexp_replace(_col(c), re.escape(delimiter) + r"+\z", "")


def get_field(c: str | Column, key: str, delimiter: str = "|") -> Column:
    """The value of ``key`` in a packed record, or null when no piece matches."""
    d = re.escape(delimiter)
    pattern = f"(?:^|{d}){re.escape(key)}=([^={d}]+)=*(?:{d}|\\z)"
    value = F.regexp_extract(strip_trailing(c, delimiter), pattern, 1)
    return F.when(value != "", value)


def set_field(c: str | Column, key: str, value: str, delimiter: str = "|") -> Column:
    """Replace the first piece whose text before its first ``=`` is ``key`` with ``key=value``.

    Later pieces with the same key stay, a missing key is not added, and the
    pieces are rejoined with the delimiter. Null stays null.
    """
    pieces = F.split(strip_trailing(c, delimiter), re.escape(delimiter), -1)
    keys = F.transform(pieces, lambda p: F.substring_index(p, "=", 1))
    hit = F.array_position(keys, F.lit(key))
    replaced = F.transform(
        pieces, lambda p, i: F.when(i + 1 == hit, F.lit(f"{key}={value}")).otherwise(p)
    )
    return F.when(_col(c).isNotNull(), F.array_join(replaced, delimiter))
