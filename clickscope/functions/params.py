"""Validation and decoding of a task's JSON cohort definition, as column expressions.

A task parameter is one JSON object whose known members are ``ages`` (a list of
integers) and ``genders``, ``professionals`` and ``cities`` (lists of strings).
Unknown members are ignored; an absent or JSON-null member imposes nothing.
The checks run per row, so a whole task table is validated in one pass and one
bad task never stops the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import is_json_object

STRING_MEMBERS = ("genders", "professionals", "cities")

MISSING = "missing_param"
MALFORMED = "malformed_param"
SINGLE_AGE = "single_age"


def _member_type(v: Column, name: str) -> Column:
    """Type name of a member (``ARRAY<BIGINT>``, ``VOID`` for JSON null); null when absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _is_one_object(param: Column, v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)) & is_json_object(param)


def _ages_ok(v: Column) -> Column:
    # A list of integers that fit an int; an empty list is fine, a null element is not.
    t = _member_type(v, "ages")
    as_longs = F.try_variant_get(v, "$.ages", "array<bigint>")
    ints = F.forall(as_longs, lambda x: x.isNotNull() & x.between(-2147483648, 2147483647))
    return t.isNull() | (t == "VOID") | (t.isin("ARRAY<VOID>", "ARRAY<BIGINT>") & ints)


def _strings_ok(v: Column, name: str) -> Column:
    # A list of strings; an empty list is fine, a null element is not.
    t = _member_type(v, name)
    strings = F.forall(F.try_variant_get(v, f"$.{name}", "array<string>"), lambda x: x.isNotNull())
    return t.isNull() | (t == "VOID") | (t.isin("ARRAY<VOID>", "ARRAY<STRING>") & strings)


def param_reason(param: str | Column = "task_param") -> Column:
    """Why a task parameter cannot run, or null when it can.

    Checked in order: ``missing_param`` (null or empty text), ``malformed_param``
    (not one JSON object, or a known member of the wrong type) and ``single_age``
    (``ages`` with exactly one element). Reversed bounds and empty lists are valid.
    """
    p = F.col(param) if isinstance(param, str) else param
    v = F.try_parse_json(p)
    types_ok = _ages_ok(v)
    for name in STRING_MEMBERS:
        types_ok = types_ok & _strings_ok(v, name)
    ages = F.try_variant_get(v, "$.ages", "array<int>")
    return (
        F.when(p.isNull() | (p == ""), F.lit(MISSING))
        .when(~(_is_one_object(p, v) & F.coalesce(types_ok, F.lit(False))), F.lit(MALFORMED))
        .when(F.coalesce(F.size(ages) == 1, F.lit(False)), F.lit(SINGLE_AGE))
    )


def decoded_criteria(param: str | Column = "task_param") -> list[Column]:
    """The four criterion lists, in stored order; an absent or JSON-null member gives null."""
    p = F.col(param) if isinstance(param, str) else param
    v = F.try_parse_json(p)
    return [F.try_variant_get(v, "$.ages", "array<int>").alias("ages")] + [
        F.try_variant_get(v, f"$.{name}", "array<string>").alias(name) for name in STRING_MEMBERS
    ]


def matches_criteria(ages: Column, genders: Column, professionals: Column, cities: Column) -> Column:
    """Whether a user (columns age, sex, professional, city) meets every imposed criterion.

    A null or empty list imposes nothing; ``ages`` keeps ``ages[0] <= age <= ages[1]``
    (later elements are ignored, reversed bounds keep nobody); the string lists are
    compared exactly. A null attribute fails an imposed criterion.
    """
    def imposed(lst: Column) -> Column:
        return lst.isNotNull() & (F.size(lst) > 0)

    def allowed(lst: Column, column: str) -> Column:
        return ~imposed(lst) | F.coalesce(F.array_contains(lst, F.col(column)), F.lit(False))

    age_ok = ~imposed(ages) | F.coalesce(
        F.col("age").between(F.get(ages, 0), F.get(ages, 1)), F.lit(False)
    )
    return (age_ok & allowed(genders, "sex") & allowed(professionals, "professional")
            & allowed(cities, "city"))
