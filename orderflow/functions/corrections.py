"""Corrections for producer formatting errors in quarantined records."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    is_variant_null,
    lit,
    map_concat,
    map_filter,
    schema_of_variant,
    when,
)

#: Takes a JSON object's top-level members as ``map<string, variant>`` and returns a corrected map.
Correction = Callable[[Column], Column]


def fill_from(member: str, source_member: str) -> Correction:
    """Return a correction that fills a missing or null ``member`` from ``source_member``."""

    def apply_correction(members: Column) -> Column:
        is_missing = members[member].isNull() | is_variant_null(members[member])
        return _replace_member(
            members, member, when(is_missing, members[source_member])
        )

    return apply_correction


def digits_as_integer(member: str) -> Correction:
    """Return a correction that casts ``member`` to an integer if it is a string of ASCII digits."""

    def apply_correction(members: Column) -> Column:
        text = members[member].cast("string")
        is_digit_string = (schema_of_variant(members[member]) == "STRING") & text.rlike(
            r"\A[0-9]+\z"
        )
        int_value = text.try_cast("bigint").cast("variant")
        return _replace_member(members, member, when(is_digit_string, int_value))

    return apply_correction


def _replace_member(members: Column, member: str, value: Column) -> Column:
    """Set ``member`` to ``value``, or return the map unchanged if ``value`` is null."""
    other_members = map_filter(members, lambda key, _: key != member)
    updated_members = map_concat(other_members, create_map(lit(member), value))
    return when(value.isNull(), members).otherwise(updated_members)
