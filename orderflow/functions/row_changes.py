"""Change data feed expressions. An update is a preimage row followed by a postimage row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, when

#: Possible values of ``change_type``.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"


def changes_between(old: Column, new: Column) -> Column:
    """Return a generator expression for the changes from struct ``old`` to struct ``new``.

    Emits zero, one or two rows, each with the struct's fields and a ``change_type``. A null struct
    represents a row that does not exist.
    """

    def with_change_type(row: Column, change_type: str) -> Column:
        return row.withField("change_type", lit(change_type))

    return inline(
        when(old.eqNullSafe(new), None)
        .when(old.isNull(), array(with_change_type(new, INSERT)))
        .when(new.isNull(), array(with_change_type(old, DELETE)))
        .otherwise(
            array(with_change_type(old, PREIMAGE), with_change_type(new, POSTIMAGE))
        )
    )


def is_retraction() -> Column:
    """Return whether a change retracts a row, i.e. is an update preimage or a delete."""
    return col("change_type").isin(PREIMAGE, DELETE)


def row_count_change() -> Column:
    """Return a change's row count delta: -1 for a retraction, otherwise 1."""
    return when(is_retraction(), -1).otherwise(1)
