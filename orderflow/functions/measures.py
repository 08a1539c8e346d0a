"""Column expressions for order amounts, ratios and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    left,
    length,
    lit,
    struct,
    substring_index,
    try_divide,
)

from orderflow.schemas import VALUE_FIELDS

RATE_DECIMALS = 4


def amount() -> Column:
    """Return the order amount, ``quantity * unit_price``."""
    return col("quantity") * col("unit_price")


def order_values() -> Column:
    """Return an order's business fields as a struct, for comparing versions."""
    return struct(*VALUE_FIELDS)


def producer_folder(path_col: str) -> Column:
    """Return the parent folder, which identifies the producer. Empty if the path has no slash."""
    file_name = substring_index(path_col, "/", -1)
    return left(path_col, length(path_col) - length(file_name) - 1)


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 for a zero denominator or a null operand."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rejection_rate(rejections_col: str, events_col: str) -> Column:
    """Return rejections / (rejections + change events). Both counts exclude resent records."""
    return ratio_or_zero(rejections_col, col(rejections_col) + col(events_col))


def published_rejection_rate(rejections_col: str, events_col: str) -> Column:
    """Return ``rejection_rate`` for the dashboard, rounded half-even to four decimal places."""
    return bround(rejection_rate(rejections_col, events_col), RATE_DECIMALS)
