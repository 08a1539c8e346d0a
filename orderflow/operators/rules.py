"""Ordered validation rules that determine whether an order is staged or quarantined."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import VariantType

from orderflow.functions.evaluation import with_pushdown_barrier
from orderflow.functions.times import format_iso, timestamp_literal, parse_iso
from orderflow.schemas import LANDED_ORDERS, ORDER_FIELDS, PROVENANCE_FIELDS

#: The fields that every order must have.
REQUIRED_FIELDS = (
    "order_id",
    "customer_id",
    "item_name",
    "quantity",
    "unit_price",
    "order_date",
)

MALFORMED_JSON = "malformed_json"
FUTURE_ORDER_DATE = "future_order_date"

# The columns in which ``validate`` stores ``order_date`` and ``created_time`` as timestamps.
_ORDERED_AT_COLUMN = "_ordered_at"
_CREATED_AT_COLUMN = "_created_at"
_PAYLOAD_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Rule:
    """A validation rule that rejects rows with ``reason`` when ``is_broken`` is true."""

    reason: str
    is_broken: Column


def build_order_rules(now: Column, from_json: bool) -> list[Rule]:
    """Return the built-in rules in evaluation order.

    Rows parsed from JSON (``from_json``) track which fields had the wrong type, so a quantity of
    ``"2"`` or ``2.0`` is reported as invalid, whereas a typed table can only report it as missing.
    JSON cannot represent infinity, so prices parsed from JSON have no upper bound.
    """

    def is_missing(name: str) -> Column:
        if ORDER_FIELDS[name] == "string":
            return col(name).isNull() | (col(name) == "")
        if from_json:
            return col(name).isNull() & _is_false_or_null(
                array_contains("_mistyped", name)
            )
        return col(name).isNull()

    price = col("unit_price")
    ordered_at = col(_ORDERED_AT_COLUMN)
    is_number = (price < math.inf) | (isnotnull("_mistyped") if from_json else False)
    # Unparseable dates are compared as strings, so a value like "pending" also counts as future.
    is_future = coalesce(ordered_at > now, col("order_date") > format_iso(now))
    return [
        *([Rule(MALFORMED_JSON, col("is_malformed"))] if from_json else []),
        Rule(
            "missing_required_field",
            reduce(operator.or_, map(is_missing, REQUIRED_FIELDS)),
        ),
        Rule("invalid_quantity", _is_false_or_null(col("quantity") > 0)),
        Rule("invalid_amount", _is_false_or_null((price > 0) & is_number)),
        Rule(FUTURE_ORDER_DATE, is_future),
        Rule("invalid_order_date", ordered_at.isNull()),
        Rule("missing_sequence", col(_CREATED_AT_COLUMN).isNull()),
    ]


def first_rejection_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason of the first rule that a row fails, or null if it passes all rules."""
    return coalesce(*[when(rule.is_broken, rule.reason) for rule in rules])


def validate(
    bronze: DataFrame, now: datetime | None = None, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``rejection_reason``, which is null for valid rows.

    Unless ``now`` is given, each row is validated as of its own ingest time, so the result is
    deterministic across reruns. ``extra_rules`` are evaluated last.
    """
    timestamp_cols, reason = _build_validation_columns(
        now, from_json="_mistyped" in bronze.columns
    )
    if extra_rules:
        reason = coalesce(reason, first_rejection_reason(extra_rules))
    return bronze.withColumns(timestamp_cols).withColumn("rejection_reason", reason)


@lru_cache
def _build_validation_columns(
    now: datetime | None, from_json: bool
) -> tuple[dict[str, Column], Column]:
    """Build the parsed timestamp and rejection reason expressions.

    Cached because building them takes longer than validating a small batch.
    """
    timestamp_cols = {
        _ORDERED_AT_COLUMN: with_pushdown_barrier(parse_iso("order_date")),
        _CREATED_AT_COLUMN: with_pushdown_barrier(parse_iso("created_time")),
    }
    as_of = col("_ingest_ts") if now is None else timestamp_literal(now)
    return timestamp_cols, first_rejection_reason(build_order_rules(as_of, from_json))


def staged(validated: DataFrame) -> DataFrame:
    """Return valid rows with ``order_date`` as a timestamp, keeping provenance and added fields."""
    passthrough_cols = [
        field.name
        for field in validated.schema
        if field.name in ("line_no", "_recovered_from")
        or isinstance(field.dataType, VariantType)
    ]
    return (
        validated.filter("rejection_reason IS NULL")
        .withColumn("order_date", col(_ORDERED_AT_COLUMN))
        .select(*ORDER_FIELDS, *PROVENANCE_FIELDS, *passthrough_cols)
    )


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with a ``rejected_at`` timestamp."""
    return validated.filter(col("rejection_reason").isNotNull()).withColumn(
        "rejected_at", col("_ingest_ts")
    )


def quarantined(validated: DataFrame) -> DataFrame:
    """Return rejected rows in the quarantine schema, with each full record serialized as JSON."""
    record = struct(
        *validated.drop(
            "rejection_reason", _ORDERED_AT_COLUMN, _CREATED_AT_COLUMN
        ).columns
    )
    return select_rejected(validated).select(
        "order_id",
        to_json(record, _PAYLOAD_OPTIONS).alias("raw_payload"),
        "rejection_reason",
        *PROVENANCE_FIELDS,
        "rejected_at",
    )


def valid_orders(bronze: DataFrame) -> DataFrame:
    """Validate and stage in one step."""
    return staged(validate(bronze))


def restore_quarantined(quarantine: DataFrame) -> DataFrame:
    """Convert quarantined rows back to the landing schema, with their rejection reason."""
    record = F.from_json("raw_payload", LANDED_ORDERS, _PAYLOAD_OPTIONS)
    return quarantine.select(inline(array(record)), "rejection_reason")


def restore_staged(staged_rows: DataFrame) -> DataFrame:
    """Convert staged rows back to the landing schema, with a null rejection reason."""
    return staged_rows.select(*ORDER_FIELDS, *PROVENANCE_FIELDS).withColumns(
        {
            "order_date": format_iso("order_date"),
            "rejection_reason": lit(None).cast("string"),
        }
    )


def _is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)
