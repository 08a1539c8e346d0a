"""Warn-only data quality checks that are counted for monitoring and never drop rows.

Unlike a validation rule, each expectation is evaluated on every row independently of the others.
A row passes when the condition is null, as with a SQL check constraint.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    least,
    lit,
    nullif,
    struct,
    when,
)

from orderflow.functions.measures import amount
from orderflow.functions.times import parse_iso

#: A list of ``{"name", "passed", "failed"}``, one entry per expectation.
ExpectationCounts = list[dict[str, str | int]]

#: Maps each expectation name to a condition on a bronze row, as a Column or SQL expression.
Expectations = Mapping[str, Column | str]


def standard_expectations() -> dict[str, Column]:
    """Return the four expectations that every job evaluates."""
    string_cols = [
        nullif(name, lit("")) for name in ("order_id", "customer_id", "item_name")
    ]
    other_cols = [col(name) for name in ("quantity", "unit_price", "order_date")]
    return {
        "valid_required_fields": least(
            *[value.isNotNull() for value in string_cols + other_cols]
        ),
        "valid_quantity": col("quantity") > 0,
        "valid_amount": amount() > 0,
        "valid_order_date": parse_iso("order_date") <= col("_ingest_ts"),
    }


def with_standard_expectations(custom: Expectations | None) -> Expectations:
    """Return the standard expectations followed by ``custom``, rejecting name conflicts."""
    standard = standard_expectations()
    if conflicts := sorted(standard.keys() & (custom or {}).keys()):
        raise ValueError(f"{conflicts[0]} is the name of a standard expectation")
    return {**standard, **(custom or {})}


def count_expectations(
    bronze: DataFrame, *group_cols: str, expectations: Expectations | None = None
) -> DataFrame:
    """Count passed and failed records per expectation and group in a single pass."""
    expectations = standard_expectations() if expectations is None else expectations
    totals = bronze.groupBy(*group_cols).agg(
        _expectation_counts(expectations).alias("counts")
    )
    output_cols = ["expectation", "passed_records", "failed_records"]
    return totals.select(*group_cols, inline("counts").alias(*output_cols))


def observe_expectations(
    bronze: DataFrame, expectations: Expectations
) -> tuple[DataFrame, Callable[[], ExpectationCounts]]:
    """Return ``bronze`` with an observation attached, and a getter for its expectation counts.

    The counts are available only after an action has run on the returned DataFrame.
    """
    observation = Observation()
    observed = bronze.observe(
        observation, _expectation_counts(expectations).alias("counts")
    )
    return observed, lambda: [count.asDict() for count in observation.get["counts"]]


def compare_with_rules(validated: DataFrame) -> DataFrame:
    """Count rows by validation outcome and set of failed expectations."""
    failed_names = [
        when(~condition, name)
        for name, condition in sorted(standard_expectations().items())
    ]
    return validated.groupBy(
        coalesce("rejection_reason", lit("valid")).alias("outcome"),
        concat_ws(",", *failed_names).alias("failed_expectations"),
    ).agg(F.count("*").alias("row_count"))


def _expectation_counts(expectations: Expectations) -> Column:
    counts = []
    for name, condition in expectations.items():
        failed_count = count_if(
            ~(expr(condition) if isinstance(condition, str) else condition)
        )
        counts.append(struct(lit(name), F.count("*") - failed_count, failed_count))
    return array(*counts).cast(
        "array<struct<name: string, passed: bigint, failed: bigint>>"
    )
