"""Tests for order validation rules and quarantine contents, using synthetic invalid records."""

import json
import math

import pytest
from pyspark.sql.functions import col

from orderflow import schemas
from orderflow.operators import expectations, recovery, rules
from orderflow.operators.records import parse_records
from orderflow.plans import sql
from orderflow.plans.quality import quarantine_rejected_orders
from tests.support import (
    at,
    make_df,
    make_bronze_row,
    make_json_line,
    make_lines_df,
    make_order_record,
    run_sql,
    values,
)

JSON_CASES = [
    (make_json_line(), None),
    (make_json_line(item_name=" "), None),
    (make_json_line(unit_price=12), None),
    (make_json_line(quantity=2**63 - 1), None),
    (make_json_line(order_date="2025-03-02T00:00:00Z"), None),
    (make_json_line(order_date="2024-02-29T23:59:59Z"), None),
    (make_json_line(created_time="2099-01-01T00:00:00Z"), None),
    (make_json_line(gift={"wrap": True}), None),
    ("not json", "malformed_json"),
    (make_json_line()[:-1], "malformed_json"),
    (make_json_line(customer_id=None), "missing_required_field"),
    (make_json_line(item_name=""), "missing_required_field"),
    (make_json_line(order_date=""), "missing_required_field"),
    (make_json_line(quantity=""), "missing_required_field"),
    (make_json_line(order_id=7), "missing_required_field"),
    (make_json_line(quantity=0, customer_id=None), "missing_required_field"),
    (make_json_line().replace("quantity", "Quantity"), "missing_required_field"),
    (make_json_line(quantity=0), "invalid_quantity"),
    (make_json_line(quantity=2.5), "invalid_quantity"),
    (make_json_line(quantity=2.0), "invalid_quantity"),
    (make_json_line(quantity=True), "invalid_quantity"),
    (make_json_line(quantity="2"), "invalid_quantity"),
    (make_json_line(quantity=2**63), "invalid_quantity"),
    (make_json_line(quantity=-1, unit_price=-5.0), "invalid_quantity"),
    (make_json_line(unit_price=-5.0), "invalid_amount"),
    (make_json_line(unit_price=0), "invalid_amount"),
    (make_json_line(unit_price="abc"), "invalid_amount"),
    (make_json_line(unit_price="12.5"), "invalid_amount"),
    (make_json_line(order_date="2099-01-01T00:00:00Z"), "future_order_date"),
    (make_json_line(order_date="2025-03-02T00:00:01Z"), "future_order_date"),
    (make_json_line(order_date="garbage"), "future_order_date"),
    (make_json_line(order_date="1999-13-45"), "invalid_order_date"),
    (make_json_line(order_date="2025-02-29T10:00:00Z"), "invalid_order_date"),
    (make_json_line(order_date="2025-03-01T10:00:00+02:00"), "invalid_order_date"),
    (make_json_line(created_time=None), "missing_sequence"),
    (make_json_line(created_time=1_740_823_200), "missing_sequence"),
]


@pytest.fixture(scope="module")
def json_verdicts(spark):
    """Validate all cases in one batch to check that each result is independent of other rows."""
    records = parse_records(make_lines_df(spark, [text for text, _ in JSON_CASES]))
    return dict(values(rules.validate(records), "line", "rejection_reason"))


def bronze(spark, *rows):
    return make_df(spark, rows, schemas.LANDED_ORDERS)


@pytest.mark.parametrize(("text", "reason"), JSON_CASES)
def test_json_rejection_reason_is_first_failed_rule(json_verdicts, text, reason):
    assert json_verdicts[text] == reason


def test_prices_must_be_finite(spark):
    df = bronze(
        spark,
        *[
            make_bronze_row(unit_price=price)
            for price in (math.nan, math.inf, -math.inf)
        ],
    )
    assert values(rules.validate(df), "rejection_reason") == [("invalid_amount",)] * 3


def test_json_price_sign_check_handles_overflow_and_underflow(spark):
    expected_reasons = {"1e999": None, "1e-999": None, "0.001E-999": None}
    expected_reasons |= dict.fromkeys(
        ["-1e999", "-1e-999", "0e-999", "0.0e1"], "invalid_amount"
    )
    lines = [
        make_json_line(unit_price="?").replace('"?"', price)
        for price in expected_reasons
    ]
    validated = rules.validate(parse_records(make_lines_df(spark, lines)))
    assert values(validated, "line_no", "rejection_reason") == [
        *enumerate(expected_reasons.values(), 1)
    ]


def test_extra_rules_are_evaluated_after_built_in_rules(spark):
    df = bronze(
        spark,
        make_bronze_row(quantity=1),
        make_bronze_row(quantity=60),
        make_bronze_row(quantity=70, item_name=""),
    )
    validated = rules.validate(
        df, extra_rules=[rules.Rule("bulk", col("quantity") > 50)]
    )
    assert values(validated, "quantity", "rejection_reason") == [
        (1, None),
        (60, "bulk"),
        (70, "missing_required_field"),
    ]


def test_payload_omits_null_fields(spark):
    (row,) = rules.quarantined(
        rules.validate(bronze(spark, make_bronze_row(customer_id=None)))
    ).collect()
    assert set(json.loads(row.raw_payload)) == set(make_bronze_row()) - {"customer_id"}
    assert row.rejected_at == row._ingest_ts


def test_payload_preserves_raw_text_of_malformed_line(spark):
    validated = rules.validate(
        parse_records(make_lines_df(spark, ['{"order_id": "A", ']))
    )
    (row,) = rules.quarantined(validated).collect()
    assert json.loads(row.raw_payload)["_raw_line"] == '{"order_id": "A", '


def test_quarantine_preserves_every_rejected_row_in_full(strained_spark, awkward_dir):
    def restore_record(row):
        payload = json.loads(row.raw_payload)
        payload["_ingest_ts"] = at(payload["_ingest_ts"])
        if "unit_price" in payload:
            payload["unit_price"] = float(payload["unit_price"])
        assert [
            payload.get(name) for name in ("order_id", *schemas.PROVENANCE_FIELDS)
        ] == [
            row.order_id,
            row._source_file,
            row.rejected_at,
        ]
        return payload | {"rejection_reason": row.rejection_reason}

    query = f"SELECT {', '.join(make_bronze_row())}, rejection_reason FROM rejected"
    rejected = run_sql(sql.with_shared_ctes(query), awkward_dir).to_pylist()
    expected = [
        {name: v for name, v in row.items() if v is not None} for row in rejected
    ]
    actual = map(
        restore_record,
        quarantine_rejected_orders(strained_spark, awkward_dir).collect(),
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_revalidation_releases_only_valid_orders_no_longer_future_dated(spark):
    due_fields = {"order_date": "2025-03-05T00:00:00Z"}
    lines = [
        make_json_line(order_id="due", **due_fields),
        make_json_line(order_id="still early", order_date="2025-03-05T00:00:01Z"),
        make_json_line(order_id="also unsequenced", created_time=None, **due_fields),
        make_json_line(order_id="never a date", order_date="soon"),
    ]
    quarantine = rules.quarantined(
        rules.validate(parse_records(make_lines_df(spark, lines)))
    )
    revalidated = rules.validate(
        recovery.reparse_quarantined(quarantine), at("2025-03-05")
    )
    (released,) = rules.staged(revalidated).collect()
    assert (
        released.asDict().items()
        >= make_order_record(order_id="due", order_date=at("2025-03-05")).items()
    )


def test_expectations_count_rows_without_dropping_any(spark):
    df = bronze(
        spark,
        make_bronze_row(),
        make_bronze_row(quantity=None),
        make_bronze_row(quantity=-1, unit_price=-1.0),
        make_bronze_row(order_date=""),
        make_bronze_row(order_date="2099-01-01T00:00:00Z", unit_price=0.0),
    )
    observed, get_counts = expectations.observe_expectations(
        df, expectations.with_standard_expectations({})
    )
    assert len(observed.collect()) == 5
    assert {
        count["name"]: (count["passed"], count["failed"]) for count in get_counts()
    } == {
        "valid_required_fields": (4, 1),
        "valid_quantity": (4, 1),
        "valid_amount": (4, 1),
        "valid_order_date": (4, 1),
    }
