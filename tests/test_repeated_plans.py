"""Tests that rerunning a plan on one root refreshes or resumes its tables without duplicates."""

import json
from datetime import timedelta

import pytest

from orderflow.plans.catalog import PLANS
from tests.support import (
    append_to_archive,
    at,
    make_bronze_row,
    make_json_line,
    staged,
    values,
)

ROWS = [
    make_bronze_row(),
    make_bronze_row(
        created_time="2025-03-01T11:00:00Z", quantity=5, _ingest_ts=at("2025-03-25")
    ),
    make_bronze_row(
        order_id="B",
        order_date="2025-03-31T01:00:00Z",
        _ingest_ts=at("2025-03-31 09:00"),
    ),
    make_bronze_row(
        order_id="C",
        order_date="2025-03-31T08:00:00Z",
        _ingest_ts=at("2025-03-31 09:00"),
    ),
    make_bronze_row(order_id="early", order_date="2025-03-10T00:00:00Z"),
]
LATER_ROWS = [
    make_bronze_row(
        order_id="D",
        order_date="2025-03-31T20:00:00Z",
        _ingest_ts=at("2025-03-31 21:00"),
    ),
    make_bronze_row(order_id="also early", order_date="2025-03-11T00:00:00Z"),
]


def make_inbound_file(file_path):
    return {
        "file_path": file_path,
        "landed_at": at("2025-03-02"),
        "content": make_json_line(),
    }


@pytest.fixture
def call(spark, tmp_path):
    append_to_archive(tmp_path, "bronze_orders", ROWS)
    append_to_archive(
        tmp_path, "order_history", [staged(start_at="2025-02-01T00:00:00Z")]
    )
    append_to_archive(tmp_path, "inbound_files", [make_inbound_file("1.json")])

    def run_plan(name, root="root", **options):
        return PLANS[name](spark, str(tmp_path), root=str(tmp_path / root), **options)

    return run_plan


def add_month_old_files(archive_dir):
    append_to_archive(archive_dir, "bronze_orders", LATER_ROWS, age=timedelta(days=30))
    append_to_archive(
        archive_dir,
        "inbound_files",
        [make_inbound_file("2.json")],
        age=timedelta(days=30),
    )


@pytest.mark.parametrize(
    "name",
    [
        "validate_and_route_stream",
        "quarantine_rejected_orders",
        "stage_valid_orders",
        "expectation_metrics_stream",
        "validate_json_records",
        "scd2_history_rebuild",
        "scd2_merge_into_history",
        "history_change_feed",
        "future_order_replay",
        "bronze_ingest_stream",
        "version_events",
        "hourly_trend_last_24h",
        "dashboard_summary",
        "top_items",
    ],
)
def test_rerun_is_idempotent_and_picks_up_new_data(call, tmp_path, name):
    initial_rows = values(call(name))
    assert initial_rows and values(call(name)) == initial_rows
    add_month_old_files(tmp_path)
    assert values(call(name)) == values(call(name, root="fresh")) != initial_rows


def test_backfill_is_idempotent(call):
    assert values(call("daily_trend_backfill"), "old_count", "new_count") == [
        (0, 2),
        (1, 2),
    ]
    assert values(call("daily_trend_backfill")) == []


def test_future_dated_order_is_released_once_when_due(call, tmp_path):
    def replay_future_orders(now):
        return values(call("future_order_replay", now=at(now)), "order_id", "outcome")

    add_month_old_files(tmp_path)
    assert replay_future_orders("2025-03-09") == []
    assert replay_future_orders("2025-03-10") == [("early", "current")]
    assert replay_future_orders("2025-03-11") == [
        ("also early", "current"),
        ("early", "current"),
    ]


def test_republishing_overwrites_snapshot(call, tmp_path):
    def publish_and_read(now):
        call("publish_snapshot", now=at(now))
        document = json.loads((tmp_path / "root" / "snapshot.json").read_text())
        return document["generated_at"], document["hourly_volume_24h"]

    expected_hourly_volume = [{"hour": "2025-03-31T01:00:00Z", "count": 1}]
    assert publish_and_read("2025-04-01 01:00") == (
        "2025-04-01T01:00:00Z",
        expected_hourly_volume,
    )
    assert publish_and_read("2025-04-01 01:01") == ("2025-04-01T01:01:00Z", [])
