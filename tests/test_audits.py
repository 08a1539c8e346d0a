"""Test the feed and job audits on small inputs with hand-computed expected results."""

from datetime import timedelta

import pytest

from orderflow.plans.catalog import PLANS
from tests.support import at, make_bronze_row, values, write_archive


@pytest.fixture
def audit(spark, tmp_path):
    return lambda name, **tables: values(
        PLANS[name](spark, write_archive(tmp_path, **tables))
    )


def make_submitted_order(hour, day, **overrides):
    """Build a bronze row submitted at ``hour`` on 1 March and ingested on a later ``day``."""
    timestamps = {
        "created_time": f"2025-03-01T{hour}:00:00Z",
        "_ingest_ts": at(f"2025-03-{day}"),
    }
    return make_bronze_row(**timestamps, **overrides)


def make_log_events(*entries):
    """Build log events from (run_id, offset_seconds, event_type, dataset, details) tuples."""
    return [
        {
            "event_id": event_id,
            "logged_at": at("2025-03-01")
            + timedelta(hours=run_id, seconds=offset_seconds),
            "deployment": "shop",
            "run_id": run_id,
            "event_type": event_type,
            "severity": "INFO",
            "dataset": dataset,
            "details": details,
        }
        for event_id, (
            run_id,
            offset_seconds,
            event_type,
            dataset,
            details,
        ) in enumerate(entries)
    ]


def test_late_versions_cause_missing_and_surplus_events(audit):
    hidden_revert = [
        make_submitted_order(10, "02"),
        make_submitted_order(12, "02"),
        make_submitted_order(11, 25, quantity=5),
    ]
    early_change = [
        make_submitted_order(10, "02"),
        make_submitted_order(12, "02", quantity=4),
        make_submitted_order(11, 25, quantity=4),
    ]
    rows = hidden_revert + [row | {"order_id": "B"} for row in early_change]
    assert audit("event_feed_drift", bronze_orders=rows) == [
        ("A", "2025-03-01T12:00:00Z", "missing", 25.0),
        ("B", "2025-03-01T12:00:00Z", "surplus", 50.0),
    ]


def test_version_chain_emits_reverts_and_ignores_resends_across_runs(audit):
    rows = [
        make_submitted_order(10, "02"),
        make_submitted_order(11, 12, quantity=5),
        make_submitted_order(12, 22),
        make_submitted_order(13, 22),
    ]
    events = audit("version_chain_events_stream", bronze_orders=rows)
    assert [(prior and prior[11:13], rest[2]) for _, _, prior, *rest in events] == [
        (None, 2),
        ("10", 5),
        ("11", 2),
    ]


def test_conflicting_versions_keep_first_ingested_and_ignore_duplicates(audit):
    conflicting_rows = [
        make_submitted_order(10, day, quantity=quantity)
        for day, quantity in [(12, 4), (13, 2), (14, 2), (14, 8)]
    ]
    assert audit(
        "contested_versions",
        bronze_orders=conflicting_rows + [make_submitted_order(11, "02")] * 2,
    ) == [("A", "2025-03-01T10:00:00Z", 4, 3, 50.0, 25.0, 100.0)]


def test_ingest_gap_of_at_least_two_hours_is_an_outage(audit):
    rows = [
        make_submitted_order(10, f"02 {time}")
        for time in ("00:00", "01:59", "03:59", "03:59", "04:00")
    ]
    assert audit("ingest_outages", bronze_orders=rows) == [
        (at("2025-03-02 01:59"), at("2025-03-02 03:59"), 120.0, 2)
    ]


def test_rejection_recovery_requires_valid_row_ingested_later(audit):
    rejected = [
        make_submitted_order(10, "02"),
        make_submitted_order(10, "04"),
        make_submitted_order(10, "02", order_id="lost"),
    ]
    rows = [row | {"quantity": 0} for row in rejected] + [
        make_submitted_order(11, "03"),
        make_submitted_order(12, "04"),
    ]
    report = audit("rejection_recovery", bronze_orders=rows)
    assert report == [("invalid_quantity", 3, 1, 86_400, 1)]


def test_layer_reconciliation_accounts_for_every_ingested_row(audit):
    first_day_rows = [
        make_submitted_order(10, "02"),
        make_submitted_order(10, "02"),
        make_submitted_order(11, "02"),
        make_submitted_order(12, "02", quantity=0),
    ]
    daily_counts = audit(
        "layer_reconciliation",
        bronze_orders=[*first_day_rows, make_submitted_order(13, "03", quantity=5)],
    )
    assert [counts for _, *counts in daily_counts] == [
        [4, 1, 1, 1, 1, 0],
        [1, 0, 0, 0, 0, 1],
    ]


def test_redelivered_files_reference_original_and_exclude_empty_files(audit):
    uploads = [("c", 1, "x"), ("a", 2, "x"), ("b", 2, "x")]
    uploads += [("d", 1, ""), ("e", 2, ""), ("f", 3, "y")]
    files = [
        {
            "file_path": path,
            "landed_at": at(f"2025-03-01 00:0{minute}"),
            "content": content,
        }
        for path, minute, content in uploads
    ]
    assert audit("redelivered_files", inbound_files=files) == [
        ("a", "c", 1, 60),
        ("b", "c", 2, 60),
    ]


def test_flow_durations_measure_only_completed_flows(audit):
    runs = [(1, 10, "COMPLETED"), (2, 30, "COMPLETED"), (3, 500, "FAILED")]
    entries = [
        (run_id, offset_seconds, "flow_progress", "staged", {"state": state})
        for run_id, duration, final_state in runs
        for offset_seconds, state in ((0, "RUNNING"), (duration, final_state))
    ]
    assert audit("flow_durations", run_events=make_log_events(*entries)) == [
        ("staged", 3, 1, 20, 30)
    ]


def test_empty_flow_is_flagged_only_in_completed_run_with_input(audit):
    runs = [(1, 7, "COMPLETED"), (2, 0, "COMPLETED"), (3, 7, "FAILED")]
    entries = [
        entry
        for run_id, row_count, state in runs
        for entry in (
            (run_id, 0, "flow_definition", "staged", {"inputs": ["bronze", "bronze"]}),
            (run_id, 1, "flow_progress", "bronze", {"output_rows": row_count}),
            (run_id, 2, "flow_progress", "staged", {"output_rows": 0}),
            (run_id, 3, "run_progress", None, {"state": state}),
        )
    ]
    assert audit("silent_empty_flows", run_events=make_log_events(*entries)) == [
        ("shop", 1, "staged", 7)
    ]
