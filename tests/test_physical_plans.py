"""Tests for the Spark physical plan properties required to run at scale."""

import contextlib
import io
import re

import pytest

from orderflow import schemas
from orderflow.operators.key_filter import build_key_filter
from orderflow.operators.versions import detect_change_events
from orderflow.plans.catalog import PLANS
from orderflow.sources.archive import read_bronze
from orderflow.sources.landing import create_landing_folder_feed
from orderflow.sources.location import Location
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.flow import start_flow
from orderflow.streaming.history import merge_batch, build_pruning_filter
from tests.support import write_landing_file, make_df, make_json_line, staged


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name, mode="simple": get_query_plan(
        PLANS[name](spark, awkward_dir), mode
    )


def test_validation_versioning_and_events_share_one_shuffle(spark, awkward_dir):
    plan_text = get_query_plan(detect_change_events(read_bronze(spark, awkward_dir)))
    assert count_shuffles(plan_text) == 1
    assert "_source_file" not in plan_text
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "current_orders",
        "scd2_collapsed_history",
        "field_change_log",
        "revert_events",
        "out_of_order_versions",
        "history_integrity_audit",
        "point_in_time_lookups",
        "order_book_diff",
    ],
)
def test_unskewed_orders_need_one_shuffle_and_no_join(plan, name):
    plan_text = plan(name)
    assert count_shuffles(plan_text) == 1
    assert "Join" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "rejection_rates",
        "point_in_time_lookups",
        "rolling_24h_series",
        "daily_order_book",
    ],
)
def test_avoids_cartesian_nested_loop_and_broadcast_joins(
    strained_spark, awkward_dir, name
):
    plan_text = get_query_plan(PLANS[name](strained_spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "field_change_log",
        "rejection_recovery",
        "history_integrity_audit",
        "point_in_time_lookups",
        "redelivered_files",
        "snapshot_consistency_audit",
    ],
)
def test_hot_key_windows_are_partitioned_by_slice(strained_spark, awkward_dir, name):
    assert re.search(
        r"Window .*_slice", get_query_plan(PLANS[name](strained_spark, awkward_dir))
    )


def test_top_items_uses_partial_window_group_limit_and_top_k(plan):
    plan_text = plan("top_items_by_quantity")
    assert re.search(r"WindowGroupLimit .* 1, Partial", plan_text)
    assert "TakeOrderedAndProject(limit=5" in plan_text


def test_recent_flow_progress_uses_partial_window_group_limit(plan):
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan("recent_flow_progress"))


def test_scans_use_predicate_pushdown_and_nested_column_pruning(plan):
    assert "LessThanOrEqual(start_at,2025-02-15" in plan(
        "order_book_as_of", "formatted"
    )
    plan_text = plan("logged_expectation_rates", "formatted")
    assert "EqualTo(event_type,flow_progress)" in plan_text
    assert "message" not in plan_text and "details:struct<expectations" in plan_text


def test_stored_history_is_filtered_by_key_before_shuffle(strained_spark, tmp_path):
    history = Warehouse(Location(strained_spark, str(tmp_path))).history
    for batch_id in range(2):
        batch_df = make_df(strained_spark, [staged(batch_id)], schemas.STAGED)
        merge_batch(history, batch_df, batch_id)

    plan_text = get_query_plan(
        history.read(only=build_key_filter(batch_df, "order_id"))
    )
    shuffle_subplans = re.split(r"Exchange hashpartitioning\(order_id", plan_text)[1:]
    assert len(shuffle_subplans) == 2
    assert all(
        re.search("BroadcastHashJoin .* LeftSemi", subplan)
        for subplan in shuffle_subplans
    )


def test_future_order_replay_filters_history_to_released_orders(
    strained_spark, awkward_dir
):
    plan_text = get_query_plan(
        PLANS["future_order_replay"](strained_spark, awkward_dir)
    )
    shuffle_subplans = re.split(
        r"Exchange hashpartitioning\(order_id#\d+, start_at", plan_text
    )[1:]
    fragments_above_scans = [
        subplan.partition("FileScan")[0] for subplan in shuffle_subplans
    ]
    assert len(fragments_above_scans) == 2
    assert all(
        re.search("BroadcastHashJoin .* LeftSemi", fragment)
        for fragment in fragments_above_scans
    )


def test_sparse_late_rows_scan_old_partitions_for_their_keys_only(spark, tables):
    merge_batch(tables.history, make_df(spark, [staged()], schemas.STAGED), 0)
    late_row = staged(order_id="!late", created_time="2024-01-01T00:00:00Z")
    batch_df = make_df(
        spark,
        [late_row, *[staged(order_id=str(n)) for n in range(300)]],
        schemas.STAGED,
    )

    plan_text = get_query_plan(
        tables.history.read(only=build_pruning_filter(batch_df, "created_time")),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*part#\d+ >= 2024-01", plan_text)
    assert re.search(
        r"PushedFilters: .*In\(order_id, \[!late.*OrEqual\(end_at,2025-03-01", plan_text
    )


def test_line_numbering_requires_no_shuffle(spark, tmp_path):
    inbound = write_landing_file(
        tmp_path / "inbound" / "1.json", [make_json_line()] * 3
    ).parent
    feed = create_landing_folder_feed(spark, str(inbound), None)
    plans = []
    checkpoint = Location(spark, f"{tmp_path}/checkpoint")
    start_flow(
        feed.source,
        checkpoint,
        [],
        lambda batch_df, _: plans.append(get_query_plan(feed.to_lines(batch_df))),
    ).awaitTermination()
    assert [count_shuffles(plan_text) for plan_text in plans] == [0]
