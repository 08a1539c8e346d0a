"""Test each streaming flow across multiple runs, including batch replays and failures."""

import itertools
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    col,
    concat,
    hour,
    inline,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from orderflow import schemas
from orderflow.functions.times import to_event_time
from orderflow.operators.history import find_interval_violations
from orderflow.operators.versions import ORDER_VERSIONING
from orderflow.sources.change_table import ChangeTable
from orderflow.sources.location import Location
from orderflow.sources.scratch import materialize
from orderflow.sources.tables import AppendTable, SnapshotTable, TotalsTable
from orderflow.streaming import windows
from orderflow.streaming.bursts import (
    append_closed_bursts,
    bucket_arrivals,
    merge_into_bursts,
    read_open_bursts,
)
from orderflow.streaming.dedup import deduplicate_values
from orderflow.streaming.flow import StaleProgressError, append_rows, start_flow
from orderflow.streaming.history import (
    append_chain_events,
    maintain_history,
    merge_batch,
)
from orderflow.streaming.latest import (
    detect_changes,
    maintain_latest,
    maintain_leaderboard,
)
from orderflow.streaming.routing import (
    quarantine_invalid,
    record_expectations,
    stage_valid,
)
from orderflow.streaming.run_log import RunLog
from tests.support import (
    at,
    failing_writes,
    delete_last_commit,
    make_df,
    make_bronze_row,
    staged,
    values,
)


class FlowHarness:
    """Run a flow against a source table, calling it as ``flow(source, checkpoint, *args)``."""

    def __init__(self, folder, schema, flow, *args):
        self.table = AppendTable(folder / "source", schema)
        self.checkpoint = folder / "checkpoint"
        self._start = lambda: flow(self.table.stream(), self.checkpoint, *args)

    def run(self, *rows):
        if rows:
            self.table.write(
                make_df(self.checkpoint.spark, rows, self.table.schema.toDDL())
            )
        query = self._start()
        query.awaitTermination()
        return query

    def run_and_replay(self, *rows):
        """Run the flow, then make Spark replay the last batch as it would after a crash."""
        query = self.run(*rows)
        delete_last_commit(self.checkpoint)
        self.run()
        return query


def make_orders_at(*times):
    return [{"order_date": at(f"2026-01-{time}")} for time in times]


def to_minute_offsets(df, *columns):
    """Collect the given columns, converting timestamps to the minutes passed to ``staged``."""
    is_time_column = {"created_time", "start_at", "end_at"}.__contains__
    return values(
        df,
        *[
            col(c).substr(15, 2).cast("int") if is_time_column(c) else c
            for c in columns
        ],
    )


def read_hourly_counts(trend):
    return values(trend.read(), hour("hour"), "order_count")


def test_rows_are_routed_exactly_once_despite_failures_and_replays(folder, tables):
    reports = []
    for flow, table, *options in (
        (quarantine_invalid, tables.quarantine),
        (stage_valid, tables.staged, [], lambda *report: reports.append(report)),
    ):
        harness = FlowHarness(
            folder / flow.__name__, schemas.LANDED_ORDERS, flow, table, *options
        )
        with failing_writes(table.name), pytest.raises(StreamingQueryException):
            harness.run(
                make_bronze_row(), make_bronze_row(), make_bronze_row(quantity=0)
            )
        harness.run_and_replay(
            make_bronze_row(quantity=7), make_bronze_row(quantity=None)
        )

    assert values(tables.staged.read(), "quantity") == [(2,), (2,), (7,)]
    assert values(tables.quarantine.read(), "rejection_reason") == [
        ("invalid_quantity",),
        ("missing_required_field",),
    ]
    assert [counts[0]["passed"] + counts[0]["failed"] for *_, counts in reports] == [
        3,
        2,
    ]


@pytest.mark.parametrize(
    "failing", [(RunLog, "wrote"), (RunLog, "checked"), (Location, "move_to")]
)
def test_batch_counts_are_logged_once_regardless_of_failure_point(folder, failing):
    def run_flow(*rows):
        log = RunLog(folder / "log", "shop")
        table = AppendTable(folder / "staged", schemas.STAGED, log.wrote)
        FlowHarness(
            folder, schemas.LANDED_ORDERS, stage_valid, table, [], log.checked
        ).run(*rows)
        return log.read()

    source = AppendTable(folder / "source", schemas.LANDED_ORDERS)
    source.write(
        make_df(
            folder.spark,
            [make_bronze_row(), make_bronze_row(quantity=0)],
            schemas.LANDED_ORDERS,
        )
    )
    with mock.patch.object(*failing, side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        run_flow()
    log_df = run_flow()
    assert values(
        log_df.filter("details.output_rows IS NOT NULL"), "details.output_rows"
    ) == [(1,)]
    counts_df = log_df.select(inline("details.expectations")).filter(
        "name = 'valid_quantity'"
    )
    assert values(counts_df, "passed", "failed") == [(1, 1)]


def test_flow_isolates_session_config_and_scratch_directories(folder):
    config_key = "spark.sql.shuffle.partitions"
    captured = {}

    def capture_batch(batch_df, _):
        captured["inside"] = batch_df.sparkSession.conf.get(config_key)
        captured["files"] = materialize(batch_df).inputFiles()

    def flow(source, checkpoint):
        instrumented_source = source.transform(
            lambda df: captured.update(session=df.sparkSession) or df
        )
        return start_flow(
            instrumented_source,
            checkpoint,
            [],
            capture_batch,
            settings={config_key: "3"},
        )

    FlowHarness(folder, schemas.STAGED, flow).run(staged())
    assert captured["session"] is not folder.spark
    assert (captured["inside"], folder.spark.conf.get(config_key)) == ("3", "8")
    assert captured["files"] and not any(
        Location(folder.spark, uri).exists() for uri in captured["files"]
    )


def test_expectations_count_replayed_batch_once(folder):
    output = AppendTable(folder / "output", schemas.LANDED_ORDERS)
    metrics = AppendTable(folder / "metrics", schemas.DAILY_EXPECTATIONS)
    harness = FlowHarness(
        folder, schemas.LANDED_ORDERS, record_expectations, output, metrics
    )
    harness.run_and_replay(make_bronze_row(), make_bronze_row(quantity=0))
    harness.run(make_bronze_row(quantity=-1))

    quantity_metrics_df = metrics.read().filter("expectation = 'valid_quantity'")
    assert values(quantity_metrics_df, "passed_records", "failed_records") == [
        (0, 1),
        (1, 1),
    ]
    assert values(output.read(), "quantity") == [(-1,), (0,), (2,)]


def test_history_flow_suppresses_resend_events_emits_reverts_and_inserts_late_versions(
    folder, tables
):
    harness = FlowHarness(
        folder, schemas.STAGED, maintain_history, tables.history, tables.events
    )
    harness.run_and_replay(staged(10), staged(10), staged(20), staged(30, quantity=5))
    harness.run_and_replay(staged(40), staged(30, quantity=1), staged(15, quantity=9))

    assert to_minute_offsets(
        tables.history.read(), "start_at", "end_at", "quantity"
    ) == [
        (10, 15, 2),
        (15, 20, 9),
        (20, 30, 2),
        (30, 40, 5),
        (40, None, 2),
    ]
    assert to_minute_offsets(tables.events.read(), "created_time") == [
        (10,),
        (15,),
        (30,),
        (40,),
    ]
    assert to_minute_offsets(
        tables.history.read_batches(1), "start_at", "change_type", "end_at"
    ) == [
        (10, "update_postimage", 15),
        (10, "update_preimage", 20),
        (15, "insert", 20),
        (30, "update_postimage", 40),
        (30, "update_preimage", None),
        (40, "insert", None),
    ]


def test_failure_between_history_and_event_writes_loses_no_events(folder, tables):
    harness = FlowHarness(
        folder, schemas.STAGED, maintain_history, tables.history, tables.events
    )
    with failing_writes("events"), pytest.raises(StreamingQueryException):
        harness.run(staged(0), staged(1, quantity=5))
    assert (tables.history.batch_ids(), tables.events.batch_ids()) == ([0], [])
    harness.run()
    assert to_minute_offsets(tables.events.read(), "created_time") == [(0,), (1,)]


def test_history_is_independent_of_arrival_order(strained_spark, tmp_path):
    """Use one order per assignment of four versions to four batches, plus one hot key."""
    history = ChangeTable(
        Location(strained_spark, str(tmp_path)),
        schemas.HISTORY,
        keys=["order_id", "start_at"],
        compact_after=2,
    )
    assignments = [
        *itertools.product(range(4), repeat=4),
        [minute * 7 % 4 for minute in range(60)],
    ]
    versions = [
        (batch_id, staged(minute, order_id=f"order {index}", quantity=minute + 1))
        for index, assignment in enumerate(assignments)
        for minute, batch_id in enumerate(assignment)
    ]
    for batch_id in range(4):
        rows = [
            row for assigned_batch_id, row in versions if assigned_batch_id == batch_id
        ]
        merge_batch(history, make_df(strained_spark, rows, schemas.STAGED), batch_id)
    merge_batch(
        history,
        make_df(strained_spark, [row for _, row in versions], schemas.STAGED),
        4,
    )

    expected = [
        (row["order_id"], row["created_time"], row["quantity"]) for _, row in versions
    ]
    assert values(history.read(), "order_id", "start_at", "quantity") == sorted(
        expected
    )
    assert values(find_interval_violations(history.read())) == []
    assert values(history.read_batches(4)) == []


def test_small_recent_batches_prune_old_partitions_and_avoid_full_rewrite(
    spark, folder
):
    def make_version(month, **overrides):
        return staged(
            created_time=f"2025-{month:02}-01T00:00:00Z", quantity=month, **overrides
        )

    def merge(batch_id, *rows):
        merge_batch(history, make_df(spark, rows, schemas.STAGED), batch_id)

    table_options = {
        "keys": ["order_id", "start_at"],
        "part": ORDER_VERSIONING.partition(),
        "compact_after": 2,
    }
    history = ChangeTable(folder, schemas.HISTORY, **table_options)
    order_ids = [f"{pow(n, 65_537, 2**61 - 1)}" for n in range(20_000)]
    merge(
        0,
        *[
            make_version(month, order_id=order_id)
            for order_id in order_ids
            for month in (1, 2)
        ],
    )
    merge(1, make_version(1), make_version(2))

    # Corrupt the old partition's files to verify that they are never read.
    old_files = Path(folder.uri).rglob("part=2025-02/**/part-*")
    original_contents = {file: file.read_bytes() for file in old_files}
    for file in original_contents:
        file.write_bytes(b"rubbish")
    merge(2, make_version(6))
    merge(3, make_version(7))
    compaction_sizes = [
        (folder / f"_compacted/changes/batch={n}").size() for n in (1, 3)
    ]
    assert original_contents and compaction_sizes[1] < compaction_sizes[0] / 20

    for file, content in original_contents.items():
        file.write_bytes(content)
    merge(4, staged(created_time="2025-01-15T00:00:00Z", quantity=15))
    order_history_df = history.read().filter("order_id = 'A'")
    assert [row[1] for row in values(order_history_df, "start_at", "quantity")] == [
        1,
        15,
        2,
        6,
        7,
    ]
    assert (
        history.read().count(),
        values(find_interval_violations(history.read())),
    ) == (40_005, [])


def test_joining_change_feed_to_history_produces_change_events(spark, folder, tables):
    history = tables.history
    events = AppendTable(folder / "chained", schemas.CHAIN_EVENTS)
    batches = [[staged(0), staged(1)], [staged(2), staged(3, quantity=5)], [staged(4)]]
    for batch_id, rows in enumerate(batches):
        merge_batch(history, make_df(spark, rows, schemas.STAGED), batch_id)
        append_chain_events(
            history.stream_inserts(), folder / "checkpoint", history, events
        ).awaitTermination()
        delete_last_commit(folder / "checkpoint")
    assert to_minute_offsets(events.read(), "start_at", "quantity") == [
        (0, 2),
        (3, 5),
        (4, 2),
    ]


def test_older_version_does_not_overwrite_newer_version(folder, tables):
    harness = FlowHarness(folder, schemas.STAGED, maintain_latest, tables.latest)
    harness.run_and_replay(staged(20, quantity=3), staged(0, order_id="B"))
    harness.run_and_replay(
        staged(10, quantity=1), staged(20, quantity=1), staged(5, order_id="B")
    )
    latest = to_minute_offsets(
        tables.latest.read(), "order_id", "created_time", "quantity"
    )
    assert latest == [("A", 20, 3), ("B", 5, 2)]


def test_change_detection_uses_only_latest_values(folder, tables):
    changes = AppendTable(folder / "changes", schemas.ORDER_CHANGES)
    harness = FlowHarness(
        folder, schemas.STAGED, detect_changes, tables.latest, changes
    )
    harness.run(staged(10), staged(20, quantity=5))
    with failing_writes("changes"), pytest.raises(StreamingQueryException):
        harness.run(staged(15, quantity=9), staged(30, quantity=5), staged(40))
    harness.run()
    assert to_minute_offsets(
        changes.read(), "created_time", "change_kind", "quantity"
    ) == [
        (10, "new", 2),
        (20, "changed", 5),
        (40, "changed", 2),
    ]


def test_leaderboard_updates_when_order_item_changes(folder, tables):
    counts = TotalsTable(folder / "counts", schemas.ITEM_COUNTS, keys=["item_name"])
    targets = (tables.latest, counts, tables.top_items)
    harness = FlowHarness(folder, schemas.STAGED, maintain_leaderboard, *targets)
    harness.run_and_replay(staged(0), staged(0, order_id="B", item_name="Lamp"))
    assert values(tables.top_items.read()) == [(1, "Kettle", 1), (2, "Lamp", 1)]
    harness.run_and_replay(staged(1, item_name="Lamp"))
    assert values(tables.top_items.read()) == [(1, "Lamp", 2)]


def test_deduplication_matches_spark_builtin_and_drops_reverts(folder):
    def deduplicate_with_builtin(source, checkpoint, output):
        def drop_duplicates(df):
            timestamped_df = df.withColumn("time", to_event_time("order_date"))
            return timestamped_df.withWatermark(
                "time", "2 hours"
            ).dropDuplicatesWithinWatermark(output.schema.names)

        return append_rows(source.transform(drop_duplicates), checkpoint, output)

    custom_output, builtin_output = (
        AppendTable(folder / name, schemas.ORDER_VALUES) for name in ("ours", "sparks")
    )
    state_table = SnapshotTable(folder / "remembered", schemas.ORDER_VALUES)
    custom_harness = FlowHarness(
        folder / "a", schemas.STAGED, deduplicate_values, state_table, custom_output
    )
    builtin_harness = FlowHarness(
        folder / "b", schemas.STAGED, deduplicate_with_builtin, builtin_output
    )
    noon = at("2025-03-01 12:00")
    just_after_watermark = at("2025-03-01 10:00:01")
    for rows in (
        [staged(0), staged(1, quantity=5)],
        [staged(2), staged(3, quantity=6, order_date=noon)],
        [staged(4, quantity=7), staged(5, quantity=8, order_date=just_after_watermark)],
    ):
        custom_harness.run_and_replay(*rows)
        builtin_harness.run(*rows)

    assert values(custom_output.read(), "quantity") == [(2,), (5,), (6,), (8,)]
    assert values(custom_output.read()) == values(builtin_output.read())
    assert values(state_table.read(), "quantity") == [(6,), (8,)]


def test_deduplication_preserves_watermark_when_state_is_empty(folder):
    output = AppendTable(folder / "output", schemas.ORDER_VALUES)
    state_table = SnapshotTable(folder / "remembered", schemas.ORDER_VALUES)
    harness = FlowHarness(
        folder, schemas.STAGED, deduplicate_values, state_table, output, timedelta(0)
    )
    harness.run(staged(0))
    harness.run(staged(1))
    assert (output.read().count(), state_table.read().count()) == (1, 0)


def test_hourly_windows_are_appended_after_closing(folder, tables):
    harness = FlowHarness(
        folder, schemas.EVENTS, windows.append_closed_periods, tables.hourly, "hour"
    )
    harness.run_and_replay(*make_orders_at("01 00:10", "01 01:10", "01 04:30"))
    assert read_hourly_counts(tables.hourly) == [(0, 1), (1, 1)]

    late_orders = make_orders_at("01 00:20", "01 00:21")
    query = harness.run_and_replay(
        *late_orders, *make_orders_at("01 02:40", "01 03:40", "01 04:59", "01 09:00")
    )
    assert read_hourly_counts(tables.hourly) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 2)]
    assert windows.count_periods_with_late_events(query) == 1


def test_event_behind_watermark_is_counted_while_daily_window_is_open(folder, tables):
    harness = FlowHarness(
        folder, schemas.EVENTS, windows.append_closed_periods, tables.daily, "day"
    )
    harness.run(*make_orders_at("01 20:00"))
    harness.run(*make_orders_at("01 05:00"))
    assert values(tables.daily.read()) == []
    harness.run(*make_orders_at("02 02:00"))
    assert values(tables.daily.read()) == [(at("2026-01-01").date(), 2)]


def test_upserts_include_open_hourly_windows_in_trend(folder):
    trend = SnapshotTable(folder / "trend", schemas.HOURLY_TREND)
    harness = FlowHarness(folder, schemas.EVENTS, windows.upsert_periods, trend, "hour")
    harness.run_and_replay(*make_orders_at("01 00:10", "01 04:30"))
    assert read_hourly_counts(trend) == [(0, 1), (4, 1)]
    harness.run_and_replay(*make_orders_at("01 00:20", "01 02:40", "01 04:10"))
    assert read_hourly_counts(trend) == [(0, 1), (2, 1), (4, 2)]


def test_open_rejection_windows_resume_after_restart(folder):
    def make_rejection(time):
        return {"rejection_reason": "invalid_amount", "rejected_at": at(time)}

    counts = SnapshotTable(folder / "windows", schemas.REJECTION_WINDOWS)
    harness = FlowHarness(
        folder, schemas.QUARANTINE, windows.upsert_rolling_rejections, counts
    )
    harness.run_and_replay(make_rejection("2025-03-02 00:00"))
    harness.run_and_replay(make_rejection("2025-03-02 05:59"))
    window_counts = [count for _, _, count in values(counts.read())]
    assert window_counts == [1] * 5 + [2] * 19 + [1] * 5
    harness.run(
        make_rejection("2025-02-01 00:30"), {"rejection_reason": "invalid_amount"}
    )
    assert [count for _, _, count in values(counts.read())] == [1] * 24 + window_counts


def test_open_burst_resumes_after_restart(folder):
    def make_inbound_files(*times):
        arrivals = [at(f"2025-03-01 {time}") for time in times]
        return [
            {"file_path": f"web/{t}", "landed_at": t, "content": "é"} for t in arrivals
        ]

    bursts = AppendTable(folder / "bursts", schemas.ARRIVAL_BURSTS)
    harness = FlowHarness(folder, schemas.INBOUND_FILES, append_closed_bursts, bursts)
    harness.run_and_replay(*make_inbound_files("10:00:00"))
    harness.run_and_replay(*make_inbound_files("10:01:05", "10:02:11", "15:00:00"))

    assert values(bursts.read(), "file_count", "total_bytes") == [(1, 2), (2, 4)]
    open_bursts_df = read_open_bursts(harness.checkpoint)
    assert values(open_bursts_df, "folder", "first_landed_at") == [
        ("web", at("2025-03-01 15:00"))
    ]


def test_single_producer_files_are_distributed_across_partitions(strained_spark):
    arrival_seconds_with_gap = col("id") * 60 + (col("id") >= 1_000).cast("int") * 6
    files_df = strained_spark.range(6_000).select(
        concat(lit("web/"), "id").alias("file_path"),
        timestamp_seconds(arrival_seconds_with_gap)
        .cast("timestamp_ntz")
        .alias("landed_at"),
        lit("{}").alias("content"),
    )
    buckets_df = bucket_arrivals(files_df)
    assert buckets_df.select(spark_partition_id()).distinct().count() == 5
    assert values(merge_into_bursts(buckets_df), "file_count") == [(1_000,), (5_000,)]


@pytest.mark.parametrize("replaced", ["source", "target", "checkpoint"])
def test_flow_raises_when_checkpoint_does_not_match_tables(folder, replaced):
    harness = FlowHarness(
        folder,
        schemas.STAGED,
        append_rows,
        AppendTable(folder / "target", schemas.STAGED),
    )
    harness.run(staged())
    (folder / replaced).move_to(folder / "former")
    with pytest.raises(StaleProgressError, match="full refresh"):
        harness.run(staged())
