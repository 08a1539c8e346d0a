"""Plans for detecting change events and auditing order amendments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderflow import schemas
from orderflow.operators import changes
from orderflow.operators.versions import build_order_versions
from orderflow.plans.common import (
    collect_output_by_run,
    read_events,
    replay_staged,
    overwrite_and_read_table,
)
from orderflow.plans.period import RUN_STARTS
from orderflow.sources.archive import read_bronze, read_table
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.tables import AppendTable, SnapshotTable
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.dedup import deduplicate_values
from orderflow.streaming.history import append_chain_events, maintain_history
from orderflow.streaming.latest import detect_changes


def version_events(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Recompute and store the change events, placing late versions in ``created_time`` order."""
    return overwrite_and_read_table(
        read_events(spark, data_dir), root, "rebuilt_events"
    )


def version_events_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Append an event for each newly stored version that changes its order's values."""
    return _run_event_stream(spark, data_dir, run_starts).events.read()


def event_feed_drift(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Return the events that a full refresh would add to or remove from the streamed feed."""
    warehouse = _run_event_stream(spark, data_dir, run_starts)
    return changes.feed_drift(warehouse.history.read(), warehouse.events.read())


def stateful_change_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Detect new and changed orders in the stream, keeping only their latest values as state."""
    warehouse = Warehouse.at(spark)
    output = AppendTable(warehouse.root / "order_changes", schemas.ORDER_CHANGES)
    return collect_output_by_run(
        replay_staged(spark, data_dir, run_starts),
        lambda staged: detect_changes(
            staged, warehouse.checkpoint("changes"), warehouse.latest, output
        ),
        output,
    ).select("order_id", "created_time", "change_kind", "run_no", *schemas.VALUE_FIELDS)


def value_dedup_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Deduplicate the stream on order values within the watermark; this drops reverts."""
    folder = create_scratch_folder(spark, "dedup")
    state_table = SnapshotTable(folder / "remembered", schemas.ORDER_VALUES)
    output = AppendTable(folder / "distinct_values", schemas.ORDER_VALUES)
    return collect_output_by_run(
        replay_staged(spark, data_dir, run_starts),
        lambda staged: deduplicate_values(
            staged, folder / "checkpoint", state_table, output
        ),
        output,
    )


def version_chain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive change events from the archived history, matching each start to the previous end."""
    history = read_table(spark, data_dir, "order_history")
    return changes.derive_change_events(history, history)


def version_chain_events_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Derive events from the inserts in a live history's change feed, joined to that history."""
    warehouse = Warehouse.at(spark)
    history = warehouse.history
    events = AppendTable(warehouse.root / "chain_events", schemas.CHAIN_EVENTS)
    for _, staged in replay_staged(spark, data_dir, run_starts):
        maintain_history(
            staged, warehouse.checkpoint("history"), history
        ).awaitTermination()
        append_chain_events(
            history.stream_inserts(),
            warehouse.checkpoint("chain_events"),
            history,
            events,
        ).awaitTermination()
    return events.read()


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the fields each amendment changed, with old and new values."""
    return changes.field_changes(build_order_versions(read_bronze(spark, data_dir)))


def revert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amendments that restore earlier values, which a merge keyed on the values would lose."""
    return changes.reverts(build_order_versions(read_bronze(spark, data_dir)))


def resubmissions_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per customer, the resends that add history rows without changing any values."""
    return changes.resends_by_customer(
        build_order_versions(read_bronze(spark, data_dir))
    )


def out_of_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions ingested after a newer one, where streamed and rebuilt events may differ."""
    return changes.overtaken_versions(
        build_order_versions(read_bronze(spark, data_dir))
    )


def contested_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions submitted with conflicting values, of which the history keeps only one set."""
    return changes.contested_versions(read_bronze(spark, data_dir))


def _run_event_stream(
    spark: SparkSession, data_dir: str, run_starts: Sequence[datetime]
) -> Warehouse:
    warehouse = Warehouse.at(spark)
    for _, staged in replay_staged(spark, data_dir, run_starts):
        maintain_history(
            staged, warehouse.checkpoint("history"), warehouse.history, warehouse.events
        ).awaitTermination()
    return warehouse
