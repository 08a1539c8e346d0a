"""Merge staged orders into the SCD Type 2 history and emit change events."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import parse_iso
from orderflow.operators.changes import derive_change_events
from orderflow.operators.history import merge_changes, merge_versions
from orderflow.operators.key_filter import Reach, build_key_filter
from orderflow.operators.versions import (
    ISO_TEXT,
    ORDER_VERSIONING,
    VersioningSpec,
    select_change_events,
)
from orderflow.sources.change_table import PARTITION_COLUMN, ChangeTable
from orderflow.sources.location import Location
from orderflow.sources.scratch import persisted
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import AppendTable
from orderflow.streaming.flow import start_flow


def merge_batch(
    history: ChangeTable,
    staged: DataFrame,
    batch_id: int,
    versioning: VersioningSpec = ORDER_VERSIONING,
) -> None:
    """Merge staged rows into the history as one batch, skipping it if already committed.

    Only history rows that pass ``build_pruning_filter`` are read, and that scan is not shuffled.
    Intervals for the batch's keys are recomputed from their earliest new version onward, and only
    changed rows are written. Existing intervals must be valid, so run an imported history through
    ``repair_intervals`` before seeding the table with it.
    """

    def merge_and_write(affected_df: DataFrame) -> None:
        history.write(
            merge_changes(merge_versions(affected_df, staged, versioning)), batch_id
        )

    if history.has_batch(batch_id):
        return
    if not history.batch_ids(before=batch_id):
        # The first batch is usually the largest and gets a better plan if Spark sees an empty history.
        merge_and_write(history.read(before=batch_id))
        return
    time_bounds = {
        "batch_time": parse_iso(versioning.sequence),
        "row_end": parse_iso("end_at"),
    }
    key_filter = build_key_filter(
        staged,
        *versioning.keys,
        **(time_bounds if versioning.sequence_type == ISO_TEXT else {})
    )
    pruning_filter = build_pruning_filter(staged, versioning.sequence, versioning)
    with persisted(
        history.read(batch_id, lambda df: key_filter(pruning_filter(df)))
    ) as affected_df:
        merge_and_write(affected_df)


def build_pruning_filter(
    batch_df: DataFrame, time_col: str, versioning: VersioningSpec = ORDER_VERSIONING
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that prunes the partitions and row groups ``batch_df`` cannot affect."""
    bounds = Reach.of(batch_df, versioning.keys[0], time_col)
    is_recent_partition = col(PARTITION_COLUMN) >= versioning.period_of(bounds.earliest)
    return lambda df: df.filter(is_recent_partition & bounds.covers(col("end_at")))


def maintain_history(
    staged: StreamSource,
    checkpoint: Location,
    history: ChangeTable,
    events: AppendTable | None = None,
) -> StreamingQuery:
    """Merge staged rows into ``history`` and append the resulting change events to ``events``.

    Each version is compared once, against its predecessor at merge time. A late-arriving version
    does not cause its successor to be re-evaluated, so published events are never retracted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(history, batch_df, batch_id)
        if events:
            # Read back the committed batch: re-merging a replayed batch would find no new versions.
            events.write(
                select_change_events(history.read_batches(batch_id), "start_at"),
                batch_id,
            )

    return start_flow(
        staged, checkpoint, [history, events] if events else [history], process_batch
    )


def append_chain_events(
    versions: StreamSource,
    checkpoint: Location,
    history: ChangeTable,
    events: AppendTable,
) -> StreamingQuery:
    """Append change events for new ``versions`` of a history maintained by another flow.

    A stream-static join matches each version to the row whose ``end_at`` equals its ``start_at``.
    The history is first filtered to the orders in each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pruning_filter = build_pruning_filter(batch_df, "start_at")
        key_filter = build_key_filter(batch_df, "order_id")
        history_df = history.read(only=lambda df: key_filter(pruning_filter(df)))
        events.write(derive_change_events(batch_df, history_df), batch_id)

    return start_flow(versions, checkpoint, [events], process_batch)
