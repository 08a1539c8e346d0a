"""Flows that need only the latest version of each order.

This state is kept in a table rather than Spark's state store. A per-key stateful function would
send all rows for a hot key to one task, whereas these flows first reduce each batch to one row per
order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.row_changes import row_count_change
from orderflow.operators.changes import changes_since, upsert_changes
from orderflow.operators.key_filter import Reach, build_key_filter
from orderflow.operators.summary import rank_top_items
from orderflow.operators.versions import get_latest_versions
from orderflow.session import run_concurrently
from orderflow.sources.change_table import ChangeTable
from orderflow.sources.location import Location
from orderflow.sources.scratch import persisted
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import AppendTable, SnapshotTable, TotalsTable
from orderflow.streaming.flow import start_flow


def maintain_latest(
    staged: StreamSource, checkpoint: Location, latest: ChangeTable
) -> StreamingQuery:
    """Upsert the latest row for each order. An older submission never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert(
            latest,
            _read_existing_orders(latest, batch_df, batch_id),
            batch_df,
            batch_id,
        )

    return start_flow(_prune_columns(staged), checkpoint, [latest], process_batch)


def detect_changes(
    staged: StreamSource,
    checkpoint: Location,
    latest: ChangeTable,
    changes: AppendTable,
) -> StreamingQuery:
    """Append new orders and value-changing updates to ``changes`` without reading the history."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(
            _read_existing_orders(latest, batch_df, batch_id)
        ) as existing_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: changes.write(changes_since(existing_df, batch_df), batch_id),
                lambda: _upsert(latest, existing_df, batch_df, batch_id),
            )

    return start_flow(
        _prune_columns(staged), checkpoint, [latest, changes], process_batch
    )


def maintain_leaderboard(
    staged: StreamSource,
    checkpoint: Location,
    latest: ChangeTable,
    item_counts: TotalsTable,
    top_items: SnapshotTable,
) -> StreamingQuery:
    """Maintain per-item order counts and the leaderboard, even when an order's item changes."""

    def to_count_deltas(changes: DataFrame) -> DataFrame:
        return changes.select("item_name", row_count_change().alias("order_count"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert(
            latest,
            _read_existing_orders(latest, batch_df, batch_id),
            batch_df,
            batch_id,
        )
        top_items.write(
            rank_top_items(item_counts.catch_up(latest, to_count_deltas)), batch_id
        )

    return start_flow(
        _prune_columns(staged),
        checkpoint,
        [latest, item_counts, top_items],
        process_batch,
    )


def _prune_columns(staged: StreamSource) -> StreamSource:
    """Drop the widest column, which these flows do not use but Spark would otherwise read."""
    return staged.transform(lambda df: df.drop("_source_file"))


def _read_existing_orders(
    latest: ChangeTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read existing rows for the batch's orders, pruning unrelated row groups for small batches."""

    def filter_to_batch_keys(df: DataFrame) -> DataFrame:
        in_bounds = Reach.of(batch_df, "order_id", "created_time").covers(
            lit(None).cast("string")
        )
        return build_key_filter(batch_df, "order_id")(df.filter(in_bounds))

    return latest.read(before=batch_id, only=filter_to_batch_keys)


def _upsert(
    latest: ChangeTable, existing_df: DataFrame, batch_df: DataFrame, batch_id: int
) -> None:
    updates_df = get_latest_versions(batch_df).withColumn("is_updated", lit(True))
    latest.write(upsert_changes(existing_df, updates_df), batch_id)
