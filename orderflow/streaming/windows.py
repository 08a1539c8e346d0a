"""Windowed aggregations. Trend queries keep open windows and the watermark in Spark's state."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import from_event_time, to_event_time
from orderflow.operators.trends import (
    GRAINS,
    WATERMARK_DELAY,
    period_of,
    compute_rolling_rejections,
)
from orderflow.sources.location import Location
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import AppendTable, SnapshotTable, Table
from orderflow.streaming.flow import start_flow

# Use few state partitions: partial aggregation before the shuffle keeps state small, and each
# partition costs one file commit per batch.
_CORES_PER_STATE_PARTITION = 8


def append_closed_periods(
    events: StreamSource,
    checkpoint: Location,
    trend: AppendTable,
    grain: str,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each hourly or daily event count once, when the watermark passes the window's end."""
    counts = events.transform(lambda df: _count_events_by_period(df, grain, delay))
    return _start(counts, checkpoint, trend)


def upsert_periods(
    events: StreamSource,
    checkpoint: Location,
    trend: SnapshotTable,
    grain: str,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Upsert event counts, including open windows, so ``trend`` is current after every run."""
    counts = events.transform(lambda df: _count_events_by_period(df, grain, delay))
    return _start(counts, checkpoint, trend, upsert_by=[grain])


def count_periods_with_late_events(trend_query: StreamingQuery) -> int:
    """Count the closed windows for which a finished trend query dropped late events."""
    operators = (
        op for progress in trend_query.recentProgress for op in progress.stateOperators
    )
    return sum(op.numRowsDroppedByWatermark for op in operators)


def upsert_rolling_rejections(
    rejected: StreamSource, checkpoint: Location, windows: SnapshotTable
) -> StreamingQuery:
    """Maintain rejection counts per reason over 24-hour sliding windows that start on the hour.

    Counts are additive, so the table is the only state and late rows are always counted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = compute_rolling_rejections(batch_df).unionByName(
            windows.read(before=batch_id)
        )
        total = F.sum("rejection_count").alias("rejection_count")
        windows.write(
            counts_df.groupBy("window_start", "rejection_reason").agg(total), batch_id
        )

    return start_flow(rejected, checkpoint, [windows], process_batch)


def _count_events_by_period(
    events: DataFrame, grain: str, delay: timedelta
) -> DataFrame:
    return (
        _with_watermark(events, "order_date", delay)
        .groupBy(window("event_time", _format_interval(GRAINS[grain])))
        .agg(count("*").alias("order_count"))
        .select(period_of(from_event_time("window.start"), grain), "order_count")
    )


def _with_watermark(
    df: DataFrame, time_col: str, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    event_time_df = df.withColumn("event_time", to_event_time(time_col))
    return event_time_df.withWatermark("event_time", _format_interval(delay))


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(seconds=1)} seconds"


def _start(
    aggregates: StreamSource,
    checkpoint: Location,
    target: Table,
    upsert_by: Sequence[str] = (),
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if target.has_batch(batch_id):
            # State only advances when a batch is computed, so a replayed one must still be run.
            batch_df.write.format("noop").mode("append").save()
        elif upsert_by:
            target.upsert(batch_df, upsert_by, batch_id)
        else:
            target.write(batch_df, batch_id)

    num_cores = checkpoint.spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(2, num_cores // _CORES_PER_STATE_PARTITION)
        )
    }
    output_mode = "update" if upsert_by else "append"
    return start_flow(
        aggregates, checkpoint, [target], process_batch, output_mode, settings
    )
