"""Sessionize each producer's file arrivals into bursts separated by an inactivity gap.

A session window would merge all of a producer's sessions in one task. Instead, files are
pre-aggregated in parallel by producer and time bucket, and only the buckets are merged into bursts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, octet_length, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from orderflow import schemas
from orderflow.functions.measures import producer_folder
from orderflow.functions.times import day_of, to_event_time
from orderflow.operators.timeline import Timeline, max_before, sum_before
from orderflow.operators.trends import WATERMARK_DELAY
from orderflow.session import run_concurrently
from orderflow.sources.location import Location
from orderflow.sources.scratch import materialize_with_metric
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import AppendTable, SnapshotTable
from orderflow.streaming.flow import start_flow

#: How long a landing folder must be inactive before a run is triggered.
SESSION_GAP = timedelta(seconds=65)


def append_closed_bursts(
    files: StreamSource, checkpoint: Location, bursts: AppendTable
) -> StreamingQuery:
    """Append each burst once the latest arrival is ``WATERMARK_DELAY`` past its session gap.

    A file that arrives after its burst has closed starts a separate burst instead of being dropped.
    """
    state_table = _get_open_bursts_table(checkpoint)

    def update_bursts(batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = bucket_arrivals(batch_df).unionByName(
            state_table.read(before=batch_id)
        )
        cutoff_expr = F.max("last_landed_at") - lit(WATERMARK_DELAY + SESSION_GAP)
        bursts_df, cutoff = materialize_with_metric(
            merge_into_bursts(intervals_df), cutoff_expr.cast("string")
        )
        is_closed = col("last_landed_at") <= lit(cutoff).cast("timestamp_ntz")
        run_concurrently(
            batch_df.sparkSession,
            lambda: bursts.write(bursts_df.filter(is_closed), batch_id),
            lambda: state_table.write(bursts_df.filter(~is_closed), batch_id),
        )

    return start_flow(files, checkpoint, [bursts], update_bursts)


def read_open_bursts(checkpoint: Location) -> DataFrame:
    """Read the bursts that ``append_closed_bursts`` has not closed yet."""
    return _get_open_bursts_table(checkpoint).read()


def bucket_arrivals(files: DataFrame) -> DataFrame:
    """Aggregate files by folder and ``SESSION_GAP``-wide time bucket, which cannot span two bursts."""
    time_bucket = floor(
        unix_seconds(to_event_time("landed_at")) / SESSION_GAP.total_seconds()
    )
    arrivals_df = files.select(
        producer_folder("file_path").alias("folder"),
        time_bucket.alias("cell"),
        col("landed_at").alias("first_landed_at"),
        col("landed_at").alias("last_landed_at"),
        lit(1).alias("file_count"),
        octet_length("content").alias("total_bytes"),
    )
    return arrivals_df.groupBy("folder", "cell").agg(*_burst_aggregates()).drop("cell")


def merge_into_bursts(intervals_df: DataFrame) -> DataFrame:
    """Merge each folder's time buckets or bursts that are at most ``SESSION_GAP`` apart."""
    start_time = col("first_landed_at")
    is_start = coalesce(
        start_time > col("busy_until") + lit(SESSION_GAP), lit(True)
    ).cast("int")
    sessionized_df = (
        Timeline.split(
            intervals_df, ["folder"], ["first_landed_at"], slice_by=day_of(start_time)
        )
        .collapse(*_burst_aggregates()[1:])
        .scan(busy_until=max_before("last_landed_at"))
        .scan(earlier_starts=sum_before(is_start))
        .rows.withColumn("burst", col("earlier_starts") + is_start)
    )
    return (
        sessionized_df.groupBy("folder", "burst")
        .agg(*_burst_aggregates())
        .drop("burst")
    )


def _burst_aggregates() -> list[Column]:
    return [
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.sum("file_count").alias("file_count"),
        F.sum("total_bytes").alias("total_bytes"),
    ]


def _get_open_bursts_table(checkpoint: Location) -> SnapshotTable:
    return SnapshotTable(checkpoint / "open_bursts", schemas.ARRIVAL_BURSTS)
