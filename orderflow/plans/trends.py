"""Streaming and exact hourly and daily trends, and analysis of data dropped by the watermark."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from orderflow import schemas
from orderflow.functions.times import HOUR, timestamp_literal
from orderflow.models.forecast import forecast_hours
from orderflow.operators import rules, trends
from orderflow.operators.versions import detect_change_events, build_order_versions
from orderflow.plans.common import read_events, overwrite_and_read_table
from orderflow.plans.period import PERIOD_END, PERIOD_START, RUN_STARTS
from orderflow.sources.archive import read_bronze
from orderflow.sources.change_table import ChangeTable
from orderflow.sources.replay import replay
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import SnapshotTable
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.windows import append_closed_periods, upsert_periods

CANDIDATE_DELAYS_IN_HOURS = (0, 1, 2, 6, 24, 72, 168)
FORECAST_START = datetime(2025, 3, 25)


def hourly_trend_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Count streaming change events per hour, appending each window once it closes."""
    tables = Warehouse.at(spark)
    checkpoint = tables.checkpoint("hourly")
    for _, event_stream in _replay_events(spark, data_dir, run_starts):
        append_closed_periods(
            event_stream, checkpoint, tables.hourly, "hour"
        ).awaitTermination()
    return tables.hourly.read()


def daily_trend_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Count streaming change events per day, appending each window once it closes."""
    tables = Warehouse.at(spark)
    checkpoint = tables.checkpoint("daily")
    for _, event_stream in _replay_events(spark, data_dir, run_starts):
        append_closed_periods(
            event_stream, checkpoint, tables.daily, "day"
        ).awaitTermination()
    return tables.daily.read()


def hourly_trend_upsert_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Keep the hourly trend current by upserting open windows on every run."""
    folder = create_scratch_folder(spark, "trend")
    hourly_table = SnapshotTable(folder / "hourly", schemas.HOURLY_TREND)
    for _, event_stream in _replay_events(spark, data_dir, run_starts):
        upsert_periods(
            event_stream, folder / "checkpoint", hourly_table, "hour"
        ).awaitTermination()
    return hourly_table.read()


def hourly_trend_last_24h(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = PERIOD_END,
    root: str | None = None,
) -> DataFrame:
    """Write all closed hourly windows, then write and return the dashboard's last 24 hours."""
    closed_hours_df = trends.compute_closed_trend(read_events(spark, data_dir), "hour")
    hourly_df = overwrite_and_read_table(closed_hours_df, root, "rebuilt_hourly")
    return overwrite_and_read_table(
        trends.filter_recent_hours(hourly_df, now), root, "hourly_24h"
    )


def exact_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complete hourly and daily trends, including late events and open windows."""
    return trends.compute_exact_trends(
        build_order_versions(read_bronze(spark, data_dir))
    )


def daily_trend_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = RUN_STARTS[-1],
    root: str | None = None,
) -> DataFrame:
    """Write the daily trend as of ``cut``, then restate the days changed by late-arriving data."""
    folder = Warehouse.at(spark, root).root / "restated_daily"
    daily_table = ChangeTable(folder, schemas.DAILY_TREND, keys=["day"])
    daily_table.seed(trends.compute_trend(_events_as_of(spark, data_dir, cut), "day"))
    recomputed_df = trends.compute_trend(read_events(spark, data_dir), "day")
    batch_id = daily_table.next_batch_id()
    daily_table.write(
        trends.compute_restatements(daily_table.read(), recomputed_df, "day"), batch_id
    )
    return trends.get_restated_counts(daily_table.read_batches(batch_id), "day")


def late_event_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's change events that the watermark drops from the hourly and daily trends."""
    return trends.compute_late_event_losses(read_events(spark, data_dir))


def watermark_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: Sequence[int] = CANDIDATE_DELAYS_IN_HOURS,
) -> DataFrame:
    """Compare watermark delays by the events and order value dropped from the hourly trend."""
    return trends.compare_watermark_delays(read_events(spark, data_dir), hours)


def rolling_24h_series(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Compute the rolling 24-hour summary metrics as of the end of each hour."""
    rejected_df = rules.select_rejected(rules.validate(read_bronze(spark, data_dir)))
    return trends.compute_rolling_series(
        read_events(spark, data_dir), rejected_df, start + HOUR, end
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, *, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly events from data ingested before ``start`` and join the actuals."""
    forecast_df = forecast_hours(
        trends.compute_trend(_events_as_of(spark, data_dir, start), "hour"), start
    )
    actual_df = trends.compute_trend(read_events(spark, data_dir), "hour")
    return forecast_df.join(actual_df, "hour", "left").select(
        "hour", coalesce("order_count", lit(0)).alias("actual_count"), "predicted_count"
    )


def _events_as_of(spark: SparkSession, data_dir: str, cut: datetime) -> DataFrame:
    return detect_change_events(
        read_bronze(spark, data_dir).filter(col("_ingest_ts") < timestamp_literal(cut))
    )


def _replay_events(
    spark: SparkSession, data_dir: str, run_starts: Sequence[datetime]
) -> Iterator[tuple[int, StreamSource]]:
    events_df = read_events(spark, data_dir).select("order_date", "event_ts")
    return replay(events_df, "event_ts", run_starts)
