"""Read-only reports over the data stored by a running deployment."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from orderflow.functions.times import utc_now
from orderflow.job import OrdersJob
from orderflow.operators import changes, event_log, history, point_in_time, quality


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each run's timing, final state, output and first error."""
    return event_log.summarize_runs(OrdersJob(spark, root).log.read())


def rows_written(spark: SparkSession, root: str) -> DataFrame:
    """Return the number of rows written per run and dataset."""
    write_events_df = (
        OrdersJob(spark, root).log.read().filter("details.output_rows IS NOT NULL")
    )
    dataset = substring_index("dataset", ".", -1).alias("dataset")
    return write_events_df.groupBy("run_id", dataset).agg(
        F.sum("details.output_rows").alias("output_rows")
    )


def recent_flow_progress(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest flow-progress entries in the event log."""
    return event_log.latest_flow_progress(OrdersJob(spark, root).log.read())


def expectation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Return daily pass/fail counts for the standard and custom expectations."""
    return event_log.expectation_rates(OrdersJob(spark, root).log.read())


def rejections_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the records still in quarantine by rejection reason."""
    return quality.rejections_by_reason(OrdersJob(spark, root).open_quarantine())


def order_book_as_of(
    spark: SparkSession, root: str, instant: datetime | None = None
) -> DataFrame:
    """Return all orders as of ``instant``, which defaults to the current time."""
    history_df = OrdersJob(spark, root).tables.history.read()
    return point_in_time.get_order_book_as_of(history_df, instant or utc_now())


def history_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find versions with invalid SCD Type 2 intervals. A healthy deployment has none."""
    return history.find_interval_violations(
        OrdersJob(spark, root).tables.history.read()
    )


def event_feed_drift(spark: SparkSession, root: str) -> DataFrame:
    """Return the events that a full refresh would add to or remove from the feed."""
    tables = OrdersJob(spark, root).tables
    return changes.feed_drift(tables.history.read(), tables.events.read())


#: Registry of report functions, keyed by name.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        run_history,
        rows_written,
        recent_flow_progress,
        expectation_rates,
        rejections_by_reason,
        order_book_as_of,
        history_integrity_audit,
        event_feed_drift,
    )
}
