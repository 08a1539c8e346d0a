"""Deployment monitoring based on event logs and published snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import dashboards, event_log
from orderflow.plans.period import PERIOD_END
from orderflow.sources.archive import read_table
from orderflow.sources.splits import repartition_if_few_splits


def recent_flow_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest flow-progress entries in the event log."""
    return event_log.latest_flow_progress(_read_run_events(spark, data_dir))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's timing, final state, output and first error."""
    return event_log.summarize_runs(_read_run_events(spark, data_dir))


def logged_expectation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily pass rates per dataset and expectation."""
    return event_log.expectation_rates(_read_run_events(spark, data_dir))


def flow_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure frequency and duration for each dataset's flow to identify bottlenecks."""
    return event_log.flow_durations(_read_run_events(spark, data_dir))


def silent_empty_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs in which a table received no rows although its upstream tables did."""
    return event_log.silently_empty_flows(_read_run_events(spark, data_dir))


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and historical lineage edges between datasets."""
    return event_log.lineage_edges(_read_run_events(spark, data_dir))


def lineage_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream datasets that must be refreshed when each dataset is rebuilt."""
    return event_log.downstream_datasets(_read_run_events(spark, data_dir))


def dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six formatted dashboard tiles for each published snapshot."""
    return dashboards.tiles(_read_snapshots(spark, data_dir))


def dashboard_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for each published snapshot's four charts."""
    return dashboards.chart_points(_read_snapshots(spark, data_dir))


def dashboard_freshness(
    spark: SparkSession, data_dir: str, *, now: datetime = PERIOD_END
) -> DataFrame:
    """Derive each deployment's freshness badge from its latest valid snapshot."""
    return dashboards.freshness(_read_snapshots(spark, data_dir), now)


def freshness_time_shares(
    spark: SparkSession, data_dir: str, *, now: datetime = PERIOD_END
) -> DataFrame:
    """Compute how long each deployment's dashboard showed each freshness badge."""
    return dashboards.freshness_shares(_read_snapshots(spark, data_dir), now)


def snapshot_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots with events missing from the trend, too few versions or decreasing totals."""
    return dashboards.audit_consistency(_read_snapshots(spark, data_dir))


def _read_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_splits(
        read_table(spark, data_dir, "published_snapshots"), "snapshot_id"
    )
