"""Order validation, quarantine handling and data quality reports."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from orderflow import schemas
from orderflow.operators import expectations, quality, recovery, rules
from orderflow.operators.dashboards import STALE_LIMIT
from orderflow.operators.key_filter import build_key_filter
from orderflow.operators.versions import mark_events, build_order_versions
from orderflow.plans.period import PERIOD_END, RUN_STARTS
from orderflow.session import run_concurrently
from orderflow.sources.archive import read_bronze, stream_table
from orderflow.sources.replay import replay
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import AppendTable, SnapshotTable
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.history import maintain_history
from orderflow.streaming.routing import (
    quarantine_invalid,
    record_expectations,
    stage_valid,
)
from orderflow.streaming.run_log import RunLog
from orderflow.streaming.windows import upsert_rolling_rejections


def validate_and_route_stream(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stage or quarantine each order; return all in the bronze schema with rejection reasons."""
    tables = _route_bronze_orders(spark, data_dir, root)
    return rules.restore_staged(tables.staged.read()).unionByName(
        rules.restore_quarantined(tables.quarantine.read())
    )


def quarantine_rejected_orders(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Quarantine each rejected order with its reason, provenance and full JSON payload."""
    tables = Warehouse.at(spark, root)
    quarantine_invalid(
        _stream_bronze(spark, data_dir),
        tables.checkpoint("quarantine"),
        tables.quarantine,
    ).awaitTermination()
    return tables.quarantine.read()


def stage_valid_orders(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write valid orders to the staged table, with ``order_date`` as a timestamp."""
    tables = Warehouse.at(spark, root)
    stage_valid(
        _stream_bronze(spark, data_dir), tables.checkpoint("staged"), tables.staged
    ).awaitTermination()
    return tables.staged.read().select(
        *schemas.ORDER_FIELDS, *schemas.PROVENANCE_FIELDS
    )


def future_order_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = PERIOD_END,
    root: str | None = None
) -> DataFrame:
    """Release quarantined orders no longer future-dated; return every released order's status."""
    tables = _route_bronze_orders(spark, data_dir, root)
    staged_table = tables.staged

    def merge_staged() -> None:
        checkpoint = tables.checkpoint("history")
        maintain_history(
            staged_table.stream_batches(), checkpoint, tables.history
        ).awaitTermination()

    # Merge valid rows first so they take precedence over conflicting released rows in the history.
    merge_staged()
    future_dated_df = tables.quarantine.read().filter(
        col("rejection_reason") == rules.FUTURE_ORDER_DATE
    )
    pending_df = recovery.reparse_quarantined(
        recovery.find_unrecovered_records(future_dated_df, staged_table.inserted())
    )
    staged_table.insert(rules.staged(rules.validate(pending_df, now)))
    merge_staged()
    released_df = staged_table.inserted()
    versions_df = released_df.withColumnRenamed("created_time", "start_at")
    history_df = tables.history.read(
        only=build_key_filter(versions_df, "order_id", "start_at")
    )
    return recovery.classify_released_versions(released_df, history_df)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass/fail counts and pass rates for the four warn-only expectations on bronze."""
    passed = col("passed_records")
    failed = col("failed_records")
    counts_df = expectations.count_expectations(read_bronze(spark, data_dir))
    return counts_df.withColumn("pass_rate", try_divide(passed, passed + failed))


def expectation_metrics_stream(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Record expectation metrics on the order stream and return daily pass/fail counts."""
    tables = Warehouse.at(spark, root)
    output_table = AppendTable(tables.root / "checked_orders", schemas.LANDED_ORDERS)
    metrics_table = AppendTable(
        tables.root / "expectation_counts", schemas.DAILY_EXPECTATIONS
    )
    record_expectations(
        _stream_bronze(spark, data_dir),
        tables.checkpoint("expectations"),
        output_table,
        metrics_table,
    ).awaitTermination()
    totals = [F.sum(name).alias(name) for name in ("passed_records", "failed_records")]
    return metrics_table.read().groupBy("day", "expectation").agg(*totals)


def expectations_versus_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the warn-only expectations and the enforced validation rules."""
    return expectations.compare_with_rules(_read_validated_orders(spark, data_dir))


def rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected orders by rejection reason."""
    return quality.rejections_by_reason(
        rules.select_rejected(_read_validated_orders(spark, data_dir))
    )


def rejections_sliding_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Maintain streaming rejection counts per reason over 24-hour windows that slide hourly."""
    folder = create_scratch_folder(spark, "rejections")
    windows_table = SnapshotTable(folder / "windows", schemas.REJECTION_WINDOWS)
    rejected_df = rules.select_rejected(_read_validated_orders(spark, data_dir)).select(
        "rejection_reason", "rejected_at"
    )
    for _, rejection_stream in replay(rejected_df, "rejected_at", run_starts):
        upsert_rolling_rejections(
            rejection_stream, folder / "checkpoint", windows_table
        ).awaitTermination()
    return windows_table.read()


def rejection_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how soon rejected orders get a valid resubmission, per reason."""
    return quality.rejection_recovery(read_bronze(spark, data_dir))


def source_rejection_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each producer's daily rejection rate and flag spikes against its trailing week."""
    return quality.detect_rejection_spikes(_read_validated_orders(spark, data_dir))


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, padded and overlong values per order field and ingestion date."""
    return quality.profile_fields(read_bronze(spark, data_dir))


def ingest_outages(
    spark: SparkSession, data_dir: str, *, min_length: timedelta = STALE_LIMIT
) -> DataFrame:
    """Find ingestion gaps that exceed the dashboard's "Stale" threshold, with their backlogs."""
    return quality.find_outages(read_bronze(spark, data_dir), min_length)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily bronze row counts by outcome: rejected, duplicate, resent, new or amended."""
    bronze_df = read_bronze(spark, data_dir)
    marked_versions = mark_events(build_order_versions(bronze_df))
    return quality.reconcile_layers(rules.validate(bronze_df), marked_versions.rows)


def _route_bronze_orders(
    spark: SparkSession, data_dir: str, root: str | None
) -> Warehouse:
    """Stage or quarantine each new bronze order and return the warehouse at ``root``."""
    tables = Warehouse.at(spark, root)
    log = RunLog(tables.root / "run_log", "routing")
    bronze_stream = _stream_bronze(spark, data_dir)

    def write_staged() -> None:
        checkpoint = tables.checkpoint("staged")
        stage_valid(
            bronze_stream, checkpoint, tables.staged, report=log.checked
        ).awaitTermination()

    def write_quarantine() -> None:
        checkpoint = tables.checkpoint("quarantine")
        quarantine_invalid(
            bronze_stream, checkpoint, tables.quarantine
        ).awaitTermination()

    with log.run():
        run_concurrently(spark, write_staged, write_quarantine)
    return tables


def _stream_bronze(spark: SparkSession, data_dir: str) -> StreamSource:
    return stream_table(spark, data_dir, "bronze_orders")


def _read_validated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.validate(read_bronze(spark, data_dir))
