"""End-to-end job runs over archived inbound files."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, when

from orderflow import reports
from orderflow.functions.corrections import Correction, digits_as_integer, fill_from
from orderflow.functions.measures import amount, sum_or_zero
from orderflow.job import OrdersJob
from orderflow.operators.combine import union_by_name
from orderflow.operators.expectations import Expectations, count_expectations
from orderflow.operators.rules import MALFORMED_JSON, restore_staged
from orderflow.plans.period import PERIOD_END, RUN_STARTS
from orderflow.schemas import ORDER_FIELDS
from orderflow.sources.archive import read_bronze, read_table, stream_table
from orderflow.sources.landing import create_file_table_feed
from orderflow.sources.replay import replay
from orderflow.sources.scratch import create_scratch_folder

#: Default as-of timestamp for reading a live deployment's order book.
LIVE_ORDER_BOOK_AS_OF = datetime(2025, 3, 10)

#: Shop-specific expectations, applied in addition to the standard checks.
SHOP_EXPECTATIONS = {
    "usual_quantity": "quantity <= 100",
    "customer_id_form": r"customer_id RLIKE r'\ACUST-[0-9]+\z'",
    "submitted_after_order": "created_time >= order_date",
}

#: Corrections for known formatting errors from this shop's producers.
DEFAULT_CORRECTIONS = (
    fill_from("customer_id", "customerId"),
    fill_from("quantity", "Quantity"),
    digits_as_integer("quantity"),
)


def orders_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = PERIOD_END,
    root: str | None = None,
) -> DataFrame:
    """Process all inbound files through every layer in one run and return the stored summary."""
    return (
        _run_once(spark, data_dir, now, root).tables.summary.read().drop("computed_at")
    )


def run_log_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = PERIOD_END,
    root: str | None = None,
) -> DataFrame:
    """Run the job once and return its logged states, row counts, expectation counts and inputs."""
    log_df = _run_once(spark, data_dir, now, root).log.read()
    return log_df.select(
        "run_id", "event_type", "severity", "dataset", "message", "details.*"
    )


def orders_triggered_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    run_starts: Sequence[datetime] = RUN_STARTS,
    now: datetime = PERIOD_END,
) -> DataFrame:
    """Replay inbound files as triggered runs and return row counts per layer after each run."""
    job = OrdersJob(spark, create_scratch_folder(spark, "job").uri)
    runs = _replay_job_runs(spark, data_dir, job, run_starts, now)
    return union_by_name(
        *[
            _count_rows_by_layer(job).select(_run_no_column(run_no), "*")
            for run_no in runs
        ]
    )


def history_with_added_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    shown: Sequence[str] = ("coupon_code", "loyalty_tier"),
    run_starts: Sequence[datetime] = RUN_STARTS,
    now: datetime = PERIOD_END,
) -> DataFrame:
    """Replay inbound files and return each stored version with its producer-added fields."""
    job = OrdersJob(spark, create_scratch_folder(spark, "job").uri)
    list(_replay_job_runs(spark, data_dir, job, run_starts, now))
    return job.tables.history.read().select(
        "order_id",
        "start_at",
        "end_at",
        job.bronze.filled_fields().alias("added_fields"),
        *[job.bronze.field_text(name).alias(name) for name in shown],
    )


def live_deployment_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: datetime = LIVE_ORDER_BOOK_AS_OF,
    run_starts: Sequence[datetime] = RUN_STARTS,
    now: datetime = PERIOD_END,
) -> DataFrame:
    """Replay inbound files and return metrics from the deployment reports after each run."""
    root = create_scratch_folder(spark, "job").uri

    def build_run_report(run_no: int) -> DataFrame:
        is_current_run = col("run_id") == run_no
        bronze_counts_df = reports.rows_written(spark, root).filter(
            is_current_run & (col("dataset") == "bronze")
        )
        metrics_df = union_by_name(
            reports.run_history(spark, root).filter(is_current_run).select("state"),
            bronze_counts_df.select("output_rows"),
            reports.rejections_by_reason(spark, root).select(
                "rejection_reason", "rejection_count"
            ),
            reports.order_book_as_of(spark, root, instant).select(
                amount().alias("amount")
            ),
        )
        malformed_count = when(
            col("rejection_reason") == MALFORMED_JSON, col("rejection_count")
        )
        return metrics_df.select(
            _run_no_column(run_no),
            F.max("state").alias("state"),
            sum_or_zero("output_rows").alias("landed_records"),
            sum_or_zero("rejection_count").alias("rejected_records"),
            sum_or_zero(malformed_count).alias("malformed_records"),
            count("amount").alias("book_orders"),
            sum_or_zero("amount").alias("book_amount"),
        )

    runs = _replay_job_runs(spark, data_dir, OrdersJob(spark, root), run_starts, now)
    return union_by_name(*map(build_run_report, runs))


def custom_expectations_job(
    spark: SparkSession,
    data_dir: str,
    *,
    expectations: Expectations = SHOP_EXPECTATIONS,
    run_starts: Sequence[datetime] = RUN_STARTS,
    now: datetime = PERIOD_END,
) -> DataFrame:
    """Replay bronze orders with custom expectations and return their pass/fail counts per run."""
    job = OrdersJob(
        spark, create_scratch_folder(spark, "job").uri, expectations=expectations
    )
    staged_table = job.tables.staged
    staged_failure_dfs = []
    runs = replay(read_bronze(spark, data_dir), "_ingest_ts", run_starts)
    for (run_no, bronze_stream), run_time in zip(runs, [*run_starts, now]):
        first_batch_id = staged_table.next_batch_id()
        job.run(bronze_stream, run_time)
        restored_df = restore_staged(staged_table.read(since=first_batch_id))
        counts_df = count_expectations(restored_df, expectations=expectations)
        staged_failure_dfs.append(
            counts_df.select(_run_no_column(run_no), "expectation", "failed_records")
        )
    logged_counts_df = job.log.read().select(
        col("run_id").cast("int").alias("run_no"),
        inline("details.expectations").alias("expectation", "passed", "failed"),
    )
    return (
        union_by_name(
            logged_counts_df.filter(col("expectation").isin(*expectations)),
            *staged_failure_dfs,
        )
        .groupBy("run_no", "expectation")
        .agg(
            sum_or_zero("passed").alias("passed_records"),
            sum_or_zero("failed").alias("failed_records"),
            sum_or_zero("failed_records").alias("staged_failures"),
        )
    )


def quarantine_fix_and_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    corrections: Sequence[Correction] = DEFAULT_CORRECTIONS,
    now: datetime = PERIOD_END,
    root: str | None = None,
) -> DataFrame:
    """Run the job, correct and reload quarantined records, and return all recovered records."""
    job = _run_once(spark, data_dir, now, root, keep_raw_lines=True)
    job.reload_quarantine(corrections, now)
    recovered_df = job.tables.staged.inserted()
    return recovered_df.select(
        col("_source_file").alias("file_path"), "line_no", *ORDER_FIELDS
    )


def _replay_job_runs(
    spark: SparkSession,
    data_dir: str,
    job: OrdersJob,
    run_starts: Sequence[datetime],
    now: datetime,
) -> Iterator[int]:
    """Run the job on each batch of inbound files, yielding the run number after each run."""
    runs = replay(read_table(spark, data_dir, "inbound_files"), "landed_at", run_starts)
    for (run_no, file_stream), run_time in zip(runs, [*run_starts, now]):
        job.run(create_file_table_feed(file_stream), run_time)
        yield run_no


def _run_no_column(run_no: int) -> Column:
    return lit(run_no).alias("run_no")


def _run_once(
    spark: SparkSession, data_dir: str, now: datetime, root: str | None, **options
) -> OrdersJob:
    job = OrdersJob(spark, root or create_scratch_folder(spark, "job").uri, **options)
    job.run(create_file_table_feed(stream_table(spark, data_dir, "inbound_files")), now)
    return job


def _count_rows_by_layer(job: OrdersJob) -> DataFrame:
    """Return row counts per layer, reusing the summary's counts for all but bronze and staged."""
    tables = job.tables
    active_count = col("active_silver_rows")
    return tables.summary.read().select(
        job.bronze.read().agg(count("*")).scalar().alias("bronze_rows"),
        col("rejection_count_cumulative").alias("rejected_rows"),
        tables.staged.read().agg(count("*")).scalar().alias("staged_rows"),
        (active_count + col("superseded_silver_rows")).alias("history_rows"),
        active_count.alias("active_rows"),
        col("order_count_cumulative").alias("event_rows"),
    )
