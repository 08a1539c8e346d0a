"""Route bronze rows to the quarantine and staged tables and collect data quality metrics.

Validation depends only on the row and its ingestion time. Every row therefore reaches exactly one
of the two tables, even though separate flows write them, each reading only the columns it needs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import day_of
from orderflow.operators import rules
from orderflow.operators.expectations import (
    ExpectationCounts,
    Expectations,
    count_expectations,
    observe_expectations,
    with_standard_expectations,
)
from orderflow.session import run_concurrently
from orderflow.sources.location import Location
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import AppendTable, Table
from orderflow.streaming.flow import append_rows, start_flow


def quarantine_invalid(
    bronze: StreamSource,
    checkpoint: Location,
    quarantine: AppendTable,
    extra_rules: Sequence[rules.Rule] = (),
) -> StreamingQuery:
    """Append rows that fail validation to ``quarantine``."""

    def process_batch(rejected_df: DataFrame, batch_id: int) -> None:
        # Rebalance to avoid one small file per task and reason. Skewed partitions are split.
        quarantine.write(rejected_df.hint("rebalance", "rejection_reason"), batch_id)

    validated = bronze.transform(lambda df: rules.validate(df, extra_rules=extra_rules))
    return start_flow(
        validated.transform(rules.quarantined), checkpoint, [quarantine], process_batch
    )


def stage_valid(
    bronze: StreamSource,
    checkpoint: Location,
    staged: AppendTable,
    extra_rules: Sequence[rules.Rule] = (),
    report: Callable[[Table, int, ExpectationCounts], None] | None = None,
    own_expectations: Expectations | None = None,
) -> StreamingQuery:
    """Append rows that pass validation to ``staged``.

    ``report`` receives that table, the batch ID and the batch's counts for the standard and custom
    expectations, computed over all rows in the same pass. Reporting is at-least-once: a batch is
    committed only after it is reported, so the same batch ID may be reported again after a failure.
    """
    validated = bronze.transform(lambda df: rules.validate(df, extra_rules=extra_rules))
    if not report:
        return append_rows(validated.transform(rules.staged), checkpoint, staged)
    expectations = with_standard_expectations(own_expectations)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observed_df, get_counts = observe_expectations(batch_df, expectations)
        staged.write(
            rules.staged(observed_df),
            batch_id,
            lambda: report(staged, batch_id, get_counts()),
        )

    # Spark does not prune columns through foreachBatch, so drop the widest one up front.
    pruned = validated.transform(lambda df: df.drop("_raw_line"))
    return start_flow(pruned, checkpoint, [staged], process_batch)


def record_expectations(
    bronze: StreamSource,
    checkpoint: Location,
    output: AppendTable,
    metrics: AppendTable,
) -> StreamingQuery:
    """Append all rows to ``output`` and each batch's daily expectation counts to ``metrics``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts_df = count_expectations(
            batch_df.withColumn("day", day_of("_ingest_ts")), "day"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: output.write(batch_df, batch_id),
            lambda: metrics.write(daily_counts_df, batch_id),
        )

    return start_flow(bronze, checkpoint, [output, metrics], process_batch)
