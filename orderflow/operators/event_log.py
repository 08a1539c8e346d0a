"""Run history, data quality metrics and lineage derived from the job's event log.

The log may contain duplicate events and out-of-order rows. Events are ordered by ``logged_at`` and
then ``event_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from orderflow.functions.measures import sum_or_zero
from orderflow.functions.times import day_of, seconds_between
from orderflow.operators.combine import skew_safe_join, union_by_name
from orderflow.operators.graphs import shortest_paths
from orderflow.operators.ranking import rank_top_k_distinct
from orderflow.sources.scratch import materialize

#: Event types.
RUN_PROGRESS = "run_progress"
FLOW_DEFINITION = "flow_definition"
FLOW_PROGRESS = "flow_progress"

#: Run and flow states.
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"

_RUN_KEYS = ["deployment", "run_id"]


def latest_flow_progress(log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` flow progress events.

    Messages can be long, so they are fetched only for the selected events.
    """
    progress_events = log.filter(_is_event_type(FLOW_PROGRESS))
    sort_keys = ["logged_at", "event_id"]
    latest_keys = rank_top_k_distinct(
        progress_events.select(*sort_keys), limit, "position", *map(desc, sort_keys)
    )
    return (
        progress_events.join(broadcast(latest_keys), sort_keys)
        .select("position", "event_id", "event_type", "message", "logged_at")
        .distinct()
        .orderBy("position")
        .limit(limit)
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    """Summarize each run's timing, latest state, flow counts, output rows and first error."""

    def dataset_if_state(state: str) -> Column:
        return when(
            _is_event_type(FLOW_PROGRESS) & (col("details.state") == state),
            col("dataset"),
        )

    is_error = col("severity") == "ERROR"
    events = _deduplicate_events(
        log.filter(col("run_id").isNotNull()),
        *_RUN_KEYS,
        "logged_at",
        _reported_state(RUN_PROGRESS).alias("run_state"),
        dataset_if_state(COMPLETED).alias("completed"),
        dataset_if_state(FAILED).alias("failed"),
        when(_is_event_type(FLOW_PROGRESS), col("details.output_rows")).alias(
            "output_rows"
        ),
        when(is_error, struct("logged_at", "event_id", "message")).alias("error"),
    )
    return events.groupBy(*_RUN_KEYS).agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.max("run_state")["state"].alias("state"),
        count_distinct("completed").alias("flows_completed"),
        count_distinct("failed").alias("flows_failed"),
        sum_or_zero("output_rows").alias("output_rows"),
        F.min("error")["message"].alias("first_error"),
    )


def expectation_rates(log: DataFrame) -> DataFrame:
    """Return daily pass and fail counts and the pass rate per dataset and expectation."""
    expectation_events = log.filter(
        _is_event_type(FLOW_PROGRESS)
        & col("dataset").isNotNull()
        & (size("details.expectations") > 0)
    )
    passed = col("passed_records")
    failed = col("failed_records")
    return (
        _deduplicate_events(
            expectation_events,
            "dataset",
            day_of("logged_at").alias("day"),
            "details.expectations",
        )
        .select("dataset", "day", inline("expectations"))
        .filter(col("name").isNotNull())
        .groupBy("dataset", col("name").alias("expectation"), "day")
        .agg(
            sum_or_zero("passed").alias("passed_records"),
            sum_or_zero("failed").alias("failed_records"),
        )
        .withColumn("pass_rate", try_divide(passed, passed + failed))
    )


def flow_durations(log: DataFrame) -> DataFrame:
    """Return each dataset's run and failure counts, and duration statistics for completed flows."""
    flows = (
        log.filter(
            _is_event_type(FLOW_PROGRESS)
            & col("run_id").isNotNull()
            & col("dataset").isNotNull()
        )
        .groupBy(*_RUN_KEYS, "dataset")
        .agg(
            seconds_between(F.min("logged_at"), F.max("logged_at")).alias("seconds"),
            F.max(_reported_state(FLOW_PROGRESS))["state"].alias("state"),
        )
    )
    completed_seconds = when(col("state") == COMPLETED, col("seconds"))
    return flows.groupBy("dataset").agg(
        count("*").alias("run_count"),
        count_if(col("state") == FAILED).alias("failed_runs"),
        avg(completed_seconds).alias("avg_seconds"),
        F.max(completed_seconds).alias("max_seconds"),
    )


def silently_empty_flows(log: DataFrame) -> DataFrame:
    """Return datasets with zero output rows in a completed run where their inputs produced rows."""
    log = log.filter(col("run_id").isNotNull())
    completed_runs = (
        log.filter(_is_event_type(RUN_PROGRESS))
        .groupBy(*_RUN_KEYS)
        .agg(F.max(_reported_state(RUN_PROGRESS))["state"].alias("state"))
        .filter(col("state") == COMPLETED)
        .drop("state")
    )
    batch_events = log.filter(
        _is_event_type(FLOW_PROGRESS) & col("details.output_rows").isNotNull()
    )
    output_counts = materialize(
        _deduplicate_events(batch_events, *_RUN_KEYS, "dataset", "details.output_rows")
        .groupBy(*_RUN_KEYS, "dataset")
        .agg(F.sum("output_rows").alias("rows"))
    )
    inputs = (
        _flow_definitions(log)
        .select(*_RUN_KEYS, "dataset", explode(_input_datasets()).alias("input"))
        .distinct()
    )
    empty_flows = (
        inputs.join(
            output_counts.filter(col("rows") == 0), [*_RUN_KEYS, "dataset"], "left_semi"
        )
        .join(
            output_counts.withColumnRenamed("dataset", "input"), [*_RUN_KEYS, "input"]
        )
        .groupBy(*_RUN_KEYS, "dataset")
        .agg(F.sum("rows").alias("input_rows"))
        .filter(col("input_rows") > 0)
    )
    return skew_safe_join(empty_flows, completed_runs, _RUN_KEYS)


def lineage_edges(log: DataFrame) -> DataFrame:
    """Return every input-to-dataset edge ever defined, flagging those that are still current."""
    defined_edges = _deduplicate_events(
        _flow_definitions(log),
        "logged_at",
        explode(_input_datasets()).alias("source"),
        col("dataset").alias("target"),
    )
    return (
        union_by_name(
            defined_edges, _current_edges(log).withColumn("is_current", lit(True))
        )
        .groupBy(
            col("source").alias("source_dataset"), col("target").alias("target_dataset")
        )
        .agg(
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
            count("event_id").alias("definition_count"),
            (count("is_current") > 0).alias("is_current"),
        )
    )


def downstream_datasets(log: DataFrame) -> DataFrame:
    """Return each dataset's direct and transitive dependents under the current definitions."""
    return shortest_paths(_current_edges(log)).toDF(
        "source_dataset", "target_dataset", "hops"
    )


def _current_edges(log: DataFrame) -> DataFrame:
    """Return a ``(source, target)`` edge for each input in each dataset's latest definition."""
    latest_inputs = max_by(_input_datasets(), struct("logged_at", "event_id"))
    return (
        _flow_definitions(log)
        .groupBy(col("dataset").alias("target"))
        .agg(latest_inputs.alias("inputs"))
        .select(explode("inputs").alias("source"), "target")
    )


def _deduplicate_events(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and ``columns``, and drop duplicates.

    Duplicate events are identical, so only the selected columns need to be shuffled.
    """
    return log.select("event_id", *columns).distinct()


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def _reported_state(event_type: str) -> Column:
    """Return the state of an ``event_type`` event in a struct that sorts by time, else null."""
    has_state = _is_event_type(event_type) & col("details.state").isNotNull()
    return when(has_state, struct("logged_at", "event_id", "details.state"))


def _flow_definitions(log: DataFrame) -> DataFrame:
    return log.filter(_is_event_type(FLOW_DEFINITION) & col("dataset").isNotNull())


def _input_datasets() -> Column:
    return array_compact("details.inputs")
