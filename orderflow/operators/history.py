"""SCD Type 2 history: one row per version, effective from ``start_at`` until ``end_at``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from orderflow.functions.evaluation import is_sortable
from orderflow.functions.row_changes import changes_between
from orderflow.operators.timeline import (
    Timeline,
    count_before,
    lead_value,
    aggregate_over_key,
    lag_value,
)
from orderflow.operators.versions import ORDER_VERSIONING, VersioningSpec, mark_events
from orderflow.schemas import VALUE_FIELDS

VERSION_COLUMNS = ("order_id", "start_at", "end_at", *VALUE_FIELDS)


def is_current() -> Column:
    """Return whether a history row is the current version, meaning it has no ``end_at``."""
    return col("end_at").isNull()


def build_history(versions: Timeline) -> DataFrame:
    """Build the full history, with a per-key version number and an ``is_current`` flag."""
    (time_col,) = versions.sequence
    return versions.scan(
        end_at=lead_value(time_col), _earlier=count_before()
    ).rows.select(
        *versions.keys,
        col(time_col).alias("start_at"),
        "end_at",
        (col("_earlier") + 1).alias("version_no"),
        is_current().alias("is_current"),
        *versions.rows.drop(*versions.keys, time_col).columns,
    )


def collapse_history(
    versions: Timeline, tracked_cols: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Build a history that collapses consecutive versions with equal values into one row."""
    (time_col,) = versions.sequence
    change_events = (
        mark_events(
            versions,
            tracked_cols,
            _earlier=count_before(),
            _prior_time=lag_value(time_col),
            _size=aggregate_over_key(F.sum, lit(1)),
            _final_time=aggregate_over_key(F.max, time_col),
        )
        .transform(lambda df: df.filter("is_event"))
        .scan(_next=lead_value(struct(time_col, "_prior_time", "_earlier")))
    )
    return change_events.rows.select(
        *versions.keys,
        col(time_col).alias("start_at"),
        col("_next")[time_col].alias("end_at"),
        coalesce("_next._prior_time", "_final_time").alias(f"last_{time_col}"),
        (coalesce("_next._earlier", "_size") - col("_earlier")).alias("version_count"),
        *tracked_cols,
    )


def merge_versions(
    history: DataFrame,
    staged: DataFrame,
    versioning: VersioningSpec = ORDER_VERSIONING,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Merge new versions from ``staged`` into ``history``, including late-arriving ones.

    Versions that are already stored are ignored, so the merge is idempotent. End times are
    recomputed for all rows of a key that gains a version; other keys are left unchanged.

    The result has the columns of both inputs plus ``is_new`` and ``stored_end_at``. New rows also
    have ``is_event``, evaluated against the merged history. See ``Timeline.split`` for ``probe``.
    """
    existing = history.withColumnRenamed("end_at", "stored_end_at").withColumn(
        "is_new", lit(False)
    )
    incoming = staged.withColumnRenamed(versioning.sequence, "start_at")
    combined = existing.unionByName(
        incoming.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    # Break ties on every sortable column, such as an order's source file and then its line, so
    # deduplication is deterministic even when a task is retried.
    precedence = ["is_new", *versioning.precedence]
    remaining_fields = combined.drop(*versioning.keys, "start_at", *precedence).schema
    precedence += [
        field.name for field in remaining_fields if is_sortable(field.dataType)
    ]
    merged = mark_events(
        versioning.timeline(combined, "start_at", probe).keep_first(
            *map(expr, precedence)
        ),
        versioning.tracked,
        _next_start=lead_value("start_at"),
        _has_grown=aggregate_over_key(F.max, "is_new"),
    )
    end_at = when(col("_has_grown"), col("_next_start")).otherwise(col("stored_end_at"))
    return merged.rows.withColumns(
        {"end_at": end_at, "is_event": when(col("is_new"), col("is_event"))}
    ).drop("prior_values", "_next_start", "_has_grown")


def merge_changes(merged: DataFrame) -> DataFrame:
    """Return a merge's change feed: inserts, plus pre- and post-images of ``end_at`` updates."""
    preimage = when(~col("is_new"), struct(col("stored_end_at").alias("end_at")))
    passthrough_cols = merged.drop("end_at", "stored_end_at", "is_new").columns
    return merged.select(*passthrough_cols, changes_between(preimage, struct("end_at")))


def find_interval_violations(
    history: DataFrame, versioning: VersioningSpec = ORDER_VERSIONING
) -> DataFrame:
    """Return rows whose ``end_at`` differs from the next ``start_at``, with the expected end."""
    end_at = col("end_at")
    expected_end_at = col("expected_end_at")
    violation_type = (
        when(end_at.isNull(), "never_closed")
        .when(expected_end_at.isNull(), "no_current_row")
        .when(end_at < expected_end_at, "gap")
        .otherwise("overlap")
    )
    intervals = history.select(*versioning.keys, "start_at", "end_at")
    return (
        versioning.timeline(intervals, "start_at")
        .scan(expected_end_at=lead_value("start_at"))
        .rows.filter(~end_at.eqNullSafe(expected_end_at))
        .withColumn("fault", violation_type)
    )


def repair_intervals(
    history: DataFrame, versioning: VersioningSpec = ORDER_VERSIONING
) -> DataFrame:
    """Fix all interval violations by setting each ``end_at`` to the next version's ``start_at``."""
    timeline = versioning.timeline(history.drop("end_at"), "start_at")
    return timeline.scan(end_at=lead_value("start_at")).rows.select(*history.columns)
