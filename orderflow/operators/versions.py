"""Order versioning and change detection.

Every record holds the full state of its order. A *version* is the valid record that remains after
deduplicating on ``order_id`` and ``created_time``. A version is an *event* if it is its order's
first or differs from the previous version: an unchanged resend is not an event, but a revert is.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from orderflow.functions.measures import amount
from orderflow.functions.times import to_utc_ntz, iso_hour, month_of
from orderflow.operators.ranking import select_first_per_key
from orderflow.operators.rules import valid_orders
from orderflow.operators.timeline import WindowMeasure, Timeline, lag_value
from orderflow.schemas import VALUE_FIELDS

#: Deduplication keeps a version's earliest ingested record; the value fields break ties.
DEDUP_ORDER = ("_ingest_ts", *VALUE_FIELDS)

#: The ``sequence_type`` of ``YYYY-MM-DDTHH:MM:SSZ`` strings.
ISO_TEXT = "iso_text"

#: The partition of a history's open rows. Its name sorts after that of every period.
OPEN_PARTITION = "open"


@dataclass(frozen=True)
class VersioningSpec:
    """Defines how a table's rows are versioned. ``ORDER_VERSIONING`` is the instance for orders."""

    keys: Sequence[str]
    #: The column that orders a key's rows, and its Spark type or ``ISO_TEXT``.
    sequence: str
    sequence_type: str
    #: Columns or SQL expressions. A version that alters any of them is a change.
    tracked: Sequence[str]
    #: Columns or SQL expressions. Deduplication keeps a version's first row in this sort order.
    precedence: Sequence[str] = ()

    def timeline(
        self, df: DataFrame, time_col: str, probe: DataFrame | None = None
    ) -> Timeline:
        """Build a timeline by key and ``time_col``. Hourly ISO slices hold at most 3,600 versions."""
        slice_by = iso_hour(time_col) if self.sequence_type == ISO_TEXT else None
        return Timeline.split(df, self.keys, [time_col], slice_by=slice_by, probe=probe)

    def period_of(self, time_col: Column) -> Column:
        """Return the month of a sequence value, or "closed" if the sequence is not temporal."""
        if self.sequence_type == ISO_TEXT:
            return time_col.substr(1, 7)
        if self.sequence_type in ("date", "timestamp", "timestamp_ntz"):
            return month_of(
                to_utc_ntz(time_col) if self.sequence_type == "timestamp" else time_col
            )
        return lit("closed")

    def partition(self) -> Column:
        """Return a history row's partition: the period of ``end_at``, or ``OPEN_PARTITION``."""
        return when(isnull("end_at"), OPEN_PARTITION).otherwise(
            self.period_of(col("end_at"))
        )


ORDER_VERSIONING = VersioningSpec(
    ["order_id"], "created_time", ISO_TEXT, VALUE_FIELDS, DEDUP_ORDER
)


def build_order_timeline(
    df: DataFrame, time_col: str, probe: DataFrame | None = None
) -> Timeline:
    """Build a timeline keyed by order and sorted by the ISO timestamps in ``time_col``."""
    return ORDER_VERSIONING.timeline(df, time_col, probe)


def get_valid_submissions(bronze: DataFrame) -> Timeline:
    """Return the valid bronze rows, including duplicates and conflicting records."""
    return build_order_timeline(bronze, "created_time").transform(valid_orders)


def build_order_versions(bronze: DataFrame) -> Timeline:
    """Deduplicate the valid bronze rows to one row per version."""
    return get_valid_submissions(bronze).keep_first(*DEDUP_ORDER)


def mark_events(
    versions: Timeline, tracked: Sequence[str] = VALUE_FIELDS, **measures: WindowMeasure
) -> Timeline:
    """Add ``prior_values`` and ``is_event``, and any additional ``measures`` in the same scan."""
    values = struct(*map(expr, tracked or ["true"]))
    is_event = ~values.eqNullSafe(col("prior_values"))
    return versions.scan(prior_values=lag_value(values), **measures).transform(
        lambda df: df.withColumn("is_event", is_event)
    )


def select_change_events(
    marked_versions: DataFrame, time_col: str = "created_time"
) -> DataFrame:
    """Select the rows marked ``is_event``, using the schema of the change-event table."""
    return marked_versions.filter("is_event").select(
        "order_id",
        *VALUE_FIELDS,
        col(time_col).alias("created_time"),
        col("_ingest_ts").alias("event_ts"),
    )


def detect_change_events(bronze: DataFrame) -> DataFrame:
    """Detect change events in ``created_time`` order, regardless of when each version arrived."""
    return select_change_events(mark_events(build_order_versions(bronze)).rows)


def get_latest_versions(staged: DataFrame) -> DataFrame:
    """Return the latest version of each order."""
    latest = select_first_per_key(
        staged, ["order_id"], desc("created_time"), *DEDUP_ORDER
    )
    return latest.select("order_id", *VALUE_FIELDS, "created_time")


def current_orders(versions: Timeline) -> DataFrame:
    """Return each order's current state, with its amount, version count and first created time."""

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(
            max_by(struct(*VALUE_FIELDS, "created_time"), "created_time").alias(
                "latest"
            ),
            count("*").alias("version_count"),
            F.min("created_time").alias("first_created_time"),
        )

    return (
        versions.transform(aggregate_by_order)
        .rows.select("*", "latest.*")
        .select(
            "order_id",
            *VALUE_FIELDS,
            "created_time",
            amount().alias("amount"),
            "version_count",
            "first_created_time",
        )
    )
