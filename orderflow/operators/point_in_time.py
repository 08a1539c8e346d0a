"""Point-in-time queries over a stored history.

A row is effective from ``start_at`` (inclusive) to ``end_at`` (exclusive). Stored histories may
have gaps and overlaps; if several rows of an order are effective, the latest to start is used.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, struct, when

from orderflow.functions.measures import amount, order_values
from orderflow.functions.times import to_iso_string
from orderflow.operators.ranges import aggregate_ranges
from orderflow.operators.timeline import Timeline, aggregate_over_key, sum_before
from orderflow.schemas import VALUE_FIELDS


def get_order_book_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each order that was effective at ``as_of``."""
    return (
        history.filter(_is_effective_at(as_of))
        .groupBy("order_id")
        .agg(F.max(_version_struct()).alias("version"))
        .select("order_id", "version.*")
    )


def diff_order_book(
    history: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return the orders added, changed or removed between two points in time, in a single pass."""
    version = struct(
        "start_at", order_values().alias("values"), amount().alias("amount")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        history.filter(_is_effective_at(old_time) | _is_effective_at(new_time))
        .groupBy("order_id")
        .agg(
            F.max(when(_is_effective_at(old_time), version)).alias("old"),
            F.max(when(_is_effective_at(new_time), version)).alias("new"),
        )
        .filter(~col("old.values").eqNullSafe(col("new.values")))
        .select(
            "order_id",
            change_type.alias("change"),
            col("old.start_at").alias("old_start_at"),
            col("new.start_at").alias("new_start_at"),
            col("old.amount").alias("old_amount"),
            col("new.amount").alias("new_amount"),
        )
    )


def look_up_versions(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each lookup to the version of its order that was effective at ``lookup_time``.

    A join on ``order_id`` would pair every lookup of a hot key with every one of its versions.
    Instead, each order's lookups are indexed in time order, so that a version covers a range of
    lookup indices, and the latest version at each index is found by aggregating those ranges.
    """
    is_valid_lookup = col("order_id").isNotNull() & col("lookup_time").isNotNull()
    valid_lookups = lookups.filter(is_valid_lookup).select(
        "order_id", col("lookup_time").alias("time"), "lookup_id"
    )
    has_valid_interval = col("end_at").isNull() | (col("start_at") < col("end_at"))
    boundaries = history.filter(has_valid_interval).select(
        "order_id",
        explode(array_compact(array("start_at", "end_at"))).alias("time"),
        _version_struct().alias("version"),
    )

    # Boundaries have a null lookup_id, so they sort before lookups with the same timestamp.
    is_lookup = col("lookup_id").isNotNull().cast("int")
    resolved_lookups = (
        Timeline.split(
            valid_lookups.unionByName(boundaries, allowMissingColumns=True),
            ["order_id"],
            ["time", "lookup_id"],
            probe=lookups.select("order_id").union(history.select("order_id")),
        )
        .scan(
            asked_before=sum_before(is_lookup),
            asked_in_all=aggregate_over_key(F.sum, is_lookup),
        )
        .transform(_match_lookups)
        .rows.select("lookup.lookup_id", "order_id", "lookup.lookup_time", "version.*")
    )
    return resolved_lookups.unionByName(
        lookups.filter(~is_valid_lookup), allowMissingColumns=True
    )


def _match_lookups(marks: DataFrame) -> DataFrame:
    """Match lookups to versions by aggregating ranges over each order's lookup indices.

    Each lookup is treated as a range of length one.
    """
    is_lookup = col("lookup_id").isNotNull()
    lookup = when(is_lookup, struct("lookup_id", col("time").alias("lookup_time")))
    range_stop = (
        when(is_lookup, col("asked_before") + 1)
        .when(col("version.end_at").isNull(), col("asked_in_all"))
        .otherwise(col("asked_before"))
    )
    ranges = (
        marks.filter(col("asked_in_all") > 0)
        .groupBy("order_id", "version", lookup.alias("lookup"))
        .agg(F.min("asked_before").alias("start"), F.max(range_stop).alias("stop"))
    )
    return aggregate_ranges(ranges, ["order_id"], version=F.max, lookup=F.max)


def _is_effective_at(as_of: datetime) -> Column:
    as_of_iso = to_iso_string(as_of)
    return (col("start_at") <= as_of_iso) & (
        col("end_at").isNull() | (col("end_at") > as_of_iso)
    )


def _version_struct() -> Column:
    """Return a history row as a struct that sorts by ``start_at``."""
    return struct("start_at", "end_at", *VALUE_FIELDS)
