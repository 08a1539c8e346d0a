"""Summary metrics for the dashboard.

The summary is built from additive metric rows derived from events, rejections or versions. These
rows can be pre-aggregated by their dimension columns without changing any result.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from orderflow.functions.measures import amount, published_rejection_rate, sum_or_zero
from orderflow.functions.row_changes import row_count_change
from orderflow.functions.times import hour_start, timestamp_literal
from orderflow.operators.combine import union_by_name
from orderflow.operators.history import is_current
from orderflow.operators.ranking import rank_top_k
from orderflow.operators.trends import ROLLING_WINDOW_DURATION

#: The number of items on the dashboard's leaderboard.
LEADERBOARD_SIZE = 5

_PERIODS = ("cumulative", "rolling_24h")


def event_figures(events: DataFrame) -> DataFrame:
    """Return count and amount metrics for each change event."""
    return events.select("event_ts", lit(1).alias("events"), amount().alias("amount"))


def rejection_figures(rejected: DataFrame) -> DataFrame:
    """Return a count metric for each rejected row."""
    return rejected.select("rejected_at", lit(1).alias("rejections"))


def history_figures(changes: DataFrame) -> DataFrame:
    """Return the version count delta for each row-level change to the history."""
    return changes.select(
        "item_name",
        is_current().alias("is_current"),
        row_count_change().alias("versions"),
    )


def compute_version_metrics(
    marked_versions: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute event and history metrics in one pass. Requires ``is_event`` and ``end_at``."""
    return marked_versions.select(
        col("_ingest_ts").alias("event_ts"),
        col("is_event").cast("int").alias("events"),
        when(col("is_event"), amount()).alias("amount"),
        is_current().alias("is_current"),
        lit(1).alias("versions"),
        *passthrough_cols,
    )


def aggregate_version_metrics(marked_versions: DataFrame, now: datetime) -> DataFrame:
    """Pre-aggregate ``compute_version_metrics`` for items, trends and the summary as of ``now``.

    Events are summed per hour, keeping the latest ``order_date``, and versions are summed per
    item. The result size depends on the date range and item count, not on order volume.
    """
    window_start = timestamp_literal(now - ROLLING_WINDOW_DURATION)
    ingest_bucket = when(col("event_ts") >= window_start, window_start)
    time_buckets = {"event_ts": ingest_bucket, "hour": hour_start("order_date")}
    time_keys = list(time_buckets)
    item_keys = ["item_name", "is_current"]
    is_time_grouping = grouping("hour") == 0
    return (
        compute_version_metrics(marked_versions, "item_name", "order_date")
        .withColumns(time_buckets)
        .groupingSets([time_keys, item_keys], *time_keys, *item_keys)
        .agg(
            *[
                when(is_time_grouping, F.sum(name)).alias(name)
                for name in ("events", "amount")
            ],
            when(~is_time_grouping, F.sum("versions")).alias("versions"),
            F.max("order_date").alias("order_date"),
        )
    )


def summarize(now: datetime, *metrics: DataFrame) -> DataFrame:
    """Aggregate ``metrics`` into a single summary row.

    Order counts and amounts are based on events, so an amended order counts again. The rolling
    counts use ingest time, not order date.
    """

    def sum_if(name: str, condition: Column) -> Column:
        return sum_or_zero(when(condition, col(name)))

    window_start = timestamp_literal(now - ROLLING_WINDOW_DURATION)
    return union_by_name(*metrics).agg(
        sum_or_zero("events").alias("order_count_cumulative"),
        sum_if("events", col("event_ts") >= window_start).alias(
            "order_count_rolling_24h"
        ),
        F.sum("amount").alias("total_amount_cumulative"),
        try_divide(F.sum("amount"), F.sum("events")).alias(
            "avg_order_value_cumulative"
        ),
        sum_or_zero("rejections").alias("rejection_count_cumulative"),
        sum_if("rejections", col("rejected_at") >= window_start).alias(
            "rejection_count_rolling_24h"
        ),
        sum_if("versions", col("is_current")).alias("active_silver_rows"),
        sum_if("versions", ~col("is_current")).alias("superseded_silver_rows"),
        timestamp_literal(now).alias("computed_at"),
    )


def with_rejection_rates(summary: DataFrame) -> DataFrame:
    """Add ``rejection_rate_cumulative`` and ``rejection_rate_rolling_24h`` to a summary."""
    rates = {
        f"rejection_rate_{period}": published_rejection_rate(
            f"rejection_count_{period}", f"order_count_{period}"
        )
        for period in _PERIODS
    }
    return summary.withColumns(rates)


def rejection_rates(summary: DataFrame) -> DataFrame:
    """Return one row each for the cumulative and rolling rejection rates, with their counts."""
    columns = ("order_count", "rejection_count", "rejection_rate")
    period_structs = [
        struct(
            lit(period).alias("period"),
            *[col(f"{name}_{period}").alias(name) for name in columns],
        )
        for period in _PERIODS
    ]
    return with_rejection_rates(summary).select(inline(array(*period_structs)))


def count_orders_by_item(current_orders: DataFrame) -> DataFrame:
    """Count current orders per item."""
    return current_orders.groupBy("item_name").agg(count("*").alias("order_count"))


def sum_units_by_item(current_orders: DataFrame) -> DataFrame:
    """Sum the quantity of current orders per item."""
    return current_orders.groupBy("item_name").agg(
        sum_or_zero("quantity").alias("total_quantity")
    )


def rank_top_items(
    per_item: DataFrame, measure: str = "order_count", k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the top ``k`` items with a positive ``measure``, breaking ties by item name."""
    candidates = per_item.filter(col(measure) > 0)
    return rank_top_k(candidates, k, "item_rank", desc(measure), "item_name")
