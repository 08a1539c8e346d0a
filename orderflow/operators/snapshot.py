"""Build the nested JSON snapshot that backs the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, to_json

from orderflow.functions.times import format_iso
from orderflow.operators.combine import union_by_name
from orderflow.operators.summary import with_rejection_rates

#: The fields of the snapshot's ``summary`` object, in output order.
SUMMARY_FIELDS = (
    "order_count_cumulative",
    "order_count_rolling_24h",
    "total_amount_cumulative",
    "avg_order_value_cumulative",
    "rejection_count_cumulative",
    "rejection_rate_cumulative",
    "rejection_count_rolling_24h",
    "rejection_rate_rolling_24h",
)

_LIST_FIELDS = ("top_items", "hourly_volume_24h", "daily_volume_all_time")


def build_snapshot_row(
    summary: DataFrame, top_items: DataFrame, hourly: DataFrame, daily: DataFrame
) -> DataFrame:
    """Combine the gold tables into a single row.

    Its arrays can grow with the date range, but never with order volume.
    """

    def build_entries(df: DataFrame, sort_col: str, *fields: Column | str) -> DataFrame:
        return df.select(struct(sort_col, struct(*fields).alias("entry")))

    count = col("order_count").alias("count")
    entry_dfs = [
        build_entries(top_items, "item_rank", "item_name", "order_count"),
        build_entries(hourly, "hour", format_iso("hour").alias("hour"), count),
        build_entries(daily, "day", col("day").cast("string").alias("date"), count),
    ]
    combined = union_by_name(
        summary, *[df.toDF(name) for name, df in zip(_LIST_FIELDS, entry_dfs)]
    ).agg(
        *[F.max(name).alias(name) for name in summary.columns],
        *[sort_array(collect_list(name))["entry"].alias(name) for name in _LIST_FIELDS],
    )
    return with_rejection_rates(combined).select(
        format_iso("computed_at").alias("generated_at"),
        *SUMMARY_FIELDS,
        *_LIST_FIELDS,
        col("active_silver_rows").alias("active_rows"),
        col("superseded_silver_rows").alias("superseded_rows"),
    )


def serialize_snapshot(snapshot: DataFrame) -> str:
    """Serialize the result of ``build_snapshot_row`` to the JSON that the dashboard loads."""
    document = struct(
        "generated_at",
        struct(*SUMMARY_FIELDS).alias("summary"),
        *_LIST_FIELDS,
        struct("active_rows", "superseded_rows").alias("scd2"),
    )
    json_col = to_json(document, {"ignoreNullFields": "false", "pretty": "true"})
    return snapshot.select(json_col).first()[0]
