"""Data quality reports on rejected rows, their sources and their recovery."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    nullif,
    struct,
    unix_date,
    when,
)

from orderflow.functions.measures import producer_folder, sum_or_zero
from orderflow.functions.times import day_of, seconds_between
from orderflow.operators.combine import union_by_name
from orderflow.operators.rules import validate
from orderflow.operators.timeline import (
    Timeline,
    min_after,
    aggregate_over_key,
    lag_value,
)
from orderflow.schemas import ORDER_FIELDS


def rejections_by_reason(rejected: DataFrame) -> DataFrame:
    """Return row, order and file counts, row share and time range per rejection reason."""
    per_reason = rejected.groupBy("rejection_reason").agg(
        count("*").alias("rejection_count"),
        count_distinct(nullif("order_id", lit(""))).alias("order_count"),
        count_distinct("_source_file").alias("file_count"),
        F.min("rejected_at").alias("first_rejected_at"),
        F.max("rejected_at").alias("last_rejected_at"),
    )
    # An unpartitioned window is safe here because there is only one row per rule.
    total_rejections = F.sum("rejection_count").over(Window.partitionBy())
    return per_reason.select(
        "rejection_reason",
        "rejection_count",
        (col("rejection_count") / total_rejections).alias("share"),
        "order_count",
        "file_count",
        "first_rejected_at",
        "last_rejected_at",
    )


def profile_fields(bronze: DataFrame) -> DataFrame:
    """Return null, empty and space-padded counts and the max length per ingest day and field."""

    def build_field_profile(name: str) -> Column:
        text = col(name) if ORDER_FIELDS[name] == "string" else lit(None).cast("string")
        return struct(
            lit(name).alias("field_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(text == "").alias("empty_count"),
            count_if(text.startswith(" ") | text.endswith(" ")).alias("padded_count"),
            F.max(length(text)).alias("max_length"),
        )

    return (
        bronze.groupBy(day_of("_ingest_ts").alias("day"))
        .agg(array(*map(build_field_profile, ORDER_FIELDS)).alias("fields"))
        .select("day", inline("fields"))
    )


def detect_rejection_spikes(
    validated: DataFrame,
    baseline_days: int = 7,
    factor: int = 2,
    min_rejections: int = 5,
) -> DataFrame:
    """Compute each producer's daily rejection rate and flag spikes over its trailing baseline."""
    daily_counts = validated.groupBy(
        producer_folder("_source_file").alias("folder"),
        day_of("_ingest_ts").alias("day"),
    ).agg(
        count("*").alias("row_count"), count("rejection_reason").alias("rejected_count")
    )
    lookback = (
        Window.partitionBy("folder")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    is_spike = (col("rejected_count") >= min_rejections) & (
        col("rejected_share") > factor * col("baseline_share")
    )
    return daily_counts.withColumns(
        {
            "rejected_share": col("rejected_count") / col("row_count"),
            "baseline_share": F.sum("rejected_count").over(lookback)
            / F.sum("row_count").over(lookback),
        }
    ).withColumn("is_spike", is_spike.eqNullSafe(True))


def rejection_recovery(bronze: DataFrame) -> DataFrame:
    """Report, per rejection reason, how often and how soon a valid row for the order followed."""
    valid_at = when(col("rejection_reason").isNull(), col("_ingest_ts"))
    # Null reasons sort first, so a valid row in the same load does not count as a recovery.
    arrivals = (
        Timeline.split(bronze, ["order_id"], ["_ingest_ts", "rejection_reason"])
        .transform(lambda df: validate(df.filter(col("order_id") != "")))
        .collapse(count("*").alias("rows"))
        .scan(
            recovered_at=min_after(valid_at),
            last_valid_at=aggregate_over_key(F.max, valid_at),
        )
    )
    recovered_rows = F.sum(when(col("recovered_at").isNotNull(), col("rows")))
    total_wait_seconds = F.sum(
        col("rows") * seconds_between("_ingest_ts", "recovered_at")
    )
    lost_order_id = when(col("last_valid_at").isNull(), col("order_id"))
    return (
        arrivals.rows.filter(col("rejection_reason").isNotNull())
        .groupBy("rejection_reason")
        .agg(
            F.sum("rows").alias("rejected_rows"),
            coalesce(recovered_rows, lit(0)).alias("recovered_rows"),
            (total_wait_seconds / recovered_rows).alias("avg_wait_seconds"),
            count_distinct(lost_order_id).alias("lost_orders"),
        )
    )


def find_outages(bronze: DataFrame, min_duration: timedelta) -> DataFrame:
    """Find ingestion gaps of at least ``min_duration``, with the row count of the next load."""
    loads = bronze.groupBy(col("_ingest_ts").alias("resumed_at")).agg(
        count("*").alias("backlog_rows")
    )
    gap_minutes = seconds_between("last_load_at", "resumed_at") / 60
    return (
        Timeline.single(loads, ["resumed_at"])
        .scan(last_load_at=lag_value("resumed_at"))
        .rows.filter(col("resumed_at") - col("last_load_at") >= lit(min_duration))
        .select(
            "last_load_at", "resumed_at", gap_minutes.alias("minutes"), "backlog_rows"
        )
    )


def count_rows(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named ``dataset`` with its ``row_count``."""
    counts = [
        df.agg(lit(name).alias("dataset"), count("*").alias("row_count"))
        for name, df in datasets.items()
    ]
    return union_by_name(*counts)


def reconcile_layers(validated: DataFrame, marked_versions: DataFrame) -> DataFrame:
    """Count each day's ingested rows by outcome: rejected, duplicate, resent, new or amendment."""
    day = day_of("_ingest_ts").alias("day")
    is_first_version = col("prior_values").isNull()
    ingest_counts = validated.groupBy(day).agg(
        count("*").alias("landed_rows"),
        count("rejection_reason").alias("rejected_rows"),
    )
    version_counts = marked_versions.groupBy(day).agg(
        count_if(~col("is_event")).alias("resent_versions"),
        count_if(is_first_version).alias("new_orders"),
        count_if(col("is_event") & ~is_first_version).alias("amendments"),
    )
    counts = union_by_name(ingest_counts, version_counts)
    totals = counts.groupBy("day").agg(
        *[sum_or_zero(name).alias(name) for name in counts.columns[1:]]
    )
    version_cols = [col(name) for name in version_counts.columns[1:]]
    duplicate_count = col("landed_rows") - col("rejected_rows") - sum(version_cols)
    return totals.select(
        "day",
        "landed_rows",
        "rejected_rows",
        duplicate_count.alias("repeated_rows"),
        *version_cols
    )
