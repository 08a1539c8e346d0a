"""Approximate aggregates that shuffle fixed-size, mergeable sketches instead of raw values."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from orderflow.functions.measures import amount, producer_folder
from orderflow.functions.times import day_of

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# The quantile rank error is at most 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2_000
# The count error for a frequent value is under 0.05% of the row count.
_MAX_TRACKED_VALUES = 6_000
_MERGE_GROUPS = 256


def estimate_distinct_customers(staged: DataFrame) -> DataFrame:
    """Count rows and estimate distinct orders and customers per order day.

    Distinct customers are also estimated over a trailing 7-day window.
    """
    daily_sketches = staged.groupBy(day_of("order_date").alias("day")).agg(
        count("*").alias("rows"),
        hll_sketch_estimate(hll_sketch_agg("order_id", _DISTINCT_PRECISION)).alias(
            "orders"
        ),
        hll_sketch_agg("customer_id", _DISTINCT_PRECISION).alias("customers"),
    )

    def get_same_day_value(value: Column) -> Column:
        return F.max(when(col("days_later") == 0, value))

    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("day"))
        .agg(
            get_same_day_value(col("rows")).alias("row_count"),
            get_same_day_value(col("orders")).alias("distinct_orders"),
            get_same_day_value(hll_sketch_estimate("customers")).alias(
                "distinct_customers"
            ),
            hll_sketch_estimate(hll_union_agg("customers")).alias(
                "distinct_customers_7d"
            ),
        )
        .filter(col("row_count").isNotNull())
    )


def estimate_order_value_quantiles(current_orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per order day."""
    return current_orders.groupBy(day_of("order_date").alias("day")).agg(
        count("*").alias("order_count"), *_quantile_columns(amount())
    )


def estimate_arrival_delay_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate quantiles of the order-to-ingest delay per producer, in whole seconds."""
    delay_seconds = (col("_ingest_ts") - col("order_date")).cast("bigint")
    return staged.groupBy(producer_folder("_source_file").alias("folder")).agg(
        count("*").alias("row_count"),
        count_if(delay_seconds > timedelta(hours=2).seconds).alias("over_two_hours"),
        *_quantile_columns(delay_seconds),
    )


def estimate_frequent_values(
    df: DataFrame, fields: list[str], min_share: float = 0.0045
) -> DataFrame:
    """Estimate which values make up at least ``min_share`` of each string field's non-null rows."""
    # Sketches are merged in two stages, so that no task has to merge one from every input split.
    merge_group = pmod(spark_partition_id(), _MERGE_GROUPS)
    max_tracked = lit(_MAX_TRACKED_VALUES)
    sketches = (
        df.unpivot([], fields, "field_name", "value")
        .filter(col("value").isNotNull())
        .withColumn("merge_group", merge_group)
        .groupBy("field_name", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", "value", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        .groupBy("field_name")
        .agg(
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("rows").alias("rows"),
        )
    )
    max_candidates = lit(int(2 / min_share))
    top_values = call_function("approx_top_k_estimate", "sketch", max_candidates)
    return (
        sketches.select("field_name", "rows", inline(top_values))
        .filter(col("count") >= min_share * col("rows"))
        .select(
            "field_name",
            col("item").alias("field_value"),
            col("count").alias("estimated_rows"),
        )
    )


def _quantile_columns(value: Column) -> list[Column]:
    """Build one aggregate column per entry in ``QUANTILES``, all from a single sketch."""
    estimates = percentile_approx(value, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
