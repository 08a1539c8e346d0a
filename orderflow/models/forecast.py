"""Seasonal forecast of hourly order volume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    hour,
    lit,
    try_divide,
    weekday,
    when,
)

from orderflow.functions.measures import sum_or_zero
from orderflow.functions.times import HOUR, day_of, timestamp_literal


def forecast_hours(
    hourly_trend: DataFrame,
    start: datetime,
    horizon: timedelta = timedelta(weeks=1),
    lookback: timedelta = timedelta(weeks=3),
) -> DataFrame:
    """Return ``predicted_count`` for each ``hour`` of the horizon from an hour-aligned ``start``.

    Each prediction is the hour-of-day mean times the ratio of the weekday mean to the overall
    mean. Over whole weeks this is the closed-form Poisson regression on hour and weekday.
    Hours without orders count as 0, except on days before the feed began.
    """
    hours = hourly_trend.sparkSession.range(
        -(lookback // HOUR), horizon // HOUR, numPartitions=1
    ).select((timestamp_literal(start) + col("id") * lit(HOUR)).alias("hour"))
    is_past = col("hour") < timestamp_literal(start)
    history = hourly_trend.filter(
        is_past & (col("hour") >= timestamp_literal(start - lookback))
    )
    hourly_counts = (
        hours.unionByName(history, allowMissingColumns=True)
        .groupBy("hour")
        .agg(sum_or_zero("order_count").alias("count"))
    )

    # These windows process one row per hour of the lookback and horizon, regardless of volume.
    global_window = Window.partitionBy()
    first_day = F.min(when(col("count") > 0, day_of("hour"))).over(global_window)
    observed = when(is_past & (day_of("hour") >= first_day), col("count"))
    mean = avg("observed")
    hourly_mean = mean.over(Window.partitionBy(hour("hour")))
    weekday_factor = try_divide(
        mean.over(Window.partitionBy(weekday("hour"))), mean.over(global_window)
    )
    predicted = coalesce(hourly_mean, lit(0.0)) * coalesce(weekday_factor, lit(1.0))
    return (
        hourly_counts.withColumn("observed", observed)
        .select("hour", predicted.alias("predicted_count"))
        .filter(~is_past)
    )
