"""Change event counts over time, and the effect of a watermark on those counts."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from orderflow.functions.measures import (
    amount,
    rejection_rate,
    ratio_or_zero,
    sum_or_zero,
)
from orderflow.functions.row_changes import changes_between, is_retraction
from orderflow.functions.times import DAY, HOUR, day_of, hour_start, timestamp_literal
from orderflow.operators.timeline import Timeline, max_before
from orderflow.operators.versions import mark_events

#: How far the trends' watermark lags behind the latest order date.
WATERMARK_DELAY = timedelta(hours=2)

#: The window duration of the dashboard's rolling metrics.
ROLLING_WINDOW_DURATION = timedelta(hours=24)

#: The period length of each grain. A trend's period column is named after its grain.
GRAINS = {"hour": HOUR, "day": DAY}


def period_of(time_col: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start of its hour or to its date, depending on ``grain``."""
    return {"hour": hour_start, "day": day_of}[grain](time_col).alias(grain)


def compute_trend(events: DataFrame, grain: str) -> DataFrame:
    """Count events per period of ``order_date``."""
    return events.groupBy(period_of("order_date", grain)).agg(
        F.count("*").alias("order_count")
    )


def compute_closed_trend(
    events: DataFrame,
    grain: str,
    delay: timedelta = WATERMARK_DELAY,
    count: str | None = None,
) -> DataFrame:
    """Count events in the periods a stream would close after processing all ``events`` in one run.

    For input pre-aggregated within a period, ``count`` names the column with each row's event
    count, and ``order_date`` holds the latest date of those events.
    """
    periods = events.groupBy(period_of("order_date", grain)).agg(
        F.sum(count or lit(1)).alias("order_count"), F.max("order_date").alias("newest")
    )
    # This unpartitioned window has only one row per period, regardless of input volume.
    return (
        periods.withColumn("newest", F.max("newest").over(Window.partitionBy()))
        .filter(_period_end(grain) <= col("newest") - lit(delay))
        .drop("newest")
    )


def filter_recent_hours(hourly_trend: DataFrame, now: datetime) -> DataFrame:
    """Filter the unbounded hourly trend to the recent hours shown on the dashboard."""
    return hourly_trend.filter(
        col("hour") >= timestamp_literal(now - ROLLING_WINDOW_DURATION)
    )


def compute_rolling_rejections(rejected: DataFrame) -> DataFrame:
    """Emit each hour's rejection counts once for each of the 24 rolling windows containing it."""
    hours_back = explode(lit(list(range(ROLLING_WINDOW_DURATION // HOUR))))
    window_start = col("hour") - col("hours_back") * lit(HOUR)
    return (
        rejected.filter(col("rejected_at").isNotNull())
        .groupBy(period_of("rejected_at", "hour"), "rejection_reason")
        .agg(F.count("*").alias("rejection_count"))
        .withColumn("hours_back", hours_back)
        .select(
            window_start.alias("window_start"), "rejection_reason", "rejection_count"
        )
    )


def compute_exact_trends(versions: Timeline) -> DataFrame:
    """Aggregate events, distinct orders and amounts per hour and day, without a watermark."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_of("order_date", grain).cast("timestamp_ntz").alias("period_start"),
        )
        for grain in GRAINS
    ]

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        return (
            df.filter("is_event")
            .select("order_id", amount().alias("amount"), inline(array(*periods)))
            .groupBy("order_id", "grain", "period_start")
            .agg(F.count("*").alias("events"), F.sum("amount").alias("amount"))
        )

    return (
        mark_events(versions)
        .transform(aggregate_by_order)
        .rows.groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("order_count"),
            F.count("*").alias("distinct_orders"),
            F.sum("amount").alias("total_amount"),
        )
    )


def compute_restatements(
    stored: DataFrame, recomputed: DataFrame, grain: str
) -> DataFrame:
    """Return the row-level changes that turn a stored trend into the recomputed one."""
    count_struct = struct("order_count")
    return (
        stored.select(grain, count_struct.alias("old"))
        .join(recomputed.select(grain, count_struct.alias("new")), grain, "full")
        .select(grain, changes_between(col("old"), col("new")))
    )


def get_restated_counts(changes: DataFrame, grain: str) -> DataFrame:
    """Return ``old_count`` and ``new_count`` per period in a batch from ``compute_restatements``."""
    is_old = is_retraction()
    return changes.groupBy(grain).agg(
        sum_or_zero(when(is_old, col("order_count"))).alias("old_count"),
        sum_or_zero(when(~is_old, col("order_count"))).alias("new_count"),
    )


def compute_late_event_losses(
    events: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count the late events per day that each trend would drop if every load were a separate run."""
    loads = _aggregate_loads_with_max_event_time(events).withColumn(
        "day", day_of("hour")
    )
    return loads.groupBy("day").agg(
        F.sum("events").alias("event_count"),
        _sum_dropped("events", "hour", delay).alias("lost_hourly"),
        _sum_dropped("events", "day", delay).alias("lost_daily"),
    )


def compare_watermark_delays(
    events: DataFrame, delays_in_hours: Sequence[int]
) -> DataFrame:
    """Compute the events and amount the hourly trend would drop at each candidate watermark delay."""

    def build_loss_metrics(delay_hours: int) -> Column:
        lost_events = _sum_dropped("events", "hour", delay_hours * HOUR)
        return struct(
            lit(delay_hours).alias("delay_hours"),
            lost_events.alias("lost_events"),
            ratio_or_zero(lost_events, F.sum("events")).alias("lost_share"),
            _sum_dropped("amount", "hour", delay_hours * HOUR).alias("lost_amount"),
        )

    candidates = array(*map(build_loss_metrics, delays_in_hours)).alias("candidates")
    return (
        _aggregate_loads_with_max_event_time(events)
        .agg(candidates)
        .select(inline("candidates"))
    )


def compute_rolling_series(
    events: DataFrame, rejected: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute the rolling event count, rejection count and rate at each hour in ``[start, end]``."""
    arrivals = events.select(
        hour_start("event_ts").alias("hour"), lit(True).alias("is_event")
    ).union(rejected.select(hour_start("rejected_at"), lit(False)))
    hour_offsets = explode(sequence(lit(1), lit(ROLLING_WINDOW_DURATION // HOUR)))
    contributions = (
        arrivals.groupBy("hour")
        .agg(
            count_if("is_event").alias("order_count"),
            count_if(~col("is_event")).alias("rejection_count"),
        )
        .withColumn("hours_later", hour_offsets)
        .withColumn("as_of", col("hour") + col("hours_later") * lit(HOUR))
        .filter(col("as_of").between(timestamp_literal(start), timestamp_literal(end)))
    )
    hour_spine = events.sparkSession.range(
        (end - start) // HOUR + 1, numPartitions=1
    ).select((timestamp_literal(start) + col("id") * lit(HOUR)).alias("as_of"))
    return (
        hour_spine.unionByName(contributions, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("order_count", "rejection_count")
            ]
        )
        .withColumn("rejection_rate", rejection_rate("rejection_count", "order_count"))
    )


def _aggregate_loads_with_max_event_time(events: DataFrame) -> DataFrame:
    """Aggregate events by load and order hour, adding ``mark``: the latest preceding order date.

    Earlier hours of the same load also count towards ``mark``. That is harmless, since they
    precede the current row's hour and so cannot close that hour or its day.
    """
    loads = events.groupBy("event_ts", period_of("order_date", "hour")).agg(
        F.count("*").alias("events"),
        F.sum(amount()).alias("amount"),
        F.max("order_date").alias("newest"),
    )
    return (
        Timeline.single(loads, ["event_ts", "hour"])
        .scan(mark=max_before("newest"))
        .rows
    )


def _sum_dropped(measure: str, grain: str, delay: timedelta) -> Column:
    return sum_or_zero(
        when(_period_end(grain) <= col("mark") - lit(delay), col(measure))
    )


def _period_end(grain: str) -> Column:
    return col(grain).cast("timestamp_ntz") + lit(GRAINS[grain])
