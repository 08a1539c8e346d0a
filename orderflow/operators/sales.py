"""Order and revenue metrics by day, item and customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    row_number,
    struct,
    unix_date,
    when,
)

from orderflow.functions.measures import amount, sum_or_zero
from orderflow.functions.times import day_of
from orderflow.operators.combine import skew_safe_join
from orderflow.operators.graphs import connected_components
from orderflow.operators.ranges import aggregate_ranges
from orderflow.operators.summary import LEADERBOARD_SIZE
from orderflow.operators.timeline import (
    Timeline,
    lead_value,
    aggregate_over_key,
    sum_before,
)
from orderflow.operators.versions import mark_events
from orderflow.sources.scratch import materialize, materialize_with_metric


def daily_order_book(versions: Timeline) -> DataFrame:
    """Return end-of-day order count, quantity and amount for each day a version was created.

    Each version counts towards the days on which it is in effect. A running sum of deltas would be
    simpler, but one extreme quantity would degrade floating-point precision for every later day.
    """
    aggs = dict.fromkeys(("order_count", "total_quantity", "total_amount"), F.sum)
    epoch_day = unix_date(col("created_time").substr(1, 10).cast("date"))
    intervals, last_day = materialize_with_metric(
        versions.scan(stop=lead_value(epoch_day))
        .rows.withColumn("start", epoch_day)
        .filter(~col("start").eqNullSafe(col("stop")))
        .groupBy("start", "stop")
        .agg(
            count("*").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(amount()).alias("total_amount"),
        ),
        F.max("start"),
    )
    days_with_versions = intervals.select(col("start").alias("position"))
    return (
        aggregate_ranges(intervals.fillna({"stop": (last_day or 0) + 1}), [], **aggs)
        .join(days_with_versions, "position", "left_semi")
        .select(date_from_unix_date(col("position").cast("int")).alias("day"), *aggs)
    )


def compute_item_revenue(versions: Timeline) -> DataFrame:
    """Return each item's gross amount over all events, split into net and superseded amounts."""
    events = (
        mark_events(versions)
        .transform(lambda df: df.filter("is_event"))
        .scan(amended_at=lead_value("created_time"))
    )
    is_latest = col("amended_at").isNull()
    return events.rows.groupBy("item_name").agg(
        count("*").alias("event_count"),
        F.sum(amount()).alias("gross_amount"),
        count_if(is_latest).alias("order_count"),
        sum_or_zero(when(is_latest, amount())).alias("net_amount"),
        sum_or_zero(when(~is_latest, amount())).alias("superseded_amount"),
    )


def rank_daily_top_items(
    current_orders: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the ``k`` most ordered items per order day, with their share of that day's orders."""
    counts = current_orders.groupBy(day_of("order_date").alias("day"), "item_name").agg(
        count("*").alias("order_count")
    )
    day_totals = counts.groupBy("day").agg(F.sum("order_count").alias("day_total"))
    # Spark applies the rank filter before the shuffle, so no task has to hold all of a day's items.
    rank_window = Window.partitionBy("day").orderBy(desc("order_count"), "item_name")
    return (
        counts.withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= k)
        .join(day_totals, "day")
        .select(
            "day",
            "item_rank",
            "item_name",
            "order_count",
            (col("order_count") / col("day_total")).alias("day_share"),
        )
    )


def compute_median_prices(current_orders: DataFrame) -> DataFrame:
    """Compute each item's exact lower ``median_price`` and ``order_count`` from price counts."""
    price_counts = current_orders.groupBy("item_name", "unit_price").agg(
        count("*").alias("orders")
    )
    ranked = Timeline.split(
        materialize(price_counts), ["item_name"], ["unit_price"]
    ).scan(
        cheaper=sum_before("orders"), order_count=aggregate_over_key(F.sum, "orders")
    )
    median_rank = ceil(col("order_count") / 2)
    return ranked.rows.filter(
        median_rank.between(col("cheaper") + 1, col("cheaper") + col("orders"))
    ).select("item_name", col("unit_price").alias("median_price"), "order_count")


def find_price_outliers(
    current_orders: DataFrame, factor: float = 4.0, min_orders: int = 5
) -> DataFrame:
    """Return orders priced more than ``factor`` times above or below their item's median."""
    orders = materialize(current_orders.select("order_id", "item_name", "unit_price"))
    medians = compute_median_prices(orders).filter(col("order_count") >= min_orders)
    price = col("unit_price")
    median = col("median_price")
    return (
        skew_safe_join(orders, medians, ["item_name"])
        .filter((price > median * factor) | (price < median / factor))
        .select("order_id", "item_name", "unit_price", "median_price")
    )


def summarize_customers(current_orders: DataFrame) -> DataFrame:
    """Return each customer's order count, spend, first and last order dates and top item."""
    per_item = current_orders.groupBy("customer_id", "item_name").agg(
        count("*").alias("orders"),
        F.sum(amount()).alias("amount"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    return per_item.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("amount").alias("total_amount"),
        (F.sum("amount") / F.sum("orders")).alias("avg_order_value"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.min(struct(-col("orders"), "item_name"))["item_name"].alias("top_item"),
    )


def group_linked_customers(staged: DataFrame) -> DataFrame:
    """Group customer ids into connected components, linked transitively by shared orders.

    Each customer is linked only to the order's minimum customer id, which avoids all-pairs edges.
    """
    order_customers = materialize(staged.select("order_id", "customer_id").distinct())
    shared_orders = (
        order_customers.groupBy("order_id")
        .agg(F.min("customer_id").alias("a"), count("*").alias("buyers"))
        .filter(col("buyers") > 1)
    )
    edges = skew_safe_join(order_customers, shared_orders, ["order_id"])
    members = connected_components(edges.select("a", col("customer_id").alias("b")))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return skew_safe_join(members, groups, ["component"]).select(
        col("node").alias("customer_id"), "group_id", "group_size"
    )
