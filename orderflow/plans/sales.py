"""Sales, customer and volume analyses of ingested orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderflow.models.amendment_risk import score_new_orders
from orderflow.models.segments import customer_measures, segment_customers
from orderflow.operators import sales, sketches
from orderflow.operators.rules import valid_orders
from orderflow.operators.versions import build_order_versions
from orderflow.plans.common import read_current
from orderflow.plans.period import PERIOD_END
from orderflow.sources.archive import read_bronze

TRAINING_CUTOFF = datetime(2025, 3, 21)


def daily_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day size and value of the order book, counting each order once."""
    return sales.daily_order_book(build_order_versions(read_bronze(spark, data_dir)))


def item_revenue_gross_and_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each item's dashboard total into net revenue and double counting from amendments."""
    return sales.compute_item_revenue(
        build_order_versions(read_bronze(spark, data_dir))
    )


def daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most ordered items for each day."""
    return sales.rank_daily_top_items(read_current(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current orders that pass validation but whose price is an outlier for the item."""
    return sales.find_price_outliers(read_current(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard metrics over each customer's current orders."""
    return sales.summarize_customers(read_current(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs linked by order amendments, as they likely belong to the same buyer."""
    return sales.group_linked_customers(valid_orders(read_bronze(spark, data_dir)))


def customer_segments(
    spark: SparkSession, data_dir: str, *, now: datetime = PERIOD_END
) -> DataFrame:
    """Assign customers to five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(customer_measures(read_current(spark, data_dir), now))


def amendment_risk_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on initial submissions to predict early amendments, then score newer orders."""
    return score_new_orders(build_order_versions(read_bronze(spark, data_dir)), cutoff)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct orders and customers, plus trailing-week distinct customers."""
    return sketches.estimate_distinct_customers(
        valid_orders(read_bronze(spark, data_dir))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and upper order value quantiles, which the dashboard average hides."""
    return sketches.estimate_order_value_quantiles(read_current(spark, data_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order-date-to-ingestion delay quantiles per producer, to size the watermark."""
    return sketches.estimate_arrival_delay_quantiles(
        valid_orders(read_bronze(spark, data_dir))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hot keys among orders, customers and items, such as a repeatedly resent order."""
    fields = ["order_id", "customer_id", "item_name"]
    return sketches.estimate_frequent_values(read_bronze(spark, data_dir), fields)
