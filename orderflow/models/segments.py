"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import sys
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from orderflow.functions.measures import amount
from orderflow.functions.times import day_of, timestamp_literal
from orderflow.sources.scratch import materialize_with_metric

MEASURES = ("order_count", "total_amount", "idle_days")


def customer_measures(current_orders: DataFrame, now: datetime) -> DataFrame:
    """Return each customer's order count, total amount and calendar days since the last order."""
    idle_days = datediff(day_of(timestamp_literal(now)), day_of(F.max("order_date")))
    return current_orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.sum(amount()).alias("total_amount"),
        greatest(idle_days, lit(0)).alias("idle_days"),
    )


def segment_customers(
    measures: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``segment`` by running k-means on the standardised logarithms of the ``MEASURES``."""
    moments = [
        struct(
            avg(_safe_log1p(name)).alias("mean"),
            stddev_pop(_safe_log1p(name)).alias("deviation"),
        )
        for name in MEASURES
    ]
    customers, statistics = materialize_with_metric(measures, array(*moments))
    if not any(stddev for _, stddev in statistics):
        return customers.withColumn("segment", lit(0))

    scaled_features = {
        f"_{name}": (_safe_log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, statistics)
    }
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    feature_vectors = assembler.transform(customers.withColumns(scaled_features))
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        feature_vectors
    )
    return model.transform(feature_vectors).drop("features", *scaled_features)


def _safe_log1p(name: str) -> Column:
    """Return ``ln(1 + x)``, capped to stay finite if a sum of amounts has overflowed."""
    return log1p(least(col(name), lit(sys.float_info.max)))
