"""Predict the probability that a new order is amended soon, using only its first submission."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    when,
    xxhash64,
)

from orderflow.functions.measures import producer_folder
from orderflow.functions.times import timestamp_literal, parse_iso, seconds_between
from orderflow.operators.timeline import Timeline, aggregate_over_key
from orderflow.operators.versions import mark_events
from orderflow.sources.scratch import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)

#: An order counts as amended if its values change within this interval after its first version.
AMENDMENT_HORIZON = timedelta(hours=72)

_NUM_HASHED_FEATURES = 2**13


def labelled_orders(versions: Timeline) -> DataFrame:
    """Return each order's first version with its ``created_at`` time and ``amended`` label."""
    is_first = col("prior_values").isNull()
    change_time = when(col("is_event") & ~is_first, col("created_time"))
    is_amended = parse_iso("first_change") <= col("created_at") + lit(AMENDMENT_HORIZON)
    return (
        mark_events(versions)
        .scan(first_change=aggregate_over_key(F.min, change_time))
        .rows.filter(is_first)
        .withColumn("created_at", parse_iso("created_time"))
        .withColumn("amended", is_amended.eqNullSafe(True))
    )


def score_new_orders(versions: Timeline, cutoff: datetime) -> DataFrame:
    """Return ``risk`` and the actual outcome for orders first created at or after ``cutoff``.

    A logistic regression is trained on orders whose amendment horizon ends before the cutoff, so
    their labels were known by then. If there are no such orders, every risk is 0.5.
    """
    features = _features()
    is_training = col("created_at") < timestamp_literal(cutoff - AMENDMENT_HORIZON)
    orders, training_count = materialize_with_metric(
        labelled_orders(versions)
        .withColumns(features)
        .select("order_id", "created_at", "amended", *features),
        count_if(is_training),
    )
    new_orders = orders.filter(col("created_at") >= timestamp_literal(cutoff))
    if not training_count:
        return new_orders.select("order_id", "amended", lit(0.5).alias("risk"))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    # Aggregate identical examples into one weighted row, so each solver pass reads far fewer rows.
    examples = materialize(
        orders.filter(is_training).groupBy(*features, "amended").count()
    )
    model = _fit(hasher.transform(examples), training_count)
    risk = vector_to_array(col("probability"))[1]
    return model.transform(hasher.transform(new_orders)).select(
        "order_id", "amended", risk.alias("risk")
    )


def _fit(examples: DataFrame, order_count: int) -> LogisticRegressionModel:
    # Regularisation has the weight of a fixed number of orders, shrinking rare items to the mean.
    estimator = LogisticRegression(
        weightCol="count", regParam=10 / order_count, standardization=False, maxIter=20
    )
    model = estimator.fit(examples.withColumn("label", col("amended").cast("int")))
    # A newly fitted model serialises its session into every scoring task, which fails once that
    # session has observed metrics. Saving and reloading the model leaves only its coefficients.
    folder = create_scratch_folder(examples.sparkSession, "model")
    model.save(folder.uri)
    return LogisticRegressionModel.load(folder.uri)


def _features() -> dict[str, Column]:
    """Build categorical features. Numbers are binned on a log scale, which also dampens outliers."""

    def log2_bin(value: Column) -> Column:
        return floor(log2(greatest(value, lit(1)))).cast("string")

    return {
        "producer": producer_folder("_source_file"),
        "item": xxhash64("item_name").cast("string"),
        "quantity_band": log2_bin(col("quantity")),
        "price_band": log2_bin(col("unit_price")),
        "submission_delay_band": log2_bin(seconds_between("order_date", "created_at")),
        "landing_delay_band": log2_bin(seconds_between("created_at", "_ingest_ts")),
    }
