"""Tests that rows with a hot key are spread across partitions, using synthetic skewed data."""

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from orderflow.llm import queries
from orderflow.llm.simhash import near_duplicate_groups
from orderflow.llm.url_filters import apply_url_rules
from orderflow.session import create_isolated_session
from tests.llm.corpus import table

ROW_COUNT = 24_000
HOT_KEY_PREDICATE = "id % 10 > 0"


@pytest.fixture
def numbers(strained_spark):
    """Return an ID range in a session with AQE skew thresholds cut from hundreds of MB to KB."""
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    return create_isolated_session(strained_spark, skew_conf).range(0, ROW_COUNT, 1, 8)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition of ``df``."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == ROW_COUNT
    return max(partition_ids.value_counts().field("counts").to_pylist()) / ROW_COUNT


def test_url_rules_handle_skewed_url(numbers):
    url = format_string(
        "http://a.net/es/%d", when(expr(HOT_KEY_PREDICATE), -1).otherwise(col("id"))
    )
    schema = "host string, path string, verdict string"
    rules = table(numbers.sparkSession, queries.URL_RULES, schema)
    assert (
        max_partition_fraction(apply_url_rules(numbers.withColumn("url", url), rules))
        < 0.5
    )


def test_near_duplicate_groups_handle_skewed_group(numbers):
    text = when(expr(HOT_KEY_PREDICATE), "the same").otherwise(col("id").cast("string"))
    docs = numbers.select(col("id").alias("doc_id"), text.alias("text"))
    assert max_partition_fraction(near_duplicate_groups(docs)) < 0.5


def test_training_mix_handles_skewed_source(numbers):
    source = when(expr(HOT_KEY_PREDICATE), "web").otherwise("books").alias("source")
    docs = numbers.select(
        col("id").alias("doc_id"), lit("two words").alias("text"), source
    )
    assert max_partition_fraction(queries.training_mix(docs).allocation()) < 0.5
