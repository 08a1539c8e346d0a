"""Union and join helpers for DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from orderflow.sources.scratch import materialize


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_safe_join(
    df: DataFrame, aggregated_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` with an aggregate grouped by ``join_keys``, tolerating skewed keys.

    An aggregate that is joined directly keeps its partitioning, which prevents Spark from splitting
    a skewed partition. Once materialized, it is broadcast if its size on disk is within Spark's
    threshold, and otherwise goes through a regular join whose skewed partitions are split.
    """
    return df.join(materialize(aggregated_df), list(join_keys))
