"""Top-k selection, globally or per key, without shuffling all candidates to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, row_number, spark_partition_id


def rank_top_k(
    df: DataFrame, k: int, rank_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, ranked from 1 in a leading ``rank_col`` column.

    Each partition keeps its local top ``k``; only the final ``k`` rows are ranked.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias(rank_col), "*")


def rank_top_k_distinct(
    df: DataFrame, k: int, rank_col: str, *order_by: Column | str
) -> DataFrame:
    """Apply ``rank_top_k`` to the distinct rows. Only exact duplicates may tie on ``order_by``.

    Only each partition's top ``k`` ranks are deduplicated, so the other rows are never shuffled.
    """
    local_rank = dense_rank().over(Window.partitionBy("_task").orderBy(*order_by))
    ranked = df.withColumn("_task", spark_partition_id()).withColumn(
        "_place", local_rank
    )
    candidates = ranked.filter(col("_place") <= k).drop("_task", "_place")
    return rank_top_k(candidates.distinct(), k, rank_col, *order_by)


def select_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle, so every task emits
    one row per key and hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", rank).filter("_place = 1").drop("_place")
