"""Repartitioning to spread expensive per-row work across all cores."""

from pyspark.sql import Column, DataFrame


def repartition_if_few_splits(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Hash-partition newly read input by ``cols`` across all cores, unless it has enough splits.

    JSON compresses so well that a few splits, or one very large row, can represent a lot of work.
    With more than two splits per core the load balances itself, so the shuffle is skipped.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *cols)
        if df.rdd.getNumPartitions() <= 2 * parallelism
        else df
    )
