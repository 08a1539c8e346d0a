"""Aggregate overlapping integer ranges per position, without a range join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
)

_POSITIONS_PER_CHUNK = 4_096


def aggregate_ranges(
    ranges: DataFrame, keys: Sequence[str], **aggs: Callable[[str], Column]
) -> DataFrame:
    """Return one row per key and covered ``position``, aggregating the ranges that cover it.

    Ranges are half-open: ``[start, stop)``. ``aggs`` maps each value column to an aggregate
    function that can be reapplied to its own partial results, such as ``F.sum`` or ``F.max``.

    As in a segment tree, every range is split into a few aligned blocks whose sizes are powers of
    two, and identical blocks are aggregated before they are exploded. The cost scales with
    ``(ranges + positions) * log(length)``, regardless of how much the ranges overlap.
    """
    start, stop = col("start"), col("stop")

    def aggregate_by(df: DataFrame, *cols: Column | str) -> DataFrame:
        return df.groupBy(*keys, *cols).agg(
            *[f(name).alias(name) for name, f in aggs.items()]
        )

    blocks = aggregate_by(
        _split_into_aligned_blocks(ranges.filter(start < stop)), "start", "stop"
    )
    # Split long blocks into chunks first to spread the explode across many tasks.
    chunks = aggregate_by(
        blocks.withColumn(
            "start", explode(sequence(start, stop - 1, lit(_POSITIONS_PER_CHUNK)))
        ),
        "start",
        least(stop, start + _POSITIONS_PER_CHUNK).alias("stop"),
    )
    return aggregate_by(
        chunks.withColumn("position", explode(sequence(start, stop - 1))), "position"
    )


def _split_into_aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Split each range into disjoint, aligned power-of-two blocks, at most two of each size."""
    start = col("start")
    stop = col("stop")
    size = col("_size")
    index = col("_index")
    levels = sequence(lit(0), length(F.bin(stop - start)) - 1)
    start_idx = ceil(start / size)
    stop_idx = floor(stop / size)
    # A block is needed if it lies inside the range while its sibling does not.
    boundary_blocks = array(
        when(pmod(start_idx, 2) == 1, start_idx),
        when(pmod(stop_idx, 2) == 1, stop_idx - 1),
    )
    return (
        ranges.withColumn("_level", explode(levels))
        .withColumn("_size", F.pow(2, "_level").cast("bigint"))
        .filter(start_idx < stop_idx)
        .withColumn("_index", explode(boundary_blocks))
        .filter(index.isNotNull())
        .withColumns({"start": index * size, "stop": (index + 1) * size})
    )
