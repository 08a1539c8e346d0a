"""Filters that prune a large table to the keys of a batch without shuffling the table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

#: Maximum rows in the Bloom filter, regardless of batch size. Each holds three 8-byte values.
FILTER_WORDS = 2**21

#: Number of batch rows collected to the driver to build an IN-list filter on their keys.
NAMED_ROWS = 200

# Offsets of the three bit positions within a key's 64-bit hash. The low bits select the word.
_BIT_NUMBER_OFFSETS = (40, 48, 56)


@dataclass(frozen=True)
class Reach:
    """Bounds on the stored rows a batch can affect, as predicates Spark pushes down to Parquet.

    ``named`` matches the keys of the batch's earliest rows. All remaining rows in the batch start
    at or after ``rest_from``, which is None if there are no remaining rows.
    """

    earliest: Column
    named: Column
    rest_from: Column | None

    @classmethod
    def of(
        cls,
        batch: DataFrame,
        key_col: str,
        time_col: str,
        in_list_rows: int = NAMED_ROWS,
    ) -> "Reach":
        """Compute the bounds from the batch's earliest rows by ``time_col``, in one small job."""
        key_type, time_type = (
            field.dataType for field in batch.select(key_col, time_col).schema
        )
        # Collect timestamps as strings so Python does not convert them to its local time zone.
        earliest_rows = (
            batch.orderBy(time_col)
            .select(key_col, col(time_col).cast("string"))
            .take(in_list_rows + 1)
        )
        timestamps = [row[1] for row in earliest_rows] or [None]
        supports_in_list = isinstance(key_type, StringType | IntegralType)
        return cls(
            lit(timestamps[0]).cast(time_type),
            (
                col(key_col).isin(sorted({row[0] for row in earliest_rows}))
                if supports_in_list
                else lit(True)
            ),
            (
                lit(timestamps[-1]).cast(time_type)
                if len(earliest_rows) > in_list_rows
                else None
            ),
        )

    def covers(self, row_end: Column) -> Column:
        """Return whether the batch may affect a stored row ending at ``row_end`` (null if open).

        This lets a small batch skip the row groups of other keys, and prevents a few very late rows
        in a large batch from forcing a scan of every row that has ended since.
        """
        is_recent = row_end.isNull() | (row_end >= self.earliest)
        if self.rest_from is None:
            return self.named & is_recent
        return (self.named & is_recent) | row_end.isNull() | (row_end >= self.rest_from)


def build_key_filter(
    batch: DataFrame,
    *keys: str,
    batch_time: Column | None = None,
    row_end: Column | None = None,
    words: int = FILTER_WORDS,
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps all rows whose ``keys`` occur in ``batch``, plus false positives.

    The key set grows with the batch and cannot be broadcast, so a blocked Bloom filter is broadcast
    instead: each key sets three bits in one of ``words`` 64-bit words. The false positive rate is
    about 1 in 8,500 for a batch of 1 million keys, and 1 in 17 for a batch of 20 million.

    Given the timestamps ``batch_time`` and ``row_end``, the filter also drops most rows that ended
    at or before their key's earliest time in the batch. A null ``row_end`` means the row is open.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, words)
    key_mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        [
            _bit_mask(shiftrightunsigned(key_hash, offset) % 64)
            for offset in _BIT_NUMBER_OFFSETS
        ],
    )
    agg_exprs = [bit_or(key_mask).alias("_bits")]
    is_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    if batch_time is not None and row_end is not None:
        agg_exprs.append(F.min(batch_time).alias("_earliest"))
        is_match &= coalesce(row_end > col("_earliest"), lit(True))
    bloom_filter = broadcast(batch.groupBy(word_index.alias("_word")).agg(*agg_exprs))
    return lambda df: df.join(bloom_filter, is_match, "left_semi")


def _bit_mask(bit_position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position.cast("int"))
