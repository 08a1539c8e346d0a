"""Skew-aware window functions over each key's ordered rows, even if one key has a third of them.

``Window.partitionBy(key)`` sends all rows of a key to one task. A ``Timeline`` does that only for
ordinary keys, which then need a single shuffle however many steps follow. The rows of a hot key
are split into slices by sequence. Each slice is windowed independently, and values from outside
the slice come from a second, small window over one summary row per slice.

Both parts are repartitioned by row count. By default, Spark would size partitions by compressed
bytes, and so give one task millions of a hot key's nearly identical rows to sort.

Both paths give the same result, so the choice of hot keys affects only performance.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from orderflow.operators.ranking import select_first_per_key
from orderflow.sources.scratch import (
    materialize,
    materialize_with_metric,
    get_scratch_root,
)

#: Session config: the approximate minimum row count of a hot key.
HOT_KEY_ROWS_CONF = "spark.orderflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 40_000

#: Session config: the approximate maximum number of rows sorted by one task.
TASK_ROWS_CONF = "spark.orderflow.taskRows"
DEFAULT_TASK_ROWS = 250_000

# The sample fraction is chosen to draw about this many rows of the smallest hot key.
_SAMPLES_PER_HOT_KEY = 50
# Slices are hash-partitioned, which is balanced only with several slices per task.
_SLICES_PER_TASK = 4
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class _WindowOrdering:
    """Window specs partitioned by ``partition`` and ordered by ``sequence``."""

    partition: Sequence[str]
    sequence: Sequence[str]

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.partition)

    @property
    def forward(self) -> WindowSpec:
        return self.whole.orderBy(*self.sequence)

    @property
    def earlier(self) -> WindowSpec:
        return self.forward.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def later(self) -> WindowSpec:
        # Sort descending, because an unbounded following frame takes quadratic time.
        descending = self.whole.orderBy(*[desc(name) for name in self.sequence])
        return descending.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation on ``value`` over the rows that share a key.

    ``window`` computes it over rows, and again over slices. ``summarize`` aggregates a slice to one
    value, given the rows' positions. ``combine`` merges the results from inside and outside a slice.
    """

    value: Column | str
    window: Callable[[Column | str, _WindowOrdering], Column]
    summarize: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column | str) -> WindowMeasure:
    """``value`` in the previous row; null in a key's first row. ``value`` must not be null."""
    return WindowMeasure(value, lambda v, w: lag(v).over(w.forward), max_by, coalesce)


def lead_value(value: Column | str) -> WindowMeasure:
    """``value`` in the next row; null in a key's last row. ``value`` must not be null."""
    return WindowMeasure(value, lambda v, w: lead(v).over(w.forward), min_by, coalesce)


def sum_before(value: Column | str) -> WindowMeasure:
    """The sum of ``value`` over the key's preceding rows, or 0 if there are none."""

    def window(v: Column | str, w: _WindowOrdering) -> Column:
        return coalesce(F.sum(v).over(w.earlier), lit(0))

    return WindowMeasure(value, window, lambda v, _: F.sum(v), operator.add)


def count_before() -> WindowMeasure:
    """The number of preceding rows with the same key."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> WindowMeasure:
    """The maximum of ``value`` over the key's preceding rows."""
    return WindowMeasure(
        value, lambda v, w: F.max(v).over(w.earlier), lambda v, _: F.max(v), greatest
    )


def min_after(value: Column | str) -> WindowMeasure:
    """The minimum of ``value`` over the key's following rows."""
    return WindowMeasure(
        value, lambda v, w: F.min(v).over(w.later), lambda v, _: F.min(v), least
    )


def aggregate_over_key(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> WindowMeasure:
    """``F.sum``, ``F.min`` or ``F.max`` of ``value`` over all rows of the key."""
    return WindowMeasure(
        value,
        lambda v, w: agg_func(v).over(w.whole),
        lambda v, _: agg_func(v),
        lambda _, over_all_slices: over_all_slices,
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key, estimated from a small sample.

    A hot key has more rows than the average task, or more than ``TASK_ROWS_CONF`` allows. Only the
    largest keys are returned, at most one per shuffle partition of the session.
    """
    return _estimate_key_skew(df, keys).hot_keys


@dataclass(frozen=True)
class _KeySkewStats:
    """The hashes of the hot keys, and estimated row counts for the hot and ordinary keys."""

    hot_keys: list[int]
    hot_rows: float
    ordinary_rows: float


def _estimate_key_skew(df: DataFrame, keys: Sequence[str]) -> _KeySkewStats:
    min_rows = _get_hot_key_threshold(df)
    min_samples = min(min_rows, _SAMPLES_PER_HOT_KEY)
    fraction = min_samples / min_rows
    num_partitions = _get_shuffle_partitions(df)
    # The rollup adds the total sample size under a null hash.
    sample_counts = dict(
        df.select(*keys)
        .sample(fraction, seed=0)
        .rollup(xxhash64(*keys))
        .count()
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    sample_size = sample_counts.pop(None, 0)
    threshold = max(
        min_samples,
        min(sample_size / num_partitions, _get_rows_per_task(df) * fraction),
    )
    hot_counts = {
        key_hash: count
        for key_hash, count in sample_counts.items()
        if count >= threshold
    }
    hot_total = sum(hot_counts.values())
    return _KeySkewStats(
        sorted(hot_counts), hot_total / fraction, (sample_size - hot_total) / fraction
    )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by key and ordered by sequence, split into an ordinary and a hot part.

    Keys and ``slice_by`` must be non-null by the time ``scan`` is called.
    ``ordinary_tasks`` and ``hot_tasks`` are None for a part small enough for default partitioning.
    """

    keys: Sequence[str]
    sequence: Sequence[str]
    slice_by: Column | None
    ordinary: DataFrame | None
    hot: DataFrame | None
    ordinary_tasks: int | None = None
    hot_tasks: int | None = None
    is_dealt: bool = False

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        sequence: Sequence[str],
        *,
        slice_by: Column | None = None,
        probe: DataFrame | None = None,
    ) -> Timeline:
        """Detect hot keys with one small job and separate their rows from the rest.

        ``slice_by`` is an order-preserving bucketing of the sequence with a bounded number of rows
        per key and bucket, such as the hour of a timestamp with second precision. Without it,
        evenly sized slices come from range partitioning, which is more expensive. ``probe`` is a
        DataFrame with the same keys that is cheaper to read than ``df``.
        """
        if slice_by is None:
            # Range slices need scratch storage. Fail fast rather than when a key first becomes hot.
            get_scratch_root(df.sparkSession)
        skew = _estimate_key_skew(df if probe is None else probe, keys)
        task_counts = _estimate_task_count(
            df, skew.ordinary_rows
        ), _estimate_task_count(df, skew.hot_rows)
        if not skew.hot_keys:
            return cls(keys, sequence, slice_by, df, None, *task_counts)
        # Spark infers these null checks for one side of the slice join only. Adding them explicitly
        # keeps both sides identical, so the hot rows are read and shuffled only once.
        not_null = [
            isnotnull(value) for value in (*keys, slice_by) if value is not None
        ]
        is_hot = reduce(operator.and_, not_null, xxhash64(*keys).isin(skew.hot_keys))
        return cls(
            keys,
            sequence,
            slice_by,
            df.filter(~is_hot),
            df.filter(is_hot),
            *task_counts,
        )

    @classmethod
    def single(cls, df: DataFrame, sequence: Sequence[str]) -> Timeline:
        """Materialize all rows as one sequence, treated as hot if its row count is large enough."""
        df, row_count = materialize_with_metric(df, F.count("*"))
        ordinary, hot = (
            (df, None) if row_count < _get_hot_key_threshold(df) else (None, df)
        )
        return cls(
            (),
            sequence,
            None,
            ordinary,
            hot,
            hot_tasks=_estimate_task_count(df, row_count),
        )

    @property
    def rows(self) -> DataFrame:
        """The union of the ordinary and hot parts."""
        parts = [part for part in (self.ordinary, self.hot) if part is not None]
        return reduce(lambda left, right: left.unionByName(right), parts)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply ``func`` to both parts. It must not combine rows of different keys."""
        return self._apply(func, func)

    def collapse(self, *aggregates: Column) -> Timeline:
        """Aggregate the rows that share a key and sequence value."""
        return self._reduce(
            lambda df: df.groupBy(*self.keys, *self.sequence).agg(*aggregates)
        )

    def keep_first(self, *order_by: Column | str) -> Timeline:
        """Deduplicate on key and sequence value, keeping the first row by ``order_by``."""
        return self._reduce(
            lambda df: select_first_per_key(df, [*self.keys, *self.sequence], *order_by)
        )

    def scan(self, *extra_keys: str, **measures: WindowMeasure) -> Timeline:
        """Add a column per measure, partitioning the window by the keys and any ``extra_keys``."""
        keys = [*self.keys, *extra_keys]
        return (self._dealt() if self.ordinary_tasks else self)._apply(
            lambda df: _with_measures(
                df, _WindowOrdering(keys, self.sequence), measures
            ),
            lambda df: self._scan_in_slices(df, keys, measures),
        )

    def _scan_in_slices(
        self, df: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        sliced = self._with_slice(df)
        slice_keys = [*keys, _SLICE_COLUMN]
        position = struct(*self.sequence)
        summaries = sliced.groupBy(*slice_keys).agg(
            *[
                m.summarize(m.value, position).alias(name)
                for name, m in measures.items()
            ]
        )
        slice_ordering = _WindowOrdering(keys, [_SLICE_COLUMN])
        cross_slice = struct(
            *[m.window(n, slice_ordering).alias(n) for n, m in measures.items()]
        )
        combined = {
            n: m.combine(col(n), col("_outside")[n]) for n, m in measures.items()
        }
        if self.hot_tasks:
            sliced = sliced.repartition(self.hot_tasks, *slice_keys)
        return (
            _with_measures(sliced, _WindowOrdering(slice_keys, self.sequence), measures)
            .join(
                summaries.select(*slice_keys, cross_slice.alias("_outside")),
                slice_keys,
                "left",
            )
            .withColumns(combined)
            .drop(_SLICE_COLUMN, "_outside")
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        if self.slice_by is not None:
            return df.withColumn(_SLICE_COLUMN, self.slice_by)
        slice_count = _SLICES_PER_TASK * _get_shuffle_partitions(df)
        partitioned = df.repartitionByRange(slice_count, *self.keys, *self.sequence)
        # Range boundaries are nondeterministic across evaluations, so materialize the slices.
        return materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))

    def _reduce(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        # A hot key's duplicates are reduced before the shuffle.
        return self._dealt().transform(func)

    def _dealt(self) -> Timeline:
        """Repartition the ordinary rows by key once, so that later steps reuse the partitioning."""
        if self.is_dealt or self.ordinary is None:
            return self
        count_args = [self.ordinary_tasks] if self.ordinary_tasks else []
        return replace(
            self,
            ordinary=self.ordinary.repartition(*count_args, *self.keys),
            is_dealt=True,
        )

    def _apply(self, ordinary_func: Callable, hot_func: Callable) -> Timeline:
        return replace(
            self,
            ordinary=None if self.ordinary is None else ordinary_func(self.ordinary),
            hot=None if self.hot is None else hot_func(self.hot),
        )


def _with_measures(
    df: DataFrame, ordering: _WindowOrdering, measures: dict[str, WindowMeasure]
) -> DataFrame:
    return df.withColumns(
        {name: m.window(m.value, ordering) for name, m in measures.items()}
    )


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def _get_rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def _estimate_task_count(df: DataFrame, row_count: float) -> int | None:
    """Return the task count, rounded up to a multiple of the cores, or None if one task suffices."""
    required_tasks = row_count / _get_rows_per_task(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(required_tasks / cores) * cores if required_tasks > 1 else None


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
