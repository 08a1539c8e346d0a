"""A merge-on-read Parquet table for large keyed datasets, updated by appending row-level changes."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructField

from orderflow.functions.row_changes import INSERT, is_retraction
from orderflow.sources.location import Location
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import BATCH_COLUMN, SEED_BATCH, Table, WriteListener

#: The partition column. A retraction copies the row it retracts, so both share a partition.
PARTITION_COLUMN = "part"

#: A compacted segment is rewritten only when newer changes reach this fraction of its size.
_REWRITE_THRESHOLD = 0.25


class _CompactedChanges(NamedTuple):
    """A segment: the compacted changes to one partition from batches ``since`` through ``last``."""

    last: int
    part: str
    since: int
    folder: Location


class ChangeTable(Table):
    """A table whose merges write only changed rows. ``stream`` provides its change data feed.

    Each change has a ``change_type`` and optional metadata columns, which ``notes`` maps from name
    to type. An update is stored as two changes, a pre-image and a post-image. Files are partitioned
    by the column expression ``part`` and sorted by ``keys``.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        on_write: WriteListener | None = None,
        *,
        keys: Sequence[str],
        part: Column | None = None,
        notes: Mapping[str, str] | None = None,
        optional_columns: Callable[[], Sequence[StructField]] = tuple,
        compact_after: int = 24,
    ):
        self._change_columns = {"change_type": "string", **(notes or {})}
        metadata_ddl = [
            f"{name} {data_type}" for name, data_type in self._change_columns.items()
        ]
        storage_schema = ", ".join(
            [*metadata_ddl, schema, f"{PARTITION_COLUMN} string"]
        )
        super().__init__(
            location,
            storage_schema,
            on_write,
            partition_by=[PARTITION_COLUMN],
            optional_columns=optional_columns,
        )
        self._keys = keys
        self._part = lit("whole") if part is None else part
        self._compact_after = compact_after
        self._compacted = Table(
            location / "_compacted" / "changes",
            f"{storage_schema}, _since bigint",
            partition_by=[PARTITION_COLUMN, "_since"],
            optional_columns=optional_columns,
        )

    def changes(self) -> DataFrame:
        """Return the full change log, including the ``batch`` column."""
        return self._scan(self.batch_ids()).drop(PARTITION_COLUMN)

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot just before a given batch.

        ``only`` is a filter applied before any shuffle. It may use any predicate on the data
        columns, and a predicate on ``part`` enables partition pruning.
        """
        segments = self._folds(before)
        batch_ids = self._unfolded(before)
        changes_df = self._changes_in(segments, batch_ids)
        if only and (segments or batch_ids):
            changes_df = only(changes_df)
        needs_merge = len({*batch_ids, *(segment.last for segment in segments)}) > 1
        snapshot_df = (
            self._standing(changes_df)
            if needs_merge
            else changes_df.filter(~is_retraction())
        )
        return snapshot_df.drop(BATCH_COLUMN, PARTITION_COLUMN, *self._change_columns)

    def stream_inserts(self) -> StreamSource:
        """Return the change feed filtered to inserts."""
        return self.stream().transform(
            lambda df: df.filter(col("change_type") == INSERT)
        )

    def seed(self, df: DataFrame) -> bool:
        """Write the initial rows of a new table as inserts."""
        null_metadata = {
            name: lit(None).cast(data_type)
            for name, data_type in self._change_columns.items()
        }
        return self.write(
            df.withColumns({**null_metadata, "change_type": lit(INSERT)}), SEED_BATCH
        )

    def write(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        before_commit: Callable[[], None] | None = None,
    ) -> bool:
        """Write a batch of changes, and compact once ``compact_after`` batches have accumulated."""
        written = super().write(df, batch_id, before_commit)
        batch_ids = self._unfolded()
        if len(set(batch_ids) - {SEED_BATCH}) >= self._compact_after:
            self._compact(batch_ids)
        return written

    def superseded(self) -> list[Location]:
        """List segments replaced before the last compaction. Change feed batches are always retained."""
        last_compaction = max(self._compacted.batch_ids(), default=None)
        retained_segments = self._folds() + self._folds(before=last_compaction)
        return [
            segment.folder
            for segment in self._all_folds()
            if segment not in retained_segments
        ]

    def _laid_out(self, df: DataFrame) -> DataFrame:
        aligned_df = super()._laid_out(df.withColumn(PARTITION_COLUMN, self._part))
        return aligned_df.sortWithinPartitions(PARTITION_COLUMN, *self._keys)

    def _compact(self, batch_ids: list[int]) -> None:
        """Compact the batches with each partition's earlier segments that meet the rewrite threshold."""
        partition_bytes: Counter[str] = Counter()
        for batch_id in batch_ids:
            for folder in self.batch_folder(batch_id).glob(f"{PARTITION_COLUMN}=*"):
                partition_bytes[_parse_partition_value(folder.name)] += folder.size()
        start_ids, segments_to_rewrite = {}, []
        for segment in self._folds():
            if segment.part in partition_bytes and segment.part not in start_ids:
                if partition_bytes[segment.part] < _REWRITE_THRESHOLD * (
                    size := segment.folder.size()
                ):
                    start_ids[segment.part] = segment.last + 1
                else:
                    partition_bytes[segment.part] += size
                    segments_to_rewrite.append(segment)

        since_exprs = [
            when(col(PARTITION_COLUMN) == part, start)
            for part, start in start_ids.items()
        ]
        changes_df = self._changes_in(segments_to_rewrite, batch_ids)
        changes_df = changes_df.withColumn(
            "_since", coalesce(*since_exprs, lit(SEED_BATCH))
        )
        # Retain retractions that may still apply to an earlier segment. Always retain new ones,
        # so that even an emptied partition gets a segment that supersedes its previous ones.
        should_retain = (col("_since") > SEED_BATCH) | (
            col(BATCH_COLUMN) >= batch_ids[0]
        )
        retractions_df = changes_df.filter(is_retraction() & should_retain)
        merged_df = (
            self._standing(changes_df)
            .unionByName(retractions_df)
            .repartitionByRange(PARTITION_COLUMN, *self._keys)
        )
        sorted_df = merged_df.sortWithinPartitions(
            PARTITION_COLUMN, "_since", *self._keys
        )
        self._compacted.write(sorted_df, batch_ids[-1])

    def _standing(self, changes_df: DataFrame) -> DataFrame:
        upserts_df = changes_df.filter(~is_retraction())
        retractions_df = changes_df.filter(is_retraction())
        keys_match = [
            col(f"kept.{key}") == col(f"gone.{key}")
            for key in (*self._keys, PARTITION_COLUMN)
        ]
        is_later = col(f"gone.{BATCH_COLUMN}") > col(f"kept.{BATCH_COLUMN}")
        return upserts_df.alias("kept").join(
            retractions_df.alias("gone"), [*keys_match, is_later], "left_anti"
        )

    def _changes_in(
        self, segments: list[_CompactedChanges], batch_ids: list[int]
    ) -> DataFrame:
        changes_df = self._scan(batch_ids)
        if not segments:
            return changes_df
        compacted_df = self._compacted.read_folders(
            [segment.folder for segment in segments]
        )
        return changes_df.unionByName(compacted_df.drop("_since"))

    def _unfolded(self, before: int | None = None) -> list[int]:
        last_compacted_id = max(self._compacted.batch_ids(before), default=-math.inf)
        return [
            batch_id
            for batch_id in self.batch_ids(before)
            if batch_id > last_compacted_id
        ]

    def _folds(self, before: int | None = None) -> list[_CompactedChanges]:
        """Return the segments not superseded by a later compaction, newest first."""
        active_segments, covered_from = [], {}
        for segment in self._all_folds():
            if segment.last < covered_from.get(
                segment.part, math.inf if before is None else before
            ):
                active_segments.append(segment)
                covered_from[segment.part] = segment.since
        return active_segments

    def _all_folds(self) -> list[_CompactedChanges]:
        segments = []
        for folder in self._compacted.location.glob(
            f"{BATCH_COLUMN}=*/{PARTITION_COLUMN}=*/_since=*"
        ):
            last, part, since = map(_parse_partition_value, folder.uri.split("/")[-3:])
            segments.append(_CompactedChanges(int(last), part, int(since), folder))
        return sorted(segments, key=lambda segment: -segment.last)


def _parse_partition_value(partition_folder: str) -> str:
    return partition_folder.partition("=")[2]
