"""Parquet tables with exactly-once writes from ``foreachBatch``.

A table is a folder partitioned by ``batch=N``. Each batch is staged under ``_pending``, which Spark
readers ignore, and committed by renaming it into place. Writes are therefore atomic and idempotent:
a committed batch that Structured Streaming replays after a failure is detected and skipped.
Like streaming checkpoints, this requires a single writer and a file system with atomic rename.
Nothing is ever deleted; ``superseded`` lists what a retention job may remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lit, max_by
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from orderflow.schemas import HIGH_CARDINALITY_FIELDS
from orderflow.sources.location import Location
from orderflow.sources.streams import StreamSource

BATCH_COLUMN = "batch"

#: The batch ID of a table's initial load. Streaming batch IDs start at 0.
SEED_BATCH = -1

#: Called with the table, batch ID and row count just before a batch is committed.
#: Delivery is at-least-once: a batch may be reported again after a failure.
WriteListener = Callable[["Table", int, int], None]

# Spark cannot split a row group. With Parquet's 128 MB default, a batch written by few tasks would
# limit parallelism in every downstream layer.
_ROW_GROUP_BYTES = 8 * 2**20


def write_parquet(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet with small row groups, so that reads can use many more tasks than the write."""
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in HIGH_CARDINALITY_FIELDS
    }
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES).options(
        **encoding_options
    )
    writer.partitionBy(*partition_by).parquet(folder.uri)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).select(inline(lit(None).cast(ArrayType(schema)))).limit(0)


class Table:
    """A table stored as a folder of numbered batches. Subclasses define how batches are combined.

    ``optional_columns`` returns additional columns and may grow as the schema evolves. Committed
    batches are never rewritten: missing optional columns are read as null.
    """

    def __init__(
        self,
        location: Location,
        schema: str | StructType,
        on_write: WriteListener | None = None,
        *,
        partition_by: Sequence[str] = (),
        optional_columns: Callable[[], Sequence[StructField]] = tuple,
    ):
        self.location = location
        self._declared_schema = schema
        self._partition_by = partition_by
        self._on_write = on_write
        self._optional_columns = optional_columns

    @property
    def name(self) -> str:
        """The name of the table's folder."""
        return self.location.name

    @property
    def schema(self) -> StructType:
        """The table schema, including optional columns."""
        return StructType([*self._fixed_columns, *self._optional_columns()])

    def identity(self) -> str:
        """Return an ID that changes if the table is dropped and recreated at the same location."""
        id_file = self.location / "_table_id"
        if not id_file.exists():
            id_file.write_text(uuid.uuid4().hex)
        return id_file.read_text()

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those below ``before``."""
        return [
            n
            for n in self.location.numbered_children(BATCH_COLUMN)
            if before is None or n < before
        ]

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch."""
        return max([SEED_BATCH, *self.batch_ids()]) + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self.batch_folder(batch_id).exists()

    def batch_folder(self, batch_id: int) -> Location:
        """Return the folder for a batch, whether or not it exists yet."""
        return self.location / f"{BATCH_COLUMN}={batch_id}"

    def write(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        before_commit: Callable[[], None] | None = None,
    ) -> bool:
        """Write a batch, using the next ID by default. Return False if it was already committed.

        ``before_commit`` runs after the rows are staged. If it raises, the batch is not committed.
        """
        if batch_id is None:
            batch_id = self.next_batch_id()
        if self.has_batch(batch_id):
            return False
        observation = Observation()
        if self._on_write:
            df = df.observe(observation, count("*").alias("rows"))
        staging_folder = self.location / "_pending" / uuid.uuid4().hex
        write_parquet(self._laid_out(df), staging_folder, self._partition_by)
        if self._on_write:
            self._on_write(self, batch_id, observation.get["rows"])
        if before_commit:
            before_commit()
        staging_folder.move_to(self.batch_folder(batch_id))
        return True

    def read_batches(self, *batch_ids: int) -> DataFrame:
        """Read the given committed batches."""
        return self._scan(batch_ids).drop(BATCH_COLUMN)

    def read_folders(
        self, folders: Sequence[Location], session: SparkSession | None = None
    ) -> DataFrame:
        """Read the given batch or partition folders, including the ``batch`` column."""
        spark = session or self.location.spark
        schema = self._schema_with_batch()
        if not folders:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.location.uri)
        return reader.parquet(*[folder.uri for folder in folders]).select(*schema.names)

    def stream(self) -> StreamSource:
        """Return a stream that delivers the rows of each batch once."""
        return self._numbered_stream().transform(lambda df: df.drop(BATCH_COLUMN))

    def stream_batches(self) -> StreamSource:
        """Return a stream for stateless flows that scan each micro-batch multiple times.

        Spark decodes all columns of a streamed batch on every scan. This source streams only batch
        IDs and loads the rows with a batch read, so each scan reads only the data it needs.
        """

        def fetch(batch_ids_df: DataFrame) -> DataFrame:
            folders = [
                self.batch_folder(n)
                for (n,) in sorted(batch_ids_df.distinct().collect())
            ]
            return self.read_folders(folders, batch_ids_df.sparkSession).drop(
                BATCH_COLUMN
            )

        batch_id_stream = self._numbered_stream().transform(
            lambda df: df.select(BATCH_COLUMN)
        )
        return replace(batch_id_stream, fetch=fetch)

    def _numbered_stream(self) -> StreamSource:
        schema = self._schema_with_batch()
        return StreamSource.of_files(
            lambda reader: reader.schema(schema).parquet(self.location.uri),
            self.identity(),
        ).transform(lambda df: df.select(*schema.names))

    @cached_property
    def _fixed_columns(self) -> StructType:
        schema = self._declared_schema
        return StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table schema, filling missing optional columns with nulls."""
        optional_types = {
            field.name: field.dataType for field in self._optional_columns()
        }
        nulls = {
            name: lit(None).cast(optional_types[name])
            for name in optional_types.keys() - df.columns
        }
        return df.withColumns(nulls).select(*self._fixed_columns.names, *optional_types)

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.read_folders(
            [self.batch_folder(batch_id) for batch_id in batch_ids]
        )

    def _schema_with_batch(self) -> StructType:
        return StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])


class AppendTable(Table):
    """An append-only table whose contents are the union of all its batches."""

    def read(self, since: int | None = None) -> DataFrame:
        """Read all committed rows, or only those from batch ``since`` onward."""
        return self.read_batches(
            *[n for n in self.batch_ids() if since is None or n >= since]
        )

    def insert(self, df: DataFrame) -> None:
        """Append rows from outside the table's flow, using a negative batch ID to avoid collisions."""
        self.write(df, min([SEED_BATCH, *self.batch_ids()]) - 1)

    def inserted(self) -> DataFrame:
        """Read the rows added by ``insert``."""
        return self.read_batches(*self.batch_ids(before=SEED_BATCH))


class SnapshotTable(Table):
    """A table in which each batch is a full snapshot that replaces the previous one."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one before a given batch."""
        return self.read_batches(*self.batch_ids(before)[-1:])

    def refresh(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new snapshot and read it back."""
        self.write(df)
        return self.read()

    def upsert(self, updates_df: DataFrame, keys: Sequence[str], batch_id: int) -> bool:
        """Write a snapshot with ``updates_df`` upserted by ``keys``. Intended for aggregate tables."""
        value_columns = [name for name in self.schema.names if name not in keys]
        previous_df = self.read(before=batch_id).withColumn("_is_new", lit(False))
        merged_df = (
            updates_df.select(*self.schema.names, lit(True).alias("_is_new"))
            .unionByName(previous_df)
            .groupBy(*keys)
            .agg(*[max_by(name, "_is_new").alias(name) for name in value_columns])
        )
        return self.write(merged_df, batch_id)

    def superseded(self) -> list[Location]:
        """List snapshot folders no longer needed for reads or for replaying the last batch."""
        return [self.batch_folder(batch_id) for batch_id in self.batch_ids()[:-2]]


class TotalsTable(SnapshotTable):
    """Incremental sums by ``keys`` over a source table, versioned by the last processed batch ID."""

    def __init__(
        self,
        location: Location,
        schema: str,
        on_write: WriteListener | None = None,
        *,
        keys: Sequence[str],
    ):
        super().__init__(location, schema, on_write)
        self._keys = keys

    def catch_up(
        self,
        source: Table,
        compute_metrics: Callable[[DataFrame], DataFrame],
        **rollup_keys: Column,
    ) -> DataFrame:
        """Add the metrics from unprocessed batches of ``source`` and return the updated totals.

        ``rollup_keys`` replace key columns to roll up totals to a coarser grain.
        """
        processed_ids = self.batch_ids()
        new_ids = [
            n for n in source.batch_ids() if not processed_ids or n > processed_ids[-1]
        ]
        if new_ids:
            metrics_df = compute_metrics(source.read_batches(*new_ids)).unionByName(
                self.read()
            )
            sums = [
                F.sum(name).alias(name)
                for name in metrics_df.columns
                if name not in self._keys
            ]
            self.write(
                metrics_df.withColumns(rollup_keys).groupBy(*self._keys).agg(*sums),
                new_ids[-1],
            )
        return self.read()
