"""Read inbound JSON files as numbered lines: ``file_path``, ``landed_at``, ``line_no`` and ``line``."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    floor,
    monotonically_increasing_id,
    posexplode,
    split,
)
from pyspark.sql.streaming import DataStreamReader

from orderflow.functions.times import to_utc_ntz, timestamp_literal
from orderflow.sources.location import Location
from orderflow.sources.scratch import materialize
from orderflow.sources.splits import repartition_if_few_splits
from orderflow.sources.streams import StreamSource

_LINES_PER_CHUNK = 1_000

#: Larger backlogs are ingested in multiple batches, so a failure only requires retrying one.
MAX_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class InboundFeed:
    """A stream of inbound files and a function that converts each micro-batch to non-blank lines."""

    source: StreamSource
    to_lines: Callable[[DataFrame], DataFrame]


def create_landing_folder_feed(
    spark: SparkSession,
    path: str,
    now: datetime | None = None,
    *,
    use_file_times: bool = False,
    max_files_per_batch: int | None = None,
    max_bytes_per_batch: int = MAX_BATCH_BYTES,
) -> InboundFeed:
    """Create a feed that reads each file under ``path`` once, including those in subfolders.

    ``landed_at`` is ``now`` if given, otherwise the batch timestamp. That timestamp is taken after
    file listing, so recent orders do not appear future-dated, and it is stable across replays. For
    backfills, ``use_file_times`` uses each file's modification time instead. Large files are split
    across tasks. ``max_files_per_batch`` overrides ``max_bytes_per_batch``.
    """
    if use_file_times:
        landed_at = to_utc_ntz("_metadata.file_modification_time")
    else:
        landed_at = timestamp_literal(now) if now else to_utc_ntz(current_timestamp())
    if max_files_per_batch:
        rate_limit = {"maxFilesPerTrigger": max_files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": max_bytes_per_batch}

    def read_lines(reader: DataStreamReader) -> DataFrame:
        lines = reader.options(
            recursiveFileLookup=True, lineSep="\n", **rate_limit
        ).text(path)
        return lines.select(
            col("_metadata.file_path").alias("file_path"),
            landed_at.alias("landed_at"),
            col("_metadata.file_block_start").alias("block"),
            col("value").alias("line"),
        )

    return InboundFeed(
        StreamSource.of_files(read_lines, Location(spark, path).identity()),
        _add_line_numbers,
    )


def create_file_table_feed(source: StreamSource) -> InboundFeed:
    """Create a feed from a stream with one row per file: ``file_path``, ``landed_at`` and ``content``."""
    return InboundFeed(source, split_lines)


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into non-blank lines with their original 1-based line numbers."""
    lines = files.select(
        "file_path",
        "landed_at",
        posexplode(split("content", "\n")).alias("index", "line"),
    )
    chunk_id = floor(col("index") / _LINES_PER_CHUNK)
    return repartition_if_few_splits(
        _drop_blank_lines(lines), "file_path", chunk_id
    ).select("file_path", "landed_at", (col("index") + 1).alias("line_no"), "line")


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add line numbers to files read in blocks, without sorting or collecting the lines.

    Lines get the same consecutive IDs each time a batch is read. A first pass computes each block's
    offset between ID and line number. The offsets are materialized so that Spark knows their size
    and can broadcast them instead of shuffling the lines.
    """
    block_keys = ["file_path", "block"]
    lines = lines.withColumn("line_id", monotonically_increasing_id())
    last_line_no = F.sum("line_count").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets_df = materialize(
        lines.groupBy(*block_keys)
        .agg(count("*").alias("line_count"), F.max("line_id").alias("last_line_id"))
        .select(*block_keys, (last_line_no - col("last_line_id")).alias("offset"))
    )
    line_no = (col("line_id") + col("offset")).cast("int")
    return (
        _drop_blank_lines(lines)
        .join(offsets_df, block_keys, "left")
        .select("file_path", "landed_at", line_no.alias("line_no"), "line")
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line").rlike(r"[^ \t\r]"))
