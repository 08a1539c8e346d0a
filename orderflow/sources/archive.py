"""Readers for an archive: a folder that holds each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from orderflow import schemas
from orderflow.sources.location import Location
from orderflow.sources.streams import StreamSource

ARCHIVE_TABLES = {
    "inbound_files": schemas.INBOUND_FILES,
    "bronze_orders": schemas.LANDED_ORDERS,
    "order_history": schemas.HISTORY,
    "order_lookups": schemas.LOOKUPS,
    "run_events": schemas.RUN_EVENTS,
    "published_snapshots": schemas.PUBLISHED_SNAPSHOTS,
    "events": schemas.USER_EVENTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived table stored as either a single file or a folder of files."""
    return spark.read.schema(ARCHIVE_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived bronze orders, which are typed but not validated."""
    return read_table(spark, data_dir, "bronze_orders")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> StreamSource:
    """Return a streaming source that reads an archived table in place."""
    # The file source accepts a single file only as a glob, hence the braces.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return StreamSource.of_files(
        lambda reader: reader.schema(ARCHIVE_TABLES[name]).parquet(pattern),
        Location(spark, f"{data_dir}/{name}.parquet").identity(),
    )
