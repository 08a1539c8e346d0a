"""Raw JSON file ingestion and reports on inbound producer data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderflow import schemas
from orderflow.operators import records
from orderflow.operators.rules import validate
from orderflow.plans.common import collect_output_by_run
from orderflow.plans.period import RUN_STARTS
from orderflow.sources.archive import read_table, stream_table
from orderflow.sources.bronze import BronzeTable
from orderflow.sources.landing import create_file_table_feed, split_lines
from orderflow.sources.replay import replay
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.tables import AppendTable, SnapshotTable
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.bursts import append_closed_bursts, read_open_bursts
from orderflow.streaming.ingest import ingest_files


def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Ingest all records into bronze with typed fields and provenance, without validation."""
    bronze = BronzeTable(Warehouse.at(spark, root).root / "bronze")
    feed = create_file_table_feed(stream_table(spark, data_dir, "inbound_files"))
    ingest_files(feed, bronze).awaitTermination()
    return bronze.read().select(
        "_source_file", "line_no", *schemas.ORDER_FIELDS, "is_malformed", "_ingest_ts"
    )


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Evolve the bronze schema over several runs; return each new field, its run and fill rate."""
    bronze = BronzeTable(create_scratch_folder(spark, "bronze"))
    ingested_df = collect_output_by_run(
        replay(_read_inbound_files(spark, data_dir), "landed_at", run_starts),
        lambda file_stream: ingest_files(create_file_table_feed(file_stream), bronze),
        bronze,
    )
    return records.summarize_added_field_usage(
        ingested_df.filter("NOT is_malformed"), bronze.filled_fields()
    )


def inbound_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each JSON field's type from all records and count type mismatches."""
    return records.infer_schema(split_lines(_read_inbound_files(spark, data_dir)))


def validate_json_records(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Validate each line using its native JSON types, storing the raw text of rejected lines."""
    is_rejected = col("rejection_reason").isNotNull()
    validated_df = _parse_and_validate_files(
        _read_inbound_files(spark, data_dir)
    ).select(
        col("_source_file").alias("file_path"),
        "line_no",
        "order_id",
        "rejection_reason",
        when(is_rejected, col("line")).alias("raw_line"),
        when(is_rejected, "quarantine").otherwise("accepted").alias("route"),
    )
    folder = Warehouse.at(spark, root).root / "judged_lines"
    table = SnapshotTable(folder, validated_df.schema, partition_by=["route"])
    return table.refresh(validated_df).drop("raw_line", "route")


def inbound_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, record count and accepted count per file, including empty and corrupt files."""
    files_df = _read_inbound_files(spark, data_dir)
    return records.audit_files(files_df, _parse_and_validate_files(files_df))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files uploaded under a new name, which exactly-once file ingestion misses."""
    return records.find_duplicate_files(_read_inbound_files(spark, data_dir))


def file_arrival_bursts_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Sessionize file arrivals by producer to measure the latency of the quiet-period trigger."""
    folder = create_scratch_folder(spark, "bursts")
    bursts_table = AppendTable(folder / "bursts", schemas.ARRIVAL_BURSTS)
    for _, file_stream in replay(
        _read_inbound_files(spark, data_dir), "landed_at", run_starts
    ):
        append_closed_bursts(
            file_stream, folder / "checkpoint", bursts_table
        ).awaitTermination()
    return bursts_table.read().unionByName(read_open_bursts(folder / "checkpoint"))


def _read_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbound_files")


def _parse_and_validate_files(files_df: DataFrame) -> DataFrame:
    return validate(records.parse_records(split_lines(files_df)))
