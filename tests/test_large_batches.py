"""Tests that large batches are processed in parallel and scans avoid unnecessary work."""

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, spark_partition_id

from orderflow import schemas
from orderflow.sources.replay import replay
from orderflow.sources.tables import AppendTable
from orderflow.streaming.flow import append_rows, start_flow
from tests.support import delete_last_commit, make_df, staged, values
from tests.test_physical_plans import get_query_plan


def test_replay_batch_written_by_one_task_is_read_in_parallel(spark, folder):
    df = spark.range(0, 250_000, 1, 1).select(
        "id", sha2(F.hex("id"), 512).alias("order_id")
    )
    _, source = next(replay(df, "id", [240_000]))
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        counts_df = batch_df.groupBy(spark_partition_id()).count()
        partition_sizes.extend(row["count"] for row in counts_df.collect())

    start_flow(
        source, folder / "checkpoint", [], record_partition_sizes
    ).awaitTermination()
    assert sum(partition_sizes) == 240_000
    assert max(partition_sizes) < 120_000


def test_dictionary_encoding_applies_to_item_name_but_not_order_id(spark, tables):
    tables.staged.write(make_df(spark, [staged()] * 100, schemas.STAGED).coalesce(1))
    (file,) = Path(tables.staged.batch_folder(0).uri).glob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    has_dictionary = {
        column["path_in_schema"]: column["has_dictionary_page"] for column in columns
    }
    assert has_dictionary["item_name"] and not has_dictionary["order_id"]


def test_batch_key_scan_prunes_other_columns(spark, tables):
    tables.staged.write(make_df(spark, [staged()], schemas.STAGED))
    read_schemas = []

    def record_read_schemas(batch_df, _):
        read_schemas.extend(
            re.findall(
                "ReadSchema: (.*)",
                get_query_plan(batch_df.select("order_id"), "formatted"),
            )
        )

    source = tables.staged.stream_batches()
    start_flow(
        source, tables.checkpoint("keys"), [], record_read_schemas
    ).awaitTermination()
    assert read_schemas == ["struct<order_id:string>"]


def test_stream_batches_resumes_from_checkpoint_and_delivers_exactly_once(
    spark, folder
):
    source_table, target_table = (
        AppendTable(folder / name, "id bigint") for name in ("table", "copy")
    )

    def run_stream(source):
        doubled = source.transform(lambda df: df.withColumn("id", col("id") * 2))
        append_rows(doubled, folder / "checkpoint", target_table).awaitTermination()

    source_table.write(spark.range(2))
    run_stream(source_table.stream())
    source_table.write(spark.range(0))
    run_stream(source_table.stream_batches())
    source_table.write(spark.range(1, 3))
    source_table.insert(spark.range(3, 4))
    run_stream(source_table.stream_batches())
    delete_last_commit(folder / "checkpoint")
    run_stream(source_table.stream_batches())
    assert values(target_table.read()) == [(0,), (2,), (2,), (4,), (6,)]
