"""Input and output helpers shared by several plans."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.combine import union_by_name
from orderflow.operators.rules import valid_orders
from orderflow.operators.versions import detect_change_events, get_latest_versions
from orderflow.sources.archive import read_bronze
from orderflow.sources.replay import replay
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import AppendTable, SnapshotTable
from orderflow.sources.warehouse import Warehouse


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived orders and return their change events."""
    return detect_change_events(read_bronze(spark, data_dir))


def read_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each archived order."""
    return get_latest_versions(valid_orders(read_bronze(spark, data_dir)))


def replay_staged(
    spark: SparkSession, data_dir: str, run_starts: Sequence[datetime]
) -> Iterator[tuple[int, StreamSource]]:
    """Replay the valid archived orders as a stream, one run at a time in ingestion order."""
    return replay(valid_orders(read_bronze(spark, data_dir)), "_ingest_ts", run_starts)


def collect_output_by_run(
    runs: Iterable[tuple[int, StreamSource]],
    start_query: Callable[[StreamSource], StreamingQuery],
    output: AppendTable,
) -> DataFrame:
    """Execute the query once per run and return ``output`` with the ``run_no`` that wrote each row."""
    run_outputs = []
    for run_no, source in runs:
        first_batch_id = output.next_batch_id()
        start_query(source).awaitTermination()
        run_outputs.append(
            output.read(since=first_batch_id).withColumn("run_no", lit(run_no))
        )
    return union_by_name(*run_outputs)


def overwrite_and_read_table(
    df: DataFrame, root: str | None, table_name: str
) -> DataFrame:
    """Overwrite ``table_name`` under ``root`` with ``df`` and read it back."""
    folder = Warehouse.at(df.sparkSession, root).root / table_name
    return SnapshotTable(folder, df.schema).refresh(df)
