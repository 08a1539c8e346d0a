"""Replay archived rows through the streaming jobs in arrival order."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderflow.functions.times import timestamp_literal
from orderflow.session import create_isolated_session
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import AppendTable, create_empty_df, write_parquet


def replay(
    df: DataFrame, arrival_column: str, run_starts: Sequence[datetime | int]
) -> Iterator[tuple[int, StreamSource]]:
    """Yield ``(run_no, source)`` for each triggered run of a backfill, starting at 1.

    ``arrival_column`` holds a timestamp or sequence number. The first run gets the rows before
    ``run_starts[0]``, and each entry starts another run. Rows are partitioned by run in one pass and
    are otherwise unchanged. Each partition is added to the source only when its run is due, so
    watermarks advance as they did originally.
    """
    boundaries = [
        timestamp_literal(start) if isinstance(start, datetime) else start
        for start in run_starts
    ]
    started_flags = [(col(arrival_column) >= start).cast("int") for start in boundaries]
    folder = create_scratch_folder(df.sparkSession, "replay")
    staging_folder = folder / "waiting"
    # One concurrent writer per run avoids sorting each task's rows by run. Spark falls back to
    # sorting at the limit, so allow one extra. A union runs in the session of its first DataFrame.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(run_starts) + 2)}
    unsorted_df = create_empty_df(
        create_isolated_session(df.sparkSession, writer_conf), df.schema
    ).union(df)
    write_parquet(
        unsorted_df.withColumn("_run", sum(started_flags, lit(1))),
        staging_folder,
        ["_run"],
    )

    source_table = AppendTable(folder / "released", df.schema)
    for run_no in range(1, len(run_starts) + 2):
        run_partition = staging_folder / f"_run={run_no}"
        if run_partition.exists():
            run_partition.move_to(source_table.batch_folder(run_no))
        yield run_no, source_table.stream()
