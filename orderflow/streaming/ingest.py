"""Ingest inbound files into the bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.records import find_new_field_names, parse_records
from orderflow.sources.bronze import BronzeTable
from orderflow.sources.landing import InboundFeed
from orderflow.streaming.flow import start_flow


def ingest_files(
    feed: InboundFeed, bronze: BronzeTable, keep_raw_lines: bool = False
) -> StreamingQuery:
    """Ingest the records of each new file exactly once.

    The schema evolves to include a new field in the first batch where it has a value. The raw line
    is kept if the order's fields do not fully capture it, or always if ``keep_raw_lines`` is set.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if bronze.has_batch(batch_id):
            return
        lines_df = feed.to_lines(batch_df)
        bronze.widen(find_new_field_names(lines_df, bronze.added_fields()))
        records_df = bronze.with_added_columns(parse_records(lines_df))
        if keep_raw_lines:
            records_df = records_df.withColumn("_raw_line", col("line"))
        bronze.write(records_df, batch_id)

    return start_flow(feed.source, bronze.checkpoint, [bronze], process_batch)
