"""Streaming deduplication of order values."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.trends import WATERMARK_DELAY
from orderflow.schemas import VALUE_FIELDS
from orderflow.sources.location import Location
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import AppendTable, SnapshotTable
from orderflow.streaming.flow import start_flow

_COLUMNS = ["order_id", *VALUE_FIELDS]


def deduplicate_values(
    staged: StreamSource,
    checkpoint: Location,
    remembered: SnapshotTable,
    output: AppendTable,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each order's distinct values once, dropping rows at or before the watermark.

    Unlike change events, this omits reverts to earlier values. The result matches ``withWatermark``
    followed by ``dropDuplicates``, but that shuffles every duplicate of a row to one task. This flow
    deduplicates before the shuffle and keeps values newer than the watermark in ``remembered``.
    """
    watermark_table = SnapshotTable(checkpoint / "watermark", "watermark timestamp_ntz")

    def filter_by_watermark(df: DataFrame, watermark_df: DataFrame) -> DataFrame:
        return df.filter(coalesce(col("order_date") > watermark_df.scalar(), lit(True)))

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = remembered.read(before=batch_id)
        watermark_df = watermark_table.read(before=batch_id)
        output.write(
            filter_by_watermark(batch_df, watermark_df)
            .distinct()
            .join(seen_df, _COLUMNS, "left_anti"),
            batch_id,
        )
        new_df = output.read_batches(batch_id)
        candidates_df = watermark_df.union(
            new_df.select(col("order_date") - lit(delay))
        )
        watermark_table.write(
            candidates_df.agg(F.max("watermark").alias("watermark")), batch_id
        )
        remembered.write(
            filter_by_watermark(
                seen_df.union(new_df), watermark_table.read_batches(batch_id)
            ),
            batch_id,
        )

    value_stream = staged.transform(lambda df: df.select(*_COLUMNS))
    return start_flow(value_stream, checkpoint, [remembered, output], deduplicate_batch)
