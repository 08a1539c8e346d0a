"""Generic SCD Type 2 history for any source table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderflow.functions.evaluation import is_sortable
from orderflow.operators.history import is_current
from orderflow.operators.versions import VersioningSpec, mark_events
from orderflow.sources.change_table import ChangeTable
from orderflow.sources.location import Location
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import create_empty_df
from orderflow.streaming.flow import start_flow
from orderflow.streaming.history import merge_batch

_SCD2_COLUMNS = ("start_at", "end_at", "is_current", "is_change")


class Type2History:
    """SCD Type 2 history of a source with the given ``schema``.

    Stores one row per version, however late it arrives. A version is identified by ``keys`` and
    ``sequence``; rows with a null in either are dropped. Among duplicates of a version, the first
    to arrive is kept, and ties within a batch are broken by the remaining columns, ascending in
    schema order. Change detection compares the ``tracked`` columns (by default all remaining
    columns), minus the ``excluded`` ones.

    Source columns may have any name and type. They are stored in a struct, separate from the
    table's own columns.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        *,
        keys: Sequence[str],
        sequence: str,
        tracked: Sequence[str] | None = None,
        excluded: Sequence[str] = (),
    ):
        self._others = [name for name in schema.names if name not in (*keys, sequence)]
        if unknown_cols := sorted({*(tracked or ()), *excluded} - {*self._others}):
            raise ValueError(
                f"{unknown_cols[0]} is not one of the columns {self._others}"
            )
        if not keys:
            raise ValueError("a history needs at least one key column")

        def to_sortable_expr(name: str) -> str:
            field_path = f"record.{_quote_identifier(name)}"
            return (
                field_path
                if is_sortable(schema[name].dataType)
                else f"to_json({field_path})"
            )

        tracked_cols = self._others if tracked is None else tracked
        self._keys = {f"key_{index}": name for index, name in enumerate(keys)}
        self._sequence = sequence
        self._versioning = VersioningSpec(
            list(self._keys),
            "start_at",
            schema[sequence].dataType.simpleString(),
            tracked=[
                to_sortable_expr(name) for name in tracked_cols if name not in excluded
            ],
            precedence=[to_sortable_expr(name) for name in self._others],
        )
        template_df = self._packed(create_empty_df(location.spark, schema)).selectExpr(
            "*", "start_at AS end_at"
        )
        self.table = ChangeTable(
            location,
            template_df.schema.toNullable().toDDL(),
            keys=[*self._keys, "start_at"],
            part=self._versioning.partition(),
        )

    def maintain(self, source: StreamSource, checkpoint: Location) -> StreamingQuery:
        """Merge new rows from ``source`` into the history. Replaying a batch is a no-op."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            merge_batch(self.table, batch_df, batch_id, self._versioning)

        return start_flow(
            source.transform(self._packed), checkpoint, [self.table], process_batch
        )

    def read(self) -> DataFrame:
        """Return the keys, the SCD2 columns and the remaining source columns.

        The SCD2 columns are ``start_at``, ``end_at``, ``is_current`` and ``is_change``. A source
        column with one of these names is prefixed with ``source_``. ``is_change`` compares each
        version with its immediate predecessor at read time.
        """

        def restore_column(stored_col: str, name: str) -> Column:
            return col(stored_col).alias(
                f"source_{name}" if name.lower() in _SCD2_COLUMNS else name
            )

        versions = self._versioning.timeline(self.table.read(), "start_at")
        return mark_events(versions, self._versioning.tracked).rows.select(
            *[
                restore_column(stored_col, name)
                for stored_col, name in self._keys.items()
            ],
            "start_at",
            "end_at",
            is_current().alias("is_current"),
            col("is_event").alias("is_change"),
            *[
                restore_column(f"record.{_quote_identifier(name)}", name)
                for name in self._others
            ],
        )

    def _packed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[
                col(_quote_identifier(name)).alias(stored_col)
                for stored_col, name in self._keys.items()
            ],
            col(_quote_identifier(self._sequence)).alias("start_at"),
            struct(*map(_quote_identifier, self._others or [self._sequence])).alias(
                "record"
            ),
        ).filter(
            " AND ".join(f"{name} IS NOT NULL" for name in (*self._keys, "start_at"))
        )


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
