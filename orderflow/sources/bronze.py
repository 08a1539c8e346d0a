"""The bronze table, whose schema evolves as producers start sending new fields."""

import hashlib
import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, isnotnull, lit, when
from pyspark.sql.types import StructField, StructType, VariantType

from orderflow import schemas
from orderflow.sources.location import Location
from orderflow.sources.tables import AppendTable, WriteListener

_PLAIN_NAME = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")
#: Built-in and intermediate column names of the bronze, staged and history tables.
_RESERVED_NAMES = frozenset(
    "batch change_type end_at is_current is_event is_malformed is_new line line_no part"
    " prior_values rejected_at rejection_reason run_no start_at stored_end_at".split()
)


def to_column_name(field_name: str) -> str:
    """Return the column name for an added JSON field.

    Unreserved snake_case names are unchanged. Spark column names are case-insensitive, so any other
    name, such as ``Quantity``, is normalized and suffixed with a hash of the original.
    """
    if _PLAIN_NAME.fullmatch(field_name) and field_name not in _RESERVED_NAMES:
        return field_name
    digest = hashlib.sha256(field_name.encode()).hexdigest()[:12]
    return f"{re.sub('[^a-z0-9]+', '_', field_name.lower())}__{digest}"


class BronzeTable(AppendTable):
    """Ingested records. Added columns use the variant type, so a field's type can change later.

    Records from typed sources have nulls in the JSON line metadata columns.
    """

    def __init__(self, location: Location, on_write: WriteListener | None = None):
        line_columns = StructType.fromDDL(schemas.LINE_DETAILS)
        super().__init__(
            location,
            schemas.LANDED_ORDERS,
            on_write,
            optional_columns=lambda: [*line_columns, *self.added_columns()],
        )
        self._field_list = location / "_added_fields.json"

    @property
    def checkpoint(self) -> Location:
        """The ingestion checkpoint, stored inside the table so that dropping the table resets it."""
        return self.location / "_checkpoint"

    def added_fields(self) -> list[str]:
        """Return the JSON names of the fields added by schema evolution, oldest first."""
        return (
            json.loads(self._field_list.read_text())
            if self._field_list.exists()
            else []
        )

    def added_columns(self) -> list[StructField]:
        """Return the column definitions of the added fields, which downstream layers share."""
        return [
            StructField(to_column_name(name), VariantType())
            for name in self.added_fields()
        ]

    def widen(self, field_names: Sequence[str]) -> None:
        """Add a column for each field. The fields must not already be in the schema."""
        if field_names:
            self._field_list.write_text(
                json.dumps([*self.added_fields(), *field_names])
            )

    def with_added_columns(self, parsed_df: DataFrame) -> DataFrame:
        """Extract the added fields from ``_other_fields`` into top-level columns."""
        columns = {
            to_column_name(name): col("_other_fields")[name]
            for name in self.added_fields()
        }
        return parsed_df.withColumns(columns).drop("_other_fields")

    def filled_fields(self) -> Column:
        """Return a sorted array of the JSON names of each row's non-null added fields."""
        field_names = sorted(self.added_fields())
        name_exprs = [
            when(isnotnull(to_column_name(name)), name) for name in field_names
        ]
        return array_compact(array(*name_exprs).cast("array<string>"))

    def field_text(self, field_name: str) -> Column:
        """Return an added field as a string (JSON for other types), or null if missing or unknown."""
        is_known = field_name in self.added_fields()
        return (col(to_column_name(field_name)) if is_known else lit(None)).cast(
            "string"
        )
