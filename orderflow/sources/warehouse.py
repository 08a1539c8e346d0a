"""The catalog of tables derived from bronze, stored with their checkpoints under one root folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from orderflow import schemas
from orderflow.operators.versions import ORDER_VERSIONING
from orderflow.sources.change_table import ChangeTable
from orderflow.sources.location import Location
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.tables import (
    AppendTable,
    SnapshotTable,
    TotalsTable,
    WriteListener,
)


class Warehouse:
    """The silver and gold tables maintained by the flows. Tables are created on first write.

    ``added_columns`` returns the columns added to bronze, which propagate to staged and history.
    """

    def __init__(
        self,
        root: Location,
        on_write: WriteListener | None = None,
        added_columns: Callable[[], Sequence[StructField]] = tuple,
    ):
        self.root = root
        self.quarantine = AppendTable(
            root / "quarantine",
            schemas.QUARANTINE,
            on_write,
            partition_by=["rejection_reason"],
        )
        origin_columns = StructType.fromDDL(schemas.STAGED_ORIGIN)
        self.staged = AppendTable(
            root / "staged",
            schemas.STAGED,
            on_write,
            optional_columns=lambda: [*origin_columns, *added_columns()],
        )
        self.history = ChangeTable(
            root / "history",
            schemas.HISTORY,
            on_write,
            keys=["order_id", "start_at"],
            part=ORDER_VERSIONING.partition(),
            notes={"is_event": "boolean"},
            optional_columns=added_columns,
        )
        self.latest = ChangeTable(
            root / "latest", schemas.LATEST_ORDERS, on_write, keys=["order_id"]
        )
        self.events = AppendTable(root / "events", schemas.EVENTS, on_write)
        self.event_totals = TotalsTable(
            root / "event_totals", schemas.EVENT_TOTALS, on_write, keys=["event_ts"]
        )
        self.rejection_totals = TotalsTable(
            root / "rejection_totals",
            schemas.REJECTION_TOTALS,
            on_write,
            keys=["rejected_at"],
        )
        self.history_totals = TotalsTable(
            root / "history_totals",
            schemas.HISTORY_TOTALS,
            on_write,
            keys=["item_name", "is_current"],
        )
        self.hourly = AppendTable(root / "hourly", schemas.HOURLY_TREND, on_write)
        self.daily = AppendTable(root / "daily", schemas.DAILY_TREND, on_write)
        self.hourly_24h = SnapshotTable(
            root / "hourly_24h", schemas.HOURLY_TREND, on_write
        )
        self.summary = SnapshotTable(root / "summary", schemas.SUMMARY, on_write)
        self.top_items = SnapshotTable(root / "top_items", schemas.TOP_ITEMS, on_write)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse under ``root``, or an empty one in a new scratch folder."""
        return cls(
            Location(spark, root) if root else create_scratch_folder(spark, "warehouse")
        )

    def checkpoint(self, flow_name: str) -> Location:
        """Return the checkpoint location for a flow."""
        return self.root / "_checkpoints" / flow_name

    def superseded(self) -> list[Location]:
        """List folders across all tables that are no longer needed for reads or replays."""
        tables = (
            t for t in vars(self).values() if isinstance(t, SnapshotTable | ChangeTable)
        )
        return [folder for table in tables for folder in table.superseded()]
