"""End-to-end orders job: inbound files to bronze, silver, gold and the dashboard snapshot."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.corrections import Correction
from orderflow.functions.times import as_utc, timestamp_literal, utc_now
from orderflow.operators import recovery, rules
from orderflow.operators.expectations import Expectations
from orderflow.operators.history import is_current
from orderflow.operators.snapshot import serialize_snapshot, build_snapshot_row
from orderflow.operators.summary import (
    event_figures,
    history_figures,
    rank_top_items,
    rejection_figures,
    summarize,
)
from orderflow.operators.trends import (
    ROLLING_WINDOW_DURATION,
    WATERMARK_DELAY,
    filter_recent_hours,
)
from orderflow.operators.versions import OPEN_PARTITION
from orderflow.session import run_concurrently
from orderflow.sources.bronze import BronzeTable
from orderflow.sources.change_table import PARTITION_COLUMN
from orderflow.sources.landing import InboundFeed
from orderflow.sources.location import Location
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import AppendTable
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.flow import append_rows
from orderflow.streaming.history import maintain_history
from orderflow.streaming.ingest import ingest_files
from orderflow.streaming.routing import quarantine_invalid, stage_valid
from orderflow.streaming.run_log import RunLog
from orderflow.streaming.windows import (
    append_closed_periods,
    count_periods_with_late_events,
)

#: Direct upstream dependencies of each dataset.
LINEAGE = {
    "bronze": ["inbound"],
    "quarantine": ["bronze"],
    "staged": ["bronze"],
    "history": ["staged"],
    "events": ["history"],
    "hourly": ["events"],
    "daily": ["events"],
    "hourly_24h": ["hourly"],
    "event_totals": ["events"],
    "rejection_totals": ["quarantine"],
    "history_totals": ["history"],
    "summary": ["event_totals", "rejection_totals", "history_totals"],
    "top_items": ["history_totals"],
    "snapshot": ["summary", "top_items", "hourly_24h", "daily"],
}


class OrdersJob:
    """Orchestrates all layers of a deployment under ``root``. Run one job at a time per root.

    Each layer reads the persisted output of the previous one and checkpoints its own progress, so
    the next run resumes after any failure without losing or duplicating rows.

    Orders must pass ``extra_rules`` as well as the built-in rules. ``expectations`` are counted in
    the run log alongside the standard ones and never reject records. Trend windows accept late
    events until the latest order date is ``watermark_delay`` past the window end. With
    ``keep_raw_lines``, bronze and quarantine store the raw text of every line, not just the
    nonconforming ones.

    If ``now`` is omitted, the system clock is read at the point of use.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        deployment: str = "orders",
        *,
        extra_rules: Sequence[rules.Rule] = (),
        expectations: Expectations | None = None,
        watermark_delay: timedelta = WATERMARK_DELAY,
        keep_raw_lines: bool = False,
    ):
        self._spark = spark
        self._extra_rules = extra_rules
        self._expectations = expectations
        self._watermark_delay = watermark_delay
        self._keep_raw_lines = keep_raw_lines
        self._root = Location(spark, root)
        self._current_generation = self._root / "_current_generation"
        self.log = RunLog(self._root / "run_log", deployment)
        self.bronze = BronzeTable(self._root / "bronze", self.log.wrote)
        self.document = self._root / "snapshot.json"

    @property
    def tables(self) -> Warehouse:
        """The silver and gold tables of the active generation."""
        return self._generation(self._generation_in_use())

    def run(
        self, inbound: InboundFeed | StreamSource | None, now: datetime | None = None
    ) -> None:
        """Ingest new data, incrementally update every layer as of ``now``, then stop.

        ``inbound`` is a file feed or a stream of typed records. If it is None, the run starts from
        an externally populated bronze table.
        """
        with self.log.run():
            if inbound:
                with self._flow("bronze"):
                    self._start_landing(inbound).awaitTermination()
            self._update(self.tables, now)

    def full_refresh(self, now: datetime | None = None) -> None:
        """Rebuild everything downstream of bronze.

        Tables and checkpoints are recreated together in a new generation folder. Readers see the
        previous generation until the new one is complete, and the previous one is not deleted.
        Records are validated as originally ingested, so releases and reloads must be rerun.
        """
        generation = max(self._root.numbered_children("generation"), default=0) + 1
        with self.log.run():
            self._update(self._generation(generation), now)
            self._current_generation.write_text(str(generation))

    def release_due_orders(self, now: datetime | None = None) -> None:
        """Reprocess orders quarantined only for a future order date that has since been reached.

        They propagate through staged to all downstream layers. Each order is released only once.
        """
        now = now or utc_now()
        future_dated_df = self.open_quarantine().filter(
            col("rejection_reason") == rules.FUTURE_ORDER_DATE
        )
        self._recover(
            recovery.reparse_quarantined(future_dated_df), judged_at=now, now=now
        )

    def reload_quarantine(
        self, corrections: Sequence[Correction], now: datetime | None = None
    ) -> None:
        """Apply ``corrections`` to quarantined records and load those that pass validation.

        Each record is validated as of its own landing time, and those that fail stay quarantined.
        A record is loaded only once, and existing history versions keep their values.
        """
        parseable_df = self.open_quarantine().filter(
            col("rejection_reason") != rules.MALFORMED_JSON
        )
        self._recover(
            recovery.reparse_quarantined(parseable_df, corrections),
            judged_at=None,
            now=now,
        )

    def open_quarantine(self) -> DataFrame:
        """Return the quarantined records that have not been released or reloaded."""
        tables = self.tables
        return recovery.find_unrecovered_records(
            tables.quarantine.read(), tables.staged.inserted()
        )

    def current_orders(self) -> DataFrame:
        """Return each order's current version with added fields. Reads only the open partition."""
        return self.tables.history.read(
            only=lambda df: df.filter(col(PARTITION_COLUMN) == OPEN_PARTITION)
        )

    def datasets(self) -> dict[str, DataFrame]:
        """Return the current contents of the public tables and the run log, keyed by name."""
        tables = self.tables
        silver = (tables.quarantine, tables.staged, tables.events)
        gold = (
            tables.hourly,
            tables.daily,
            tables.hourly_24h,
            tables.summary,
            tables.top_items,
        )
        return {
            **{table.name: table.read() for table in (self.bronze, *silver, *gold)},
            "history": tables.history.read().withColumn("is_current", is_current()),
            "current_orders": self.current_orders(),
            "open_quarantine": self.open_quarantine(),
            "history_changes": tables.history.changes(),
            "run_log": self.log.read(),
        }

    def superseded(self) -> list[Location]:
        """Return the obsolete folders that a retention job can delete."""
        active_generation = self._generation_in_use()
        old_generations = [
            n
            for n in self._root.numbered_children("generation")
            if n < active_generation
        ]
        return [
            self._generation(generation).root for generation in old_generations
        ] + self.tables.superseded()

    def _start_landing(self, inbound: InboundFeed | StreamSource) -> StreamingQuery:
        if isinstance(inbound, StreamSource):
            return append_rows(inbound, self.bronze.checkpoint, self.bronze)
        return ingest_files(inbound, self.bronze, self._keep_raw_lines)

    def _recover(
        self, records_df: DataFrame, judged_at: datetime | None, now: datetime | None
    ) -> None:
        tables = self.tables
        records_df = self.bronze.with_added_columns(records_df)
        validated_df = rules.validate(records_df, judged_at, self._extra_rules)
        with self.log.run():
            with self.log.flow({"staged": ["bronze", "quarantine"]}):
                tables.staged.insert(rules.staged(validated_df))
            self._update(tables, now)

    def _update(self, tables: Warehouse, now: datetime | None) -> None:
        bronze_stream = self.bronze.stream()
        run_concurrently(
            self._spark,
            lambda: self._update_quarantine(bronze_stream, tables),
            lambda: self._update_history(bronze_stream, tables),
        )
        self._update_gold(tables, as_utc(now or utc_now()))
        with self._flow("snapshot"):
            gold = (tables.summary, tables.top_items, tables.hourly_24h, tables.daily)
            snapshot_row = build_snapshot_row(*[table.read() for table in gold])
            self.document.write_text(serialize_snapshot(snapshot_row))

    def _update_quarantine(
        self, bronze_stream: StreamSource, tables: Warehouse
    ) -> None:
        with self._flow("quarantine"):
            quarantine_invalid(
                bronze_stream,
                tables.checkpoint("quarantine"),
                tables.quarantine,
                self._extra_rules,
            ).awaitTermination()

    def _update_history(self, bronze_stream: StreamSource, tables: Warehouse) -> None:
        with self._flow("staged"):
            stage_valid(
                bronze_stream,
                tables.checkpoint("staged"),
                tables.staged,
                self._extra_rules,
                self.log.checked,
                self._expectations,
            ).awaitTermination()
        with self._flow("history", "events"):
            staged_stream = tables.staged.stream_batches()
            checkpoint = tables.checkpoint("history")
            maintain_history(
                staged_stream, checkpoint, tables.history, tables.events
            ).awaitTermination()

    def _update_gold(self, tables: Warehouse, now: datetime) -> None:
        events_stream = tables.events.stream()

        def update_trend(trend_table: AppendTable, grain: str) -> None:
            with self._flow(trend_table.name):
                checkpoint = tables.checkpoint(trend_table.name)
                delay = self._watermark_delay
                query = append_closed_periods(
                    events_stream, checkpoint, trend_table, grain, delay
                )
                query.awaitTermination()
                if late_period_count := count_periods_with_late_events(query):
                    message = f"closed periods whose late events were dropped: {late_period_count}"
                    self.log.warn(trend_table.name, message)

        def update_hourly_trends() -> None:
            update_trend(tables.hourly, "hour")
            with self._flow("hourly_24h"):
                tables.hourly_24h.write(filter_recent_hours(tables.hourly.read(), now))

        run_concurrently(
            self._spark,
            update_hourly_trends,
            lambda: update_trend(tables.daily, "day"),
            lambda: self._refresh_headlines(tables, now),
        )

    def _refresh_headlines(self, tables: Warehouse, now: datetime) -> None:
        """Update the running totals, then rewrite the summary and top items tables.

        The totals keep landing times only within the rolling window. Older rows are grouped under
        a null timestamp.
        """

        def null_if_expired(time_col: str) -> dict[str, Column]:
            return {
                time_col: when(
                    col(time_col) >= timestamp_literal(now - ROLLING_WINDOW_DURATION),
                    col(time_col),
                )
            }

        latest_clock_file = tables.root / "_latest_clock"
        clock_moved_backward = (
            latest_clock_file.exists()
            and now.isoformat() < latest_clock_file.read_text()
        )
        if not clock_moved_backward:
            latest_clock_file.write_text(now.isoformat())
        with self._flow("event_totals", "rejection_totals", "history_totals"):
            event_totals_df, rejection_totals_df, history_totals_df = run_concurrently(
                self._spark,
                lambda: tables.event_totals.catch_up(
                    tables.events, event_figures, **null_if_expired("event_ts")
                ),
                lambda: tables.rejection_totals.catch_up(
                    tables.quarantine,
                    rejection_figures,
                    **null_if_expired("rejected_at"),
                ),
                lambda: tables.history_totals.catch_up(tables.history, history_figures),
            )
        if clock_moved_backward:
            event_totals_df = event_figures(tables.events.read())
            rejection_totals_df = rejection_figures(tables.quarantine.read())
        with self._flow("summary", "top_items"):
            current_totals_df = history_totals_df.filter(
                "is_current"
            ).withColumnRenamed("versions", "order_count")
            run_concurrently(
                self._spark,
                lambda: tables.summary.write(
                    summarize(
                        now, event_totals_df, rejection_totals_df, history_totals_df
                    )
                ),
                lambda: tables.top_items.write(rank_top_items(current_totals_df)),
            )

    def _flow(self, *datasets: str) -> AbstractContextManager[None]:
        return self.log.flow({dataset: LINEAGE[dataset] for dataset in datasets})

    def _generation_in_use(self) -> int:
        pointer_file = self._current_generation
        return int(pointer_file.read_text()) if pointer_file.exists() else 0

    def _generation(self, generation: int) -> Warehouse:
        folder = self._root / f"generation={generation}"
        return Warehouse(folder, self.log.wrote, self.bronze.added_columns)
