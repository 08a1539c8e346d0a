"""The job's event log, in the format that ``operators.event_log`` reads."""

import json
import threading
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderflow import schemas
from orderflow.functions.times import utc_now
from orderflow.operators.event_log import (
    COMPLETED,
    FAILED,
    FLOW_DEFINITION,
    FLOW_PROGRESS,
    RUN_PROGRESS,
    RUNNING,
)
from orderflow.operators.expectations import ExpectationCounts
from orderflow.sources.location import Location
from orderflow.sources.tables import Table, create_empty_df


class RunLog:
    """Event log stored as small JSON Lines files in one directory per run.

    Events are flushed whenever the run or one of its flows starts or ends. Writing needs no Spark
    job, so failures can be logged even after all executors are lost. Batch metrics are written
    immediately to a file named after the batch, so a retry overwrites them.
    """

    def __init__(self, location: Location, deployment: str):
        self._location = location
        self._deployment = deployment
        self._run_id = 0
        self._last_event_id = 0
        self._unsaved: list[str] = []
        self._lock = threading.Lock()

    def read(self) -> DataFrame:
        """Read the events of all runs."""
        if not self._location.exists():
            return create_empty_df(
                self._location.spark, StructType.fromDDL(schemas.RUN_EVENTS)
            )
        reader = self._location.spark.read.schema(schemas.RUN_EVENTS)
        return reader.option("recursiveFileLookup", True).json(self._location.uri)

    @contextmanager
    def run(self) -> Iterator[None]:
        """Log the enclosed block as one run. All other logging belongs inside this context."""
        self._run_id = max(self._location.numbered_children("run"), default=0) + 1
        with self._states(RUN_PROGRESS, [None]):
            yield

    @contextmanager
    def flow(self, lineage: Mapping[str, Sequence[str]]) -> Iterator[None]:
        """Log the enclosed block as a flow. ``lineage`` maps each output dataset to its inputs."""
        for dataset, inputs in lineage.items():
            qualified = [self._qualified(name) for name in inputs]
            self._record(
                FLOW_DEFINITION, dataset, f"reads {', '.join(inputs)}", inputs=qualified
            )
        with self._states(FLOW_PROGRESS, list(lineage)):
            yield

    def wrote(self, table: Table, batch_id: int, row_count: int) -> None:
        """Log the number of rows written in a batch."""
        message = f"wrote {row_count} rows as batch {batch_id}"
        self._record_once(table, batch_id, message, output_rows=row_count)

    def checked(self, table: Table, batch_id: int, counts: ExpectationCounts) -> None:
        """Log a batch's expectation counts."""
        self._record_once(table, batch_id, "checked expectations", expectations=counts)

    def warn(self, dataset: str, message: str) -> None:
        """Log a warning without stopping the flow."""
        self._record(FLOW_PROGRESS, dataset, message, "WARN", state=RUNNING)

    @contextmanager
    def _states(
        self, event_type: str, datasets: Sequence[str | None]
    ) -> Iterator[None]:
        def log_state(state: str, message: str, severity: str = "INFO") -> None:
            for dataset in datasets:
                self._record(event_type, dataset, message, severity, state=state)
            self._save()

        log_state(RUNNING, "started")
        try:
            yield
        except Exception as error:
            log_state(FAILED, f"{type(error).__name__}: {error}", "ERROR")
            raise
        log_state(COMPLETED, "completed")

    def _record(
        self,
        event_type: str,
        dataset: str | None,
        message: str,
        severity: str = "INFO",
        **details,
    ) -> None:
        with self._lock:
            self._unsaved.append(
                self._event(event_type, dataset, message, severity, details)
            )

    def _record_once(
        self, table: Table, batch_id: int, message: str, **metrics
    ) -> None:
        with self._lock:
            details = {"state": RUNNING, **metrics}
            event = self._event(FLOW_PROGRESS, table.name, message, "INFO", details)
        metrics_dir = self._location / f"batches/{table.name}-{table.identity()}"
        (metrics_dir / f"{batch_id}-{'-'.join(metrics)}.json").write_text(event)

    def _event(
        self,
        event_type: str,
        dataset: str | None,
        message: str,
        severity: str,
        details: dict,
    ) -> str:
        # Use timestamp-based IDs so that logs from multiple deployments can be read together.
        self._last_event_id = max(time.time_ns(), self._last_event_id + 1)
        event = {
            "event_id": self._last_event_id,
            "logged_at": utc_now().isoformat(),
            "deployment": self._deployment,
            "run_id": self._run_id,
            "event_type": event_type,
            "severity": severity,
            "dataset": dataset and self._qualified(dataset),
            "message": message,
            "details": details,
        }
        return json.dumps(event)

    def _save(self) -> None:
        with self._lock:
            if self._unsaved:
                log_file = (
                    self._location / f"run={self._run_id}/{self._last_event_id}.json"
                )
                log_file.write_text("\n".join(self._unsaved))
                self._unsaved = []

    def _qualified(self, dataset: str) -> str:
        return f"{self._deployment}.{dataset}"
