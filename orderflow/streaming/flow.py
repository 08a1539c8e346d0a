"""Start availableNow streaming queries and validate their checkpoints."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderflow.session import JSON_SETTINGS, create_isolated_session
from orderflow.sources.location import Location
from orderflow.sources.scratch import scratch_scope
from orderflow.sources.streams import StreamSource
from orderflow.sources.tables import Table

# Each query runs in a cloned session. Artifact isolation would give it its own class loader and
# recompile all generated code on every run, and the flows load no classes that need isolating.
_FLOW_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false", **JSON_SETTINGS}

# Spark targets one split per core, so one extra split adds a task wave and doubles the scan time.
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 3


class StaleProgressError(RuntimeError):
    """Raised when a checkpoint no longer matches its source or target tables."""

    def __init__(self, reason: str):
        super().__init__(
            f"{reason}; start over with a full refresh or under a new root"
        )


def start_flow(
    source: StreamSource,
    checkpoint: Location,
    targets: Sequence[Table],
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes new ``source`` rows to ``batch_handler``, which writes ``targets``.

    The query runs in an isolated session, so ``settings`` apply only to it. Scratch directories
    created during a micro-batch are cleaned up when that batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(
                source.fetch(batch_df) if source.fetch else batch_df, batch_id
            )

    _verify_progress(source, checkpoint, targets)
    spark = checkpoint.spark
    num_cores = spark.sparkContext.defaultParallelism
    min_splits = spark.conf.get(_MIN_PARTITIONS_CONF, str(_SPLITS_PER_CORE * num_cores))
    session = create_isolated_session(
        spark, {**_FLOW_SETTINGS, _MIN_PARTITIONS_CONF: min_splits, **(settings or {})}
    )
    return (
        source.open(session)
        .writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.uri)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )


def append_rows(
    source: StreamSource, checkpoint: Location, target: Table
) -> StreamingQuery:
    """Append every row of ``source`` to ``target`` exactly once."""
    return start_flow(source, checkpoint, [target], target.write)


def _verify_progress(
    source: StreamSource, checkpoint: Location, targets: Sequence[Table]
) -> None:
    """Fail fast if a stale or missing checkpoint would silently skip or duplicate rows."""
    identities = {
        "source": source.identity,
        **{table.name: table.identity() for table in targets},
    }
    metadata_file = checkpoint / "_tables.json"
    if metadata_file.exists():
        saved = json.loads(metadata_file.read_text())
        replaced = [
            name for name, identity in identities.items() if saved.get(name) != identity
        ]
        if replaced:
            raise StaleProgressError(
                f"{checkpoint.uri} is for another {' and '.join(replaced)}"
            )
    elif any(batch_id >= 0 for table in targets for batch_id in table.batch_ids()):
        raise StaleProgressError(f"{checkpoint.uri} is gone but its tables have rows")
    else:
        metadata_file.write_text(json.dumps(identities))
