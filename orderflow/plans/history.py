"""Plans for building, merging, querying and auditing the SCD Type 2 history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from orderflow.operators import history, point_in_time, versions
from orderflow.operators.rules import valid_orders
from orderflow.plans.common import replay_staged, overwrite_and_read_table
from orderflow.plans.period import RUN_STARTS
from orderflow.schemas import VALUE_FIELDS
from orderflow.sources.archive import read_bronze, read_table
from orderflow.sources.change_table import ChangeTable
from orderflow.sources.replay import replay
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.tables import BATCH_COLUMN, SEED_BATCH
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.history import maintain_history
from orderflow.streaming.latest import maintain_latest
from orderflow.streaming.type2 import Type2History

#: The default timestamps for point-in-time reads and diffs of the stored order book.
ORDER_BOOK_START = datetime(2025, 2, 1)
ORDER_BOOK_AS_OF = datetime(2025, 2, 15)


def scd2_history_rebuild(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Build and store the full history in one batch, with version numbers and the current flag."""
    rebuilt = history.build_history(
        versions.build_order_versions(read_bronze(spark, data_dir))
    )
    return overwrite_and_read_table(
        rebuilt.drop("_source_file"), root, "rebuilt_history"
    )


def scd2_collapsed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history where a resend that changes only ``created_time`` updates its row in place."""
    return history.collapse_history(
        versions.build_order_versions(read_bronze(spark, data_dir))
    )


def scd2_history_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Maintain the history incrementally from the stream, handling late and duplicate versions."""
    warehouse = Warehouse.at(spark)
    for _, staged in replay_staged(spark, data_dir, run_starts):
        maintain_history(
            staged, warehouse.checkpoint("history"), warehouse.history
        ).awaitTermination()
    return warehouse.history.read().select(*history.VERSION_COLUMNS)


def scd2_any_table_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = ("user_id",),
    sequence: str = "ts",
    tracked: Sequence[str] = ("event_type",),
    runs: int = 3,
) -> DataFrame:
    """Maintain a generic SCD Type 2 history by keys and sequence, applied here to user events."""
    events = read_table(spark, data_dir, "events")
    folder = create_scratch_folder(spark, "user-history")
    user_history = Type2History(
        folder / "history", events.schema, keys=keys, sequence=sequence, tracked=tracked
    )
    percentiles = lit([run / runs for run in range(runs)])
    run_start_ids = (
        events.select(percentile_approx("event_id", percentiles)).first()[0] or []
    )
    for _, source in replay(events, "event_id", run_start_ids[1:]):
        user_history.maintain(source, folder / "checkpoint").awaitTermination()
    return user_history.read()


def scd2_merge_into_history(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Merge the bronze orders into the archived history and store the result as a new table."""
    merged = _merge_into_history(
        _read_history(spark, data_dir), read_bronze(spark, data_dir)
    )
    return overwrite_and_read_table(
        merged.select(*history.VERSION_COLUMNS), root, "merged_history"
    )


def history_change_feed(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Merge bronze orders into a stored copy of the archived history; return all changes so far."""
    folder = Warehouse.at(spark, root).root / "history_with_feed"
    archived = _read_history(spark, data_dir).drop("_source_file")
    table = ChangeTable(folder, archived.schema.toDDL(), keys=["order_id", "start_at"])
    table.seed(archived)
    table.write(
        history.merge_changes(
            _merge_into_history(table.read(), read_bronze(spark, data_dir))
        )
    )
    change_feed = table.changes().filter(col(BATCH_COLUMN) > SEED_BATCH)
    return change_feed.select(
        "order_id", "start_at", "change_type", "end_at", *VALUE_FIELDS
    )


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every order."""
    return versions.current_orders(
        versions.build_order_versions(read_bronze(spark, data_dir))
    )


def current_orders_upsert_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Seed a one-row-per-order table from the archived history and upsert the stream into it."""
    warehouse = Warehouse.at(spark)
    archived = _read_history(spark, data_dir).withColumnRenamed(
        "start_at", "created_time"
    )
    warehouse.latest.seed(
        versions.get_latest_versions(archived).withColumn("is_updated", lit(False))
    )
    for _, staged in replay_staged(spark, data_dir, run_starts):
        maintain_latest(
            staged, warehouse.checkpoint("latest"), warehouse.latest
        ).awaitTermination()
    return warehouse.latest.read()


def order_book_as_of(
    spark: SparkSession, data_dir: str, *, instant: datetime = ORDER_BOOK_AS_OF
) -> DataFrame:
    """Return the state of all orders as of ``instant``."""
    return point_in_time.get_order_book_as_of(_read_history(spark, data_dir), instant)


def order_book_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    old: datetime = ORDER_BOOK_START,
    new: datetime = ORDER_BOOK_AS_OF,
) -> DataFrame:
    """Return the orders added, changed or removed between two points in time."""
    return point_in_time.diff_order_book(_read_history(spark, data_dir), old, new)


def point_in_time_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived lookup to the order version in effect at the requested time."""
    lookups = read_table(spark, data_dir, "order_lookups")
    return point_in_time.look_up_versions(lookups, _read_history(spark, data_dir))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored versions whose intervals violate SCD Type 2 rules, with their corrected ends."""
    return history.find_interval_violations(_read_history(spark, data_dir))


def history_repair(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Store a copy of the archived history with no gaps or overlaps and one open row per order."""
    return overwrite_and_read_table(
        history.repair_intervals(_read_history(spark, data_dir)),
        root,
        "repaired_history",
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_history")


def _merge_into_history(archived: DataFrame, bronze: DataFrame) -> DataFrame:
    """Merge in one shuffle without prefiltering, as a period's orders are near the history's size."""
    return history.merge_versions(
        archived.drop("_source_file"),
        valid_orders(bronze).drop("_source_file"),
        probe=archived.select("order_id").union(bronze.select("order_id")),
    )
