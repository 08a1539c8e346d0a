"""Gold-layer plans for the summary, the leaderboards and the dashboard's JSON snapshot."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderflow import schemas
from orderflow.operators import rules, summary
from orderflow.operators.combine import union_by_name
from orderflow.operators.snapshot import serialize_snapshot, build_snapshot_row
from orderflow.operators.timeline import lead_value
from orderflow.operators.trends import compute_closed_trend, filter_recent_hours
from orderflow.operators.versions import mark_events, build_order_versions
from orderflow.plans.common import read_current, replay_staged
from orderflow.plans.period import PERIOD_END, RUN_STARTS
from orderflow.session import run_concurrently
from orderflow.sources.archive import read_bronze
from orderflow.sources.scratch import materialize
from orderflow.sources.tables import SnapshotTable, TotalsTable
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.latest import maintain_leaderboard


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = PERIOD_END,
    root: str | None = None
) -> DataFrame:
    """Recompute and store the one-row summary of events, amounts, rejections and versions."""
    totals = _build_summary(read_bronze(spark, data_dir), now)
    return Warehouse.at(spark, root).summary.refresh(totals)


def rejection_rates(
    spark: SparkSession, data_dir: str, *, now: datetime = PERIOD_END
) -> DataFrame:
    """Compute the rejection rate against change events, all-time and for the last 24 hours."""
    return summary.rejection_rates(_build_summary(read_bronze(spark, data_dir), now))


def top_items(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Recompute and store the top five items by current order count."""
    top_five = summary.rank_top_items(
        summary.count_orders_by_item(read_current(spark, data_dir))
    )
    return Warehouse.at(spark, root).top_items.refresh(top_five)


def top_items_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by total quantity on current orders."""
    return summary.rank_top_items(
        summary.sum_units_by_item(read_current(spark, data_dir)), "total_quantity"
    )


def top_items_stream(
    spark: SparkSession, data_dir: str, *, run_starts: Sequence[datetime] = RUN_STARTS
) -> DataFrame:
    """Update the top five items as the stream amends orders; return the ranking after each run."""
    warehouse = Warehouse.at(spark)
    item_counts = TotalsTable(
        warehouse.root / "item_counts", schemas.ITEM_COUNTS, keys=["item_name"]
    )
    leaderboards = []
    for run_no, staged in replay_staged(spark, data_dir, run_starts):
        maintain_leaderboard(
            staged,
            warehouse.checkpoint("top_items"),
            warehouse.latest,
            item_counts,
            warehouse.top_items,
        ).awaitTermination()
        leaderboards.append(
            warehouse.top_items.read().select(lit(run_no).alias("run_no"), "*")
        )
    return union_by_name(*leaderboards)


def publish_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = PERIOD_END,
    root: str | None = None
) -> DataFrame:
    """Store the gold tables and write the dashboard's ``snapshot.json``; returns it as one row."""
    warehouse = Warehouse.at(spark, root)
    daily_table = SnapshotTable(warehouse.root / "rebuilt_daily", schemas.DAILY_TREND)
    bronze = read_bronze(spark, data_dir)
    totals = materialize(
        summary.aggregate_version_metrics(_build_marked_versions(bronze), now)
    )
    item_counts = totals.filter("is_current").select(
        "item_name", col("versions").alias("order_count")
    )
    events = totals.filter("events > 0")
    hourly, daily = (
        compute_closed_trend(events, grain, count="events") for grain in ("hour", "day")
    )
    gold_tables = run_concurrently(
        spark,
        lambda: warehouse.summary.refresh(
            summary.summarize(now, totals, _compute_rejection_metrics(bronze))
        ),
        lambda: warehouse.top_items.refresh(summary.rank_top_items(item_counts)),
        lambda: warehouse.hourly_24h.refresh(filter_recent_hours(hourly, now)),
        lambda: daily_table.refresh(daily),
    )
    snapshot = build_snapshot_row(*gold_tables)
    (warehouse.root / "snapshot.json").write_text(serialize_snapshot(snapshot))
    return snapshot


def _build_marked_versions(bronze: DataFrame) -> DataFrame:
    """Mark change events and select the version columns needed by the gold tables."""
    return mark_events(
        build_order_versions(bronze), end_at=lead_value("created_time")
    ).rows.select(
        "item_name",
        "quantity",
        "unit_price",
        "order_date",
        "_ingest_ts",
        "is_event",
        "end_at",
    )


def _compute_rejection_metrics(bronze: DataFrame) -> DataFrame:
    return summary.rejection_figures(rules.select_rejected(rules.validate(bronze)))


def _build_summary(bronze: DataFrame, now: datetime) -> DataFrame:
    version_metrics = summary.compute_version_metrics(_build_marked_versions(bronze))
    return summary.summarize(now, version_metrics, _compute_rejection_metrics(bronze))
