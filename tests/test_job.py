"""End-to-end tests of the orders job against files on disk."""

import json
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, inline

from orderflow import cli
from orderflow.functions.times import HOUR, to_iso_string, utc_now
from orderflow.job import LINEAGE, OrdersJob
from orderflow.operators import dashboards, event_log
from orderflow.operators.rules import Rule
from orderflow.plans.catalog import PLANS
from orderflow.reports import REPORTS
from orderflow.schemas import PUBLISHED_SNAPSHOTS
from orderflow.sources.landing import create_landing_folder_feed
from orderflow.streaming.flow import StaleProgressError
from tests.support import (
    at,
    write_landing_file,
    failing_writes,
    make_df,
    make_json_line,
    values,
)

NOW = at("2026-07-25 14:00")
PRICES = {"Widget A": 12.50, "Camp Stove": 54.00, "Trail Runner Backpack": 89.99}
WIDGET, STOVE, BACKPACK = PRICES


def make_order(order_number, item, quantity, hours_ago=0, **overrides):
    return {
        "order_id": f"ORD-{order_number}",
        "customer_id": f"CUST-{order_number}",
        "item_name": item,
        "quantity": quantity,
        "unit_price": PRICES[item],
        "order_date": to_iso_string(NOW - timedelta(hours=hours_ago)),
    } | overrides


#: One list of orders per input file, in arrival order.
INITIAL_ORDERS = [
    [make_order(1, WIDGET, 2, 75)],
    [make_order(2, STOVE, 1, 53)],
    [make_order(3, BACKPACK, 1, 49)],
    [make_order(4, WIDGET, 3, 30)],
    [make_order(5, STOVE, 2, 1)],
]
RESENT_AMENDED_INVALID_AND_NEW = [
    [make_order(6, BACKPACK, 1)],
    [make_order(1, WIDGET, 2, 75)],
    [make_order(1, WIDGET, 5, 75)],
    [make_order(7, WIDGET, 1, unit_price=-10.0)],
    [make_order(8, WIDGET, 0)],
    [make_order(9, WIDGET, 1, -365 * 24)],
    [make_order(10, WIDGET, 1, customer_id=None)],
    [make_order(11, WIDGET, 4), make_order(12, STOVE, 2), make_order(13, BACKPACK, 1)],
    [make_order(14, WIDGET, 3), make_order(15, STOVE, 1), make_order(1, WIDGET, 7, 75)],
]
REVERTED_ORDERS = [[make_order(1, WIDGET, 2, 75)]]


class Shop:
    """Test harness for a landing folder and its job. Each run recreates the job from disk state."""

    def __init__(self, spark, path, **options):
        self.inbound = str(path / "inbound")
        self.root = str(path / "root")
        self._spark = spark
        self._options = options
        self._files_sent = 0

    @property
    def job(self):
        return OrdersJob(self._spark, self.root, "shop", **self._options)

    @property
    def document(self):
        return json.loads(self.job.document.read_text())

    def send(self, files):
        for orders in files:
            self._files_sent += 1
            sent_at = NOW + timedelta(seconds=self._files_sent)
            lines = [
                make_json_line(**order, created_time=to_iso_string(sent_at))
                for order in orders
            ]
            write_landing_file(
                Path(self.inbound, f"{self._files_sent}.json"), lines, sent_at
            )

    def run(self, files=()):
        self.send(files)
        run_time = NOW + timedelta(minutes=1)
        self.job.run(
            create_landing_folder_feed(self._spark, self.inbound, run_time), run_time
        )
        return self.document


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return Shop(spark, tmp_path_factory.mktemp("shop"))


@pytest.fixture(scope="module")
def documents(shop):
    """Return the snapshot document after each of four runs. The last run has no new files."""
    return [
        shop.run(files)
        for files in (
            INITIAL_ORDERS,
            RESENT_AMENDED_INVALID_AND_NEW,
            REVERTED_ORDERS,
            [],
        )
    ]


def test_snapshot_after_resends_amendments_and_rejections(documents):
    assert documents[1] == {
        "generated_at": "2026-07-25T14:01:00Z",
        "summary": {
            "order_count_cumulative": 13,
            "order_count_rolling_24h": 13,
            "total_amount_cumulative": pytest.approx(893.97),
            "avg_order_value_cumulative": pytest.approx(68.766923),
            "rejection_count_cumulative": 4,
            "rejection_rate_cumulative": 0.2353,
            "rejection_count_rolling_24h": 4,
            "rejection_rate_rolling_24h": 0.2353,
        },
        "top_items": [
            {"item_name": STOVE, "order_count": 4},
            {"item_name": WIDGET, "order_count": 4},
            {"item_name": BACKPACK, "order_count": 3},
        ],
        "hourly_volume_24h": [],
        "daily_volume_all_time": [
            {"date": "2026-07-22", "count": 1},
            {"date": "2026-07-23", "count": 2},
            {"date": "2026-07-24", "count": 1},
        ],
        "scd2": {"active_rows": 11, "superseded_rows": 3},
    }


def test_revert_counts_as_change_event(documents):
    summary = documents[2]["summary"]
    assert summary["order_count_cumulative"] == 14
    assert summary["total_amount_cumulative"] == pytest.approx(918.97)
    assert summary["rejection_rate_cumulative"] == 0.2222
    assert documents[2]["scd2"] == {"active_rows": 11, "superseded_rows": 4}


def test_rerun_without_new_files_is_idempotent(shop, documents):
    assert documents[3] == documents[2]
    assert (
        shop.job.bronze.batch_ids() == shop.job.tables.events.batch_ids() == [0, 1, 2]
    )


def test_dashboard_renders_published_snapshot(spark, shop, documents):
    snapshot_row = {"snapshot_id": 1, "document": shop.job.document.read_text()}
    tiles_df = dashboards.tiles(make_df(spark, [snapshot_row], PUBLISHED_SNAPSHOTS))
    tile_values = [value for _, value in values(tiles_df, "position", "value")]
    assert tile_values == ["14", "14", "$918.97", "$65.64", "Camp Stove (4)", "22.2%"]


def test_monitoring_reports_read_job_event_log(shop, documents):
    log_df = shop.job.log.read()
    runs = values(
        event_log.summarize_runs(log_df), "run_id", "state", "flows_completed"
    )
    assert runs == [(run_id, "COMPLETED", len(LINEAGE)) for run_id in (1, 2, 3, 4)]

    bronze_writes_df = log_df.filter(
        "dataset = 'shop.bronze' AND details.output_rows IS NOT NULL"
    )
    assert values(bronze_writes_df, "run_id", "details.output_rows") == [
        (1, 5),
        (2, 13),
        (3, 1),
    ]

    failure_counts_df = (
        event_log.expectation_rates(log_df).groupBy("expectation").sum("failed_records")
    )
    assert dict(values(failure_counts_df)) == {
        "valid_required_fields": 1,
        "valid_quantity": 1,
        "valid_amount": 2,
        "valid_order_date": 1,
    }
    assert ("shop.inbound", "shop.snapshot", 5) in values(
        event_log.downstream_datasets(log_df)
    )
    # Amendments keep the original order date, whose hourly and daily windows have already closed.
    assert values(log_df.filter("severity = 'WARN'"), "run_id", "dataset") == [
        (run_id, dataset)
        for run_id in (2, 3)
        for dataset in ("shop.daily", "shop.hourly")
    ]


def test_tables_can_be_queried_by_name(spark, shop, documents, tmp_path):
    query = (
        "SELECT start_at, quantity, is_current FROM history WHERE order_id = 'ORD-1'"
    )
    cli.main(["sql", "--root", shop.root, "--output", f"{tmp_path}/result", query])
    versions = [row[1:] for row in values(spark.read.parquet(f"{tmp_path}/result"))]
    assert versions == [(2, False), (2, False), (5, False), (7, False), (2, True)]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_live_deployment_are_read_only(
    spark, shop, documents, tmp_path, name
):
    def get_file_mtimes():
        return {file: file.stat().st_mtime_ns for file in Path(shop.root).rglob("*")}

    original_mtimes = get_file_mtimes()
    cli.main(["inspect", name, "--root", shop.root, "--output", f"{tmp_path}/result"])
    row_count = spark.read.parquet(f"{tmp_path}/result").count()
    expected = {"run_history": 4, "rejections_by_reason": 4, "order_book_as_of": 11}
    expected |= {"history_integrity_audit": 0, "event_feed_drift": 0}
    assert row_count == expected.get(name, max(row_count, 1))
    assert get_file_mtimes() == original_mtimes


def test_status_prints_row_count_per_table(shop, documents, capsys):
    cli.main(["status", "--root", shop.root])
    output_lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert {"|bronze|19|", "|quarantine|4|", "|history|15|", "|events|14|"} <= set(
        output_lines
    )


def test_next_run_recovers_from_failure_in_any_layer(spark, tmp_path, documents):
    shop = Shop(spark, tmp_path)
    shop.send(INITIAL_ORDERS)
    layers = ["bronze", "staged", "history", "events", "daily"]
    for table in layers:
        with failing_writes(table), pytest.raises(Exception, match="made-up failure"):
            shop.run()
        assert not shop.job.document.exists()
        assert not spark.streams.active

    assert shop.run() == documents[0]
    runs = values(
        event_log.summarize_runs(shop.job.log.read()), "run_id", "state", "first_error"
    )
    assert [state for _, state, _ in runs] == ["FAILED"] * len(layers) + ["COMPLETED"]
    assert all("made-up failure" in error for _, _, error in runs[:-1])


def test_full_refresh_recovers_from_replaced_bronze_table(spark, tmp_path):
    shop = Shop(spark, tmp_path, extra_rules=[Rule("bulk_order", col("quantity") > 2)])
    original_document = shop.run(INITIAL_ORDERS)
    original_tables = shop.job.tables
    shop.job.bronze.location.move_to(shop.job.bronze.location.parent / "former_bronze")
    with pytest.raises(StaleProgressError):
        shop.run([[make_order(6, BACKPACK, 1)]])

    with failing_writes("history"), pytest.raises(Exception, match="made-up failure"):
        shop.job.full_refresh(NOW)
    assert (shop.job.tables.root, shop.document) == (
        original_tables.root,
        original_document,
    )

    shop.job.full_refresh(NOW)
    assert shop.run([[make_order(7, STOVE, 1)]])["scd2"] == {
        "active_rows": 6,
        "superseded_rows": 0,
    }
    rejected = values(shop.job.tables.quarantine.read(), "order_id", "rejection_reason")
    assert rejected == [("ORD-4", "bulk_order")]
    assert shop.job.tables.root.name == "generation=2"
    assert [folder.name for folder in shop.job.superseded()] == [
        "generation=0",
        "generation=1",
    ]


def test_cli_processes_backlog_in_batches(spark, tmp_path):
    shop = Shop(spark, tmp_path)
    shop.send(INITIAL_ORDERS)
    options = [
        "--max-files-per-batch=3",
        "--use-file-times",
        "--now=2026-07-27T02:00:00+02:00",
    ]
    path_args = [f"--inbound={shop.inbound}", f"--root={shop.root}"]
    cli.main(["run", *path_args, *options, "--watermark-hours=48"])

    assert shop.job.bronze.batch_ids() == [0, 1]
    assert shop.document["generated_at"] == "2026-07-27T00:00:00Z"
    assert shop.document["summary"]["order_count_cumulative"] == 5
    assert shop.document["summary"]["order_count_rolling_24h"] == 0
    assert shop.document["daily_volume_all_time"] == [
        {"date": "2026-07-22", "count": 1}
    ]


def test_order_placed_during_startup_is_not_rejected_as_future_dated(
    spark, tmp_path, monkeypatch
):
    shop = Shop(spark, tmp_path)
    original_start_landing = OrdersJob._start_landing
    Path(shop.inbound).mkdir()

    def send_order_then_start_landing(job, inbound):
        time.sleep(1.1)
        shop.send([[make_order(1, WIDGET, 1, order_date=to_iso_string(utc_now()))]])
        return original_start_landing(job, inbound)

    monkeypatch.setattr(OrdersJob, "_start_landing", send_order_then_start_landing)
    expectation_arg = "--expect=big order=quantity > 9"
    cli.main(
        ["run", f"--inbound={shop.inbound}", f"--root={shop.root}", expectation_arg]
    )
    assert values(shop.job.current_orders(), "order_id") == [("ORD-1",)]
    assert ("big order", 0, 1) in values(
        shop.job.log.read(), inline("details.expectations")
    )


def test_quarantined_orders_are_reprocessed_once_and_keep_added_fields(spark, tmp_path):
    def run_and_get_quantities(*command, hours):
        cli.main(
            [*command, f"--root={shop.root}", f"--now={NOW + timedelta(hours=hours)}"]
        )
        return [
            quantity
            for (quantity,) in values(shop.job.tables.staged.read(), "quantity")
        ]

    shop = Shop(spark, tmp_path)
    schema_mismatch_order = make_order(4, STOVE, "4", customer_id=None, buyer="CUST-4")
    future_orders = [
        make_order(2, WIDGET, 2, -5, gift=True),
        make_order(3, WIDGET, 3, -50),
    ]
    shop.run(
        [
            [
                make_order(1, WIDGET, 1),
                *future_orders,
                schema_mismatch_order,
                make_order(5, STOVE, 0),
            ]
        ]
    )

    assert run_and_get_quantities("release", hours=6) == [1, 2]
    assert run_and_get_quantities("release", hours=60) == [1, 2, 3]
    for _ in range(2):
        corrections = ["--fill=customer_id=buyer", "--integer=quantity"]
        assert run_and_get_quantities("reload", *corrections, hours=60) == [1, 2, 3, 4]
    assert (
        shop.run([[make_order(6, STOVE, 6)]])["summary"]["order_count_cumulative"] == 5
    )
    assert values(shop.job.open_quarantine(), "order_id") == [("ORD-5",)]
    gift_flags = values(
        shop.job.current_orders(), "quantity", col("gift").cast("boolean")
    )
    assert gift_flags == [(1, None), (2, True), (3, None), (4, None), (6, None)]


def test_event_totals_older_than_24h_are_compacted_into_one_row(spark, tmp_path):
    shop = Shop(spark, tmp_path)
    for hours in (1, 2, 30, 31, 32, 33):
        write_landing_file(
            Path(shop.inbound, f"{hours}"),
            [make_json_line(order_id=f"{hours}")],
            NOW - hours * HOUR,
        )

    shop.job.run(
        create_landing_folder_feed(spark, shop.inbound, use_file_times=True), NOW
    )
    assert values(shop.job.tables.event_totals.read(), "events") == [(1,), (1,), (4,)]
    assert shop.document["summary"]["order_count_rolling_24h"] == 2
    shop.job.run(None, NOW - 7 * HOUR)
    assert shop.document["summary"]["order_count_rolling_24h"] == 4


def test_cli_lists_and_runs_reports(spark, awkward_dir, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    cli.main(["report", "rejections_by_reason", awkward_dir])
    assert "invalid_quantity" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --now"):
        cli.main(["report", "rejections_by_reason", awkward_dir, "--now", "2025-04-01"])
