"""Small test cases with hand-computed results that illustrate report semantics."""

import json
from pathlib import Path

from pyspark.sql.functions import col

from orderflow import schemas
from orderflow.functions.measures import published_rejection_rate
from orderflow.operators import (
    changes,
    dashboards,
    history,
    point_in_time,
    quality,
    sales,
    trends,
)
from orderflow.operators.rules import validate
from orderflow.operators.versions import build_order_versions
from orderflow.plans.catalog import PLANS
from tests.support import at, make_df, make_bronze_row, staged, values


def day(day_of_month):
    return day_of_month and f"2025-03-{day_of_month:02}T00:00:00Z"


def bronze(spark, rows):
    return make_df(spark, rows, schemas.LANDED_ORDERS)


def make_order_versions(spark, *quantities):
    """Build the versions of one order, submitted with one quantity per day from March 1."""
    rows = [
        make_bronze_row(created_time=day(n), quantity=q)
        for n, q in enumerate(quantities, start=1)
    ]
    return build_order_versions(bronze(spark, rows))


def make_history_df(spark, *intervals):
    rows = [staged(start_at=day(start), end_at=day(end)) for start, end in intervals]
    return make_df(spark, rows, schemas.HISTORY)


def make_published_snapshots_df(spark, *documents):
    rows = [
        {
            "snapshot_id": snapshot_id,
            "deployment": "shop",
            "published_at": at(published_at),
            "document": document,
        }
        for snapshot_id, (published_at, document) in enumerate(documents)
    ]
    return make_df(spark, rows, schemas.PUBLISHED_SNAPSHOTS)


def test_collapse_history_merges_resends_and_starts_new_row_on_revert(spark):
    collapsed_df = history.collapse_history(make_order_versions(spark, 2, 2, 5, 2))
    assert values(
        collapsed_df, "start_at", "end_at", "last_created_time", "version_count"
    ) == [
        (day(1), day(3), day(2), 2),
        (day(3), day(4), day(3), 1),
        (day(4), None, day(4), 1),
    ]


def test_revert_references_latest_matching_version(spark):
    assert values(changes.reverts(make_order_versions(spark, 2, 2, 5, 7, 2, 2))) == [
        ("A", day(5), day(2), 2, 25.0)
    ]


def test_order_book_keeps_precision_after_extreme_quantity_is_amended(spark):
    order_book_df = sales.daily_order_book(make_order_versions(spark, 1, 2**62, 3))
    assert [amount for *_, amount in values(order_book_df)] == [
        12.5,
        12.5 * 2**62,
        37.5,
    ]


def test_gross_revenue_includes_amendments(spark):
    assert values(sales.compute_item_revenue(make_order_versions(spark, 2, 4, 4))) == [
        ("Kettle", 2, 75.0, 1, 50.0, 25.0)
    ]


def test_median_is_exact_for_high_cardinality_prices(strained_spark):
    prices = {"Kettle": [*range(1, 101), *[7] * 20], "Lamp": [3, 8]}
    rows = [
        staged(item_name=item, unit_price=price)
        for item in prices
        for price in prices[item]
    ]
    medians_df = sales.compute_median_prices(
        make_df(strained_spark, rows, schemas.STAGED)
    )
    assert values(medians_df) == [("Kettle", 40.0, 120), ("Lamp", 3.0, 2)]


def test_lookup_returns_latest_effective_version_despite_invalid_intervals(spark):
    history_df = make_history_df(spark, (2, 9), (4, 6), (5, 5), (12, None))
    expected = {1: None, 2: 2, 4: 4, 5: 4, 6: 2, 9: None, 12: 12, 31: 12}
    lookups = [
        {"lookup_id": n, "order_id": "A", "lookup_time": day(n)} for n in expected
    ]
    result_df = point_in_time.look_up_versions(
        make_df(spark, lookups, schemas.LOOKUPS), history_df
    )
    assert values(result_df, "lookup_id", "start_at") == [
        (n, day(s)) for n, s in expected.items()
    ]


def test_each_interval_violation_type_is_detected_and_repaired(spark):
    history_df = make_history_df(spark, (1, 2), (2, 3), (4, 6), (5, None), (7, 8))
    assert values(
        history.find_interval_violations(history_df), "start_at", "fault"
    ) == [
        (day(2), "gap"),
        (day(4), "overlap"),
        (day(5), "never_closed"),
        (day(7), "no_current_row"),
    ]
    assert (
        values(history.find_interval_violations(history.repair_intervals(history_df)))
        == []
    )


def test_late_event_is_dropped_when_earlier_load_closed_its_window(spark):
    loads = {
        "2025-03-02 03:00": ["2025-03-02 03:00", "2025-03-01 12:00"],
        "2025-03-02 03:05": [
            "2025-03-02 01:00",
            "2025-03-02 00:59",
            "2025-03-01 23:59",
        ],
    }
    rows = [
        staged(event_ts=at(load_time), order_date=at(t))
        for load_time in loads
        for t in loads[load_time]
    ]
    losses_df = trends.compute_late_event_losses(make_df(spark, rows, schemas.EVENTS))
    assert [row[1:] for row in values(losses_df)] == [(2, 1, 1), (3, 1, 0)]


def test_spike_requires_more_than_twice_prior_week_rejection_rate(spark):
    def make_daily_rows(day_of_month, rejected_count, total_count):
        ingest_ts = at(f"2025-03-{day_of_month:02}")
        return [
            make_bronze_row(_ingest_ts=ingest_ts, quantity=int(n >= rejected_count))
            for n in range(total_count)
        ]

    bronze_df = bronze(
        spark,
        make_daily_rows(2, 5, 50)
        + make_daily_rows(9, 6, 30)
        + make_daily_rows(10, 5, 12)
        + make_daily_rows(18, 9, 9),
    )
    spikes = values(
        quality.detect_rejection_spikes(validate(bronze_df)),
        "day",
        "baseline_share",
        "is_spike",
    )
    assert [row[1:] for row in spikes] == [
        (None, False),
        (0.1, False),
        (0.2, True),
        (None, False),
    ]


def test_published_rates_round_half_to_even(spark):
    counts = [{"rejections": n, "events": 20_000 - n} for n in (1, 3, 5)]
    counts_df = make_df(
        spark, [*counts, {"rejections": 0, "events": 0}], "rejections int, events int"
    )
    rates = values(
        counts_df, "rejections", published_rejection_rate("rejections", "events")
    )
    assert rates == [(0, 0.0), (1, 0.0), (3, 0.0002), (5, 0.0002)]


def test_tiles_format_numbers_from_json_literals_and_default_missing_values(spark):
    summary = {
        "order_count_cumulative": 1_234_567,
        "total_amount_cumulative": 10188.239999999998,
        "avg_order_value_cumulative": 1001.005,
        "rejection_rate_cumulative": 0.1395,
    }
    snapshot = {
        "summary": summary,
        "top_items": [{"item_name": "Kettle", "total_quantity": 7}],
    }
    documents = [json.dumps(snapshot), "{}", json.dumps(snapshot)[:-1]]
    tiles_df = dashboards.tiles(
        make_published_snapshots_df(
            spark, *[("2025-03-01", document) for document in documents]
        )
    )
    assert [row[-1] for row in values(tiles_df)] == [
        *["1234567", "0", "$10,188.24", "$1001.01", "Kettle (7)", "14.0%"],
        *["0", "0", "$0", "$0.00", "\N{EM DASH} (0)", "0.0%"],
    ]


def test_tiles_format_amounts_of_any_magnitude(spark):
    def render_tile_values(number):
        metrics = ("total_amount", "avg_order_value", "rejection_rate")
        json_fields = ", ".join(f'"{name}_cumulative": {number}' for name in metrics)
        tiles_df = dashboards.tiles(
            make_published_snapshots_df(
                spark, ("2025-03-01", f'{{"summary": {{{json_fields}}}}}')
            )
        )
        return [row[-1] for row in values(tiles_df.filter("position IN (3, 4, 6)"))]

    power_of_ten = 10**36
    precise_value = int("123" * 12 + "4")
    assert render_tile_values("1e36") == [
        f"${power_of_ten:,}",
        f"${power_of_ten}.00",
        f"{power_of_ten}00.0%",
    ]
    assert render_tile_values(precise_value) == [
        f"${precise_value:,}",
        f"${precise_value}.00",
        f"{precise_value}00.0%",
    ]
    assert render_tile_values(f"{precise_value}.5") == [
        f"${precise_value:,}.5",
        f"${precise_value}.50",
        f"{precise_value}50.0%",
    ]
    assert render_tile_values("-1000.0005") == [
        "$-1,000.001",
        "$-1000.00",
        "-100000.1%",
    ]


def test_dashboard_freshness_degrades_until_next_parseable_snapshot(spark):
    snapshots_df = make_published_snapshots_df(
        spark,
        ("2025-03-01 00:05", json.dumps({"generated_at": day(1)})),
        ("2025-03-01 01:00", "{"),
        ("2025-03-01 03:00", "{}"),
    )
    shares_df = dashboards.freshness_shares(snapshots_df, at("2025-03-01 03:30"))
    minutes_by_status = dict(values(shares_df, "freshness", col("seconds") / 60))
    assert minutes_by_status == {
        "Live": 10,
        "Stale": 105,
        "Unknown": 60,
        "No data yet": 30,
    }

    freshness_df = dashboards.freshness(snapshots_df, at("2025-03-01 02:00"))
    assert values(freshness_df, "snapshot_id", "age_minutes", "freshness") == [
        (0, 120, "Unknown")
    ]


def test_every_plan_is_documented():
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in PLANS if f"| `{name}` |" not in plan_docs] == []
