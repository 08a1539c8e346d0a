"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from orderflow.plans import sales, sql
from tests.support import run_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def get_exact_results(query, data_dir):
    """Run a query and return its rows as ``{first column: [other columns]}``."""
    rows = run_sql(sql.with_shared_ctes(query), data_dir).to_pylist()
    return {key: rest for key, *rest in (row.values() for row in rows)}


def assert_quantiles_within_bounds(row, sorted_values):
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert (
            bisect_left(sorted_values, estimate)
            <= (quantile + 0.002) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (quantile - 0.002) * len(sorted_values) - 1
        )
    assert sorted_values[0] <= row.p50 <= row.p90 <= row.p99 <= sorted_values[-1]


def test_distinct_counts(spark, data_dir):
    exact_counts = get_exact_results(
        """
        SELECT order_date::DATE + later AS day, count(*) FILTER (later = 0) AS row_count,
            count(DISTINCT order_id) FILTER (later = 0),
            count(DISTINCT customer_id) FILTER (later = 0),
            count(DISTINCT customer_id)
        FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS later FROM staged)
        GROUP BY day
        HAVING row_count > 0
        """,
        data_dir,
    )
    rows = sales.approx_distinct_customers(spark, data_dir).collect()
    assert sorted(row.day for row in rows) == sorted(exact_counts)
    for day, row_count, *estimates in rows:
        assert row_count == exact_counts[day][0]
        assert estimates == pytest.approx(exact_counts[day][1:], rel=0.05, abs=2)


def test_order_value_quantiles(spark, data_dir):
    query = "SELECT order_date::DATE, list(amount ORDER BY amount) FROM current_versions GROUP BY 1"
    amounts = {
        day: sorted_amounts
        for day, (sorted_amounts,) in get_exact_results(query, data_dir).items()
    }
    rows = sales.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row.day for row in rows) == sorted(amounts)
    for row in rows:
        assert row.order_count == len(amounts[row.day])
        assert_quantiles_within_bounds(row, amounts[row.day])


def test_arrival_delay_quantiles(spark, data_dir):
    query = "SELECT folder, list(date_sub('second', order_date, _ingest_ts)) FROM staged GROUP BY 1"
    delays = {
        folder: sorted(seconds)
        for folder, (seconds,) in get_exact_results(query, data_dir).items()
    }
    rows = sales.approx_arrival_delay_quantiles(spark, data_dir).collect()
    assert sorted(row.folder for row in rows) == sorted(delays)
    for row in rows:
        assert row.row_count == len(delays[row.folder])
        assert row.over_two_hours == sum(delay > 7_200 for delay in delays[row.folder])
        assert_quantiles_within_bounds(row, delays[row.folder])


def test_hot_keys(spark, data_dir):
    rows = sales.approx_hot_keys(spark, data_dir).collect()
    for field in ("order_id", "customer_id", "item_name"):
        query = f"SELECT {field}, count(*) FROM bronze_orders WHERE {field} IS NOT NULL GROUP BY 1"
        exact_counts = {
            value: count
            for value, (count,) in get_exact_results(query, data_dir).items()
        }
        total = sum(exact_counts.values())
        estimates = {
            row.field_value: row.estimated_rows
            for row in rows
            if row.field_name == field
        }

        assert {
            value for value, n in exact_counts.items() if n >= 0.005 * total
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert exact_counts[value] >= 0.004 * total
            assert abs(estimate - exact_counts[value]) <= 0.001 * total
