"""Tests that the models outperform naive baselines on held-out data without target leakage."""

from datetime import timedelta

import numpy as np
import pytest

from orderflow import schemas
from orderflow.functions.times import HOUR, to_iso_string
from orderflow.models.amendment_risk import score_new_orders
from orderflow.models.forecast import forecast_hours
from orderflow.models.segments import MEASURES, segment_customers
from orderflow.operators.versions import build_order_versions
from orderflow.plans import sales, sql, trends
from tests.support import (
    assert_same_table,
    at,
    make_df,
    make_bronze_row,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def assert_matches_sql(table, query, data_dir):
    assert_same_table(table, run_sql(sql.with_shared_ctes(query), data_dir))


def test_forecast_outperforms_mean_baseline(spark, data_dir):
    def build_hourly_counts_sql(start, end):
        return f"""
            SELECT hour, count(order_id) AS actual_count
            FROM range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 HOUR) hours(hour)
            LEFT JOIN change_events ON date_trunc('hour', order_date) = hour
            GROUP BY hour
        """

    result = trends.hourly_volume_forecast(spark, data_dir).toArrow()
    holdout_sql = build_hourly_counts_sql("2025-03-25", "2025-04-01")
    assert_matches_sql(result.drop_columns("predicted_count"), holdout_sql, data_dir)

    training_counts = run_sql(
        sql.with_shared_ctes(build_hourly_counts_sql("2025-03-04", "2025-03-25")),
        data_dir,
    )
    actual = result["actual_count"].to_numpy()
    predicted = result["predicted_count"].to_numpy()
    baseline = training_counts["actual_count"].to_numpy().mean()
    assert np.abs(predicted - actual).mean() <= 0.6 * np.abs(baseline - actual).mean()


def test_forecast_reproduces_exact_seasonality_and_ignores_holdout_data(spark):
    def seasonal_count(hour):
        return (hour.hour // 6) * (3 if hour.weekday() < 5 else 1)

    start = at("2025-03-25")
    hours = [start + offset * HOUR for offset in range(-504, 168)]
    rows = [
        {"hour": h, "order_count": seasonal_count(h) if h < start else 999}
        for h in hours
        if seasonal_count(h)
    ]
    forecast = dict(
        values(forecast_hours(make_df(spark, rows, schemas.HOURLY_TREND), start))
    )
    assert forecast == pytest.approx(
        {hour: seasonal_count(hour) for hour in hours if hour >= start}
    )


def test_risk_ranks_amended_orders_above_unamended(spark, data_dir):
    result = sales.amendment_risk_model(spark, data_dir).toArrow()
    labels_sql = """
        SELECT order_id, bool_or(v.fields <> opening.fields) AS amended
        FROM versions opening JOIN versions v USING (order_id)
        WHERE opening.version_no = 1 AND opening.created_at >= '2025-03-21'
            AND v.created_at <= opening.created_at + INTERVAL 72 HOURS
        GROUP BY order_id
    """
    assert_matches_sql(result.drop_columns("risk"), labels_sql, data_dir)

    risk = result["risk"].to_numpy()
    amended = result["amended"].to_numpy()
    roc_auc = (np.sign(risk[amended][:, None] - risk[~amended]).mean() + 1) / 2
    assert 0 <= risk.min() and risk.max() <= 1
    assert roc_auc >= 0.65


def test_risk_ignores_amendments_from_cutoff_onward(spark):
    cutoff = at("2025-03-21")

    def make_submission(order_id, producer, offset_days, quantity=2):
        return make_bronze_row(
            order_id=order_id,
            quantity=quantity,
            created_time=to_iso_string(cutoff + timedelta(days=offset_days)),
            _source_file=f"{producer}/1.json",
        )

    def compute_risk_scores(rows):
        versions_df = build_order_versions(make_df(spark, rows, schemas.LANDED_ORDERS))
        return dict(values(score_new_orders(versions_df, cutoff), "order_id", "risk"))

    rows = [
        make_submission(f"{p} {n}", p, -10)
        for p in ("fickle", "steady")
        for n in range(40)
    ]
    rows += [
        make_submission(f"fickle {n}", "fickle", -9, quantity=3) for n in range(35)
    ]
    rows += [
        make_submission(producer, producer, 0) for producer in ("fickle", "steady")
    ]
    rows += [make_submission("unsettled", "steady", -1)]
    post_cutoff_rows = [
        make_submission(order_id, "fickle", 1, quantity=9)
        for order_id in ("steady", "unsettled")
    ]

    scores = compute_risk_scores(rows)
    assert scores["fickle"] > scores["steady"]
    assert compute_risk_scores(rows + post_cutoff_rows) == pytest.approx(scores)


def test_segments_explain_most_of_the_variance(spark, data_dir):
    result = sales.customer_segments(spark, data_dir).toArrow()
    features_sql = """
        SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount,
            greatest(0, DATE '2025-04-01' - max(order_date)::DATE) AS idle_days
        FROM current_versions
        GROUP BY customer_id
    """
    assert_matches_sql(result.drop_columns("segment"), features_sql, data_dir)

    features = np.log1p(np.column_stack([result[name].to_numpy() for name in MEASURES]))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids = result["segment"].to_numpy()
    clusters = [features[segment_ids == segment_id] for segment_id in range(5)]
    within_cluster_sse = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert set(segment_ids) == set(range(5))
    assert within_cluster_sse <= 0.4 * (features**2).sum()


def test_identical_customers_share_segment_with_few_distinct_feature_vectors(spark):
    rows = [
        {"order_count": count, "total_amount": 9.0, "idle_days": 0}
        for count in (1, 1, 50, 50)
    ]
    features_df = make_df(
        spark, rows, "order_count bigint, total_amount double, idle_days int"
    )
    segments = [row[-1] for row in values(segment_customers(features_df))]
    assert segments[0] == segments[1] != segments[2] == segments[3]
