WITH items AS (
    SELECT item_name, count(*) AS n FROM current_versions
    GROUP BY ALL ORDER BY n DESC, item_name LIMIT 5
),
hours AS (
    SELECT strftime(hour, '%Y-%m-%dT%H:%M:%SZ') AS label, count(*) AS n FROM marked_events
    WHERE hour >= TIMESTAMP '2025-03-31' AND hour + INTERVAL 1 HOUR <= final_mark - INTERVAL 2 HOUR
    GROUP BY ALL
),
days AS (
    SELECT day::VARCHAR AS label, count(*) AS n FROM marked_events
    WHERE day + INTERVAL 1 DAY <= final_mark - INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT '2025-04-01T00:00:00Z' AS generated_at,
    order_count_cumulative, order_count_rolling_24h,
    total_amount_cumulative, avg_order_value_cumulative,
    rejection_count_cumulative,
    round_even(1e4 * rejection_count_cumulative
        / greatest(rejection_count_cumulative + order_count_cumulative, 1), 0) / 1e4
        AS rejection_rate_cumulative,
    rejection_count_rolling_24h,
    round_even(1e4 * rejection_count_rolling_24h
        / greatest(rejection_count_rolling_24h + order_count_rolling_24h, 1), 0) / 1e4
        AS rejection_rate_rolling_24h,
    ARRAY(SELECT {'item_name': item_name, 'order_count': n} FROM items ORDER BY n DESC, item_name)
        AS top_items,
    ARRAY(SELECT {'hour': label, 'count': n} FROM hours ORDER BY label) AS hourly_volume_24h,
    ARRAY(SELECT {'date': label, 'count': n} FROM days ORDER BY label) AS daily_volume_all_time,
    active_silver_rows AS active_rows, superseded_silver_rows AS superseded_rows
FROM totals
