SELECT *, round_even(1e4 * rejection_count / greatest(rejection_count + order_count, 1), 0) / 1e4
    AS rejection_rate
FROM (
    SELECT 'cumulative' AS period, order_count_cumulative AS order_count,
        rejection_count_cumulative AS rejection_count
    FROM totals
    UNION ALL
    SELECT 'rolling_24h', order_count_rolling_24h, rejection_count_rolling_24h FROM totals
)
